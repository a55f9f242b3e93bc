"""Default anchors of the command-line jobs."""

import datetime as dt

from propensa import run


def test_default_anchors():
    today = dt.date(2024, 6, 17)
    assert run.default_anchor("train", today) == today
    assert run.default_anchor("score", today) == dt.date(2024, 6, 16)
    assert run.default_anchor("evaluate", today) == dt.date(2024, 6, 16)


def test_command_line_jobs(spark, sf001, scratch):
    from propensa.sources import store

    root = f"{scratch}/deployment"
    run.main(["evaluate", sf001, "--date", "2024-06-30", "--store", root])
    run.main(["score", sf001, "--date", "2024-06-30", "--store", root, "--train-missing"])
    run.main(["lookup", sf001, "--store", root, "--out", f"{scratch}/answers"])
    target = store.Store(root=root, seed_dir=sf001)
    assert target.snapshots(spark) == [1]
    assert spark.read.parquet(target.evaluations_path).count() > 0
    answers = spark.read.parquet(f"{scratch}/answers")
    assert answers.select("request_id").distinct().count() == answers.count() > 0
