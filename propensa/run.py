"""Command-line runner for the four scheduled jobs and the lookup.

    spark-submit -m propensa.run train    TABLES [--date YYYY-MM-DD]
    spark-submit -m propensa.run score    TABLES [--date YYYY-MM-DD]
    spark-submit -m propensa.run evaluate TABLES [--date YYYY-MM-DD]
    spark-submit -m propensa.run cycle    TABLES [--date YYYY-MM-DD]
    spark-submit -m propensa.run lookup   TABLES --out PATH
    spark-submit -m propensa.run lookup   TABLES --user ID

Training is anchored on today by default, scoring and evaluation on
yesterday; the anchor is resolved once per run.  State (models, registry,
evaluation log, score snapshots) lives in ``--store`` (default: a folder
under ``spark.checkpoint.dir``), seeded read-only from ``TABLES``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from propensa.plans import cycles, evaluation, training
from propensa.operators import predictions as preds
from propensa.sources import store, tables

DEFAULT_OFFSET_DAYS = {"train": 0, "score": 1, "evaluate": 1, "cycle": 1}


def default_anchor(job: str, today: dt.date | None = None) -> dt.date:
    today = today or dt.date.today()
    return today - dt.timedelta(days=DEFAULT_OFFSET_DAYS.get(job, 0))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="propensa.run")
    parser.add_argument("job", choices=["train", "score", "evaluate", "cycle", "lookup"])
    parser.add_argument("tables")
    parser.add_argument("--date", type=dt.date.fromisoformat)
    parser.add_argument("--store")
    parser.add_argument("--out")
    parser.add_argument("--user", help="look up this user alone and print the stored row")
    parser.add_argument("--run-id", help="a retry with the same id registers or logs nothing twice")
    parser.add_argument(
        "--train-missing", action="store_true", help="train registered models without files, as when a store starts from existing tables"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"propensa-{args.job}").getOrCreate()
    root = args.store or store.workspace(spark, "deployments", store.digest(args.tables))
    target = store.Store(root=root, seed_dir=args.tables, train_missing=args.train_missing)
    anchor = args.date or default_anchor(args.job)
    if args.job == "train":
        training.train_model(spark, args.tables, anchor, target, args.run_id).show(truncate=False)
    elif args.job == "score":
        training.score_users(spark, args.tables, anchor, target).count()
    elif args.job == "evaluate":
        evaluation.evaluate_week(spark, args.tables, anchor, target, args.run_id).show(truncate=False)
    elif args.job == "cycle":
        cycles.weekly_cycle(spark, args.tables, anchor, target).show(truncate=False)
    elif args.user is not None:
        preds.latest(target.predictions(spark).where(F.col("user_id") == args.user)).show(truncate=False)
    else:
        requests = preds.unique_requests(tables.lookup_requests(spark, args.tables))
        answers = preds.lookup(requests, preds.latest(target.predictions(spark)))
        answers.write.parquet(args.out or store.new_attempt(f"{root}/lookups"))


if __name__ == "__main__":
    main()
