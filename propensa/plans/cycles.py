"""The weekly cycle: evaluate the stored scores first, then score and merge.

Scoring replaces the rows that evaluation needs, so the order matters.  The
replay runs several cycles in order over a persistent store: every cycle's
evaluation and merged table are written before the next cycle reads them,
and a stopped replay resumes at the first cycle without a complete snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from propensa.config import SAMPLE, as_date
from propensa.operators import predictions as preds
from propensa.operators import registry as reg
from propensa.plans import evaluation, training
from propensa.plans import predictions as prediction_jobs
from propensa.sources import store, tables

REPLAY_WEEKS = (dt.date(2024, 6, 9), dt.date(2024, 6, 16), dt.date(2024, 6, 23), dt.date(2024, 6, 30))


def weekly_cycle(
    spark: SparkSession, tables_dir: str, week=SAMPLE.week, target: store.Store | None = None
) -> DataFrame:
    """Evaluate the current scores for ``week`` (logged), then score the week
    with the newest eligible model into a new snapshot.  Returns the
    evaluation rows."""
    week = as_date(week)
    target = target or store.run_store(spark, tables_dir, "weekly_cycle")
    evaluated = evaluation.evaluate_week(spark, tables_dir, week, target)
    training.score_users(spark, tables_dir, week, target)
    return evaluated


def _replay_folder(target: store.Store) -> str:
    return f"{target.root}/replay"


def completed_cycles(spark: SparkSession, target: store.Store, weeks) -> list[dt.date]:
    """Weeks whose cycle has a complete merged table in the store."""
    base = _replay_folder(target)
    return [w for w in weeks if store.latest_attempt(spark, f"{base}/week={w.isoformat()}", "table/_SUCCESS")]


def replay_weekly_cycles(
    spark: SparkSession,
    tables_dir: str,
    weeks=REPLAY_WEEKS,
    target: store.Store | None = None,
) -> DataFrame:
    """Replay weekly cycles with stand-in scores, carrying the table forward.

    Each cycle evaluates the current table for its week, writes that
    evaluation, then writes the table merged with the week's stand-in scores;
    both go to a new attempt folder of the week, and the cycle counts as done
    once its table is complete.  The store is keyed by the weeks and the input
    tables' files, so a rerun over the same files skips finished cycles and resumes at the first
    unfinished one.  Folders are never replaced.
    """
    weeks = [as_date(w) for w in weeks]
    key = store.version_key(spark, tables_dir, *[w.isoformat() for w in weeks])
    target = target or store.Store(root=store.workspace(spark, "replays", key), seed_dir=tables_dir)
    base = _replay_folder(target)
    registry = target.registry(spark)
    current = store.latest_attempt(spark, f"{base}/initial")
    if current is None:
        current = store.new_attempt(f"{base}/initial")
        preds.latest(tables.predictions(spark, tables_dir)).drop("copies").write.parquet(current)
    logs = []
    for week in weeks:
        folder = f"{base}/week={week.isoformat()}"
        done = store.latest_attempt(spark, folder, "table/_SUCCESS")
        if done is None:
            done = store.new_attempt(folder)
            table = spark.read.schema(tables.PREDICTIONS).parquet(current)
            evaluation.evaluate(spark, tables_dir, table, week).write.parquet(f"{done}/evaluation")
            chosen = reg.model_for(registry, week)
            new = prediction_jobs.stand_in_scores(spark, tables_dir, week, chosen[0] if chosen else None)
            preds.upsert(table, new).write.parquet(f"{done}/table")
        logs.append(spark.read.parquet(f"{done}/evaluation"))
        current = f"{done}/table"
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out.select(*evaluation.EVALUATION_COLUMNS)
