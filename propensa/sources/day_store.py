"""Stored daily user states that follow the session table.

Sessions arrive late and are corrected for days.  Each refresh compares two
narrow columns of every day in its range with what they were when the day was
last summarised, and reads whole sessions only of days that changed.  Results
go to a new attempt folder; the newest complete one that covers a day counts,
so a stopped refresh changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import user_days
from propensa.sources import sessions, store

STATES = (
    "date date, user_id string, transfers bigint, conversions bigint, investment bigint, sections array<string>, "
    "profile struct<neg_day: int, user_type: string, inversor: string, portfolio: string>"
)
DAYS = "date date, delivered bigint, newest timestamp, content bigint, users bigint, attempt string"


def _delivered(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """What tells one state of a day's deliveries from another."""
    copy = F.xxhash64("session_id", "exportedAt")
    return (
        sessions.raw(spark, tables_dir, start, end)
        .groupBy(F.col("day").alias("date"))
        .agg(F.count("*").alias("delivered"), F.max("exportedAt").cast("timestamp").alias("newest"), F.bit_xor(copy).alias("content"))
    )


def _summarised(spark: SparkSession, folder: str) -> dict[dt.date, dict]:
    """The newest summary of every day: one small row for each."""
    found: dict[dt.date, dict] = {}
    for name in store.list_dirs(spark, folder):
        if store.exists(spark, f"{folder}/{name}/days/_SUCCESS"):
            for row in spark.read.schema(DAYS).parquet(f"{folder}/{name}/days").collect():
                found[row["date"]] = row.asDict()
    return found


def refresh(spark: SparkSession, tables_dir: str, folder: str, start: dt.date, end: dt.date) -> list[dt.date]:
    """Bring the states of all days in ``[start, end]`` up to date; returns the
    days whose sessions were read."""
    before = _summarised(spark, folder)
    now = {r["date"]: r.asDict() for r in _delivered(spark, tables_dir, start, end).collect()}
    parts = ("delivered", "newest", "content")
    changed = [d for d, row in now.items() if d not in before or any(row[p] != before[d][p] for p in parts)]
    gone = [d for d, row in before.items() if start <= d <= end and d not in now and row["delivered"]]
    if not changed and not gone:
        return []
    attempt = store.new_attempt(folder)
    users = {}
    if changed:
        facts = sessions.activity_facts(spark, tables_dir, min(changed), max(changed), changed)
        states = user_days.user_days(facts).withColumn("day", F.col("date"))
        states.repartition("day").write.partitionBy("day").parquet(f"{attempt}/states")
        written = spark.read.schema(f"{STATES}, day date").parquet(f"{attempt}/states")
        users = {r["day"]: r["n"] for r in written.groupBy("day").agg(F.count("*").alias("n")).collect()}
    rows = [(d, *(now[d][p] for p in parts), users.get(d, 0), attempt) for d in changed] + [(d, 0, None, None, 0, attempt) for d in gone]
    spark.createDataFrame(rows, DAYS).coalesce(1).write.parquet(f"{attempt}/days")
    return sorted(changed)


def read(spark: SparkSession, folder: str, start: dt.date, end: dt.date) -> DataFrame:
    """The states of all days in ``[start, end]``, from the files of these days."""
    by_attempt: dict[str, list[str]] = {}
    for day, row in _summarised(spark, folder).items():
        if start <= day <= end and row["users"]:
            by_attempt.setdefault(row["attempt"], []).append(f"{row['attempt']}/states/day={day.isoformat()}")
    reads = [spark.read.schema(STATES).parquet(*sorted(paths)) for paths in by_attempt.values()]
    return reduce(DataFrame.unionByName, reads, spark.createDataFrame([], STATES))
