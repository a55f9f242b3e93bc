"""Delivered sessions stored in buckets of session_id.

Choosing the latest copy of every session groups all rows by session_id.  In
this table all copies of a session lie in files of one bucket, however late
they arrive, so the choice needs no shuffle.  Each load adds only files that
were not loaded before; copies of a row do no harm, as the latest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensa.sources import store, tables

# A bucket should fit a task: raise this for tables far beyond a few terabytes.
BUCKETS = 64


def _declared(spark: SparkSession, folder: str, buckets: int) -> str:
    """The catalog name of the table in ``folder``; declared where the session
    does not know it yet."""
    name = f"sessions_{store.digest(store.full_uri(spark, folder))}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tables.SESSIONS)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (session_id) SORTED BY (session_id) "
            f"INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
    return name


def load(spark: SparkSession, tables_dir: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Add new session files to the table under ``folder`` and return it.

    If a loaded file has been replaced or removed, a new table is begun."""
    source = tables.table_path(tables_dir, "ga_sessions")
    now = store.files(spark, source)
    attempt = store.latest_attempt(spark, folder, f"buckets={buckets}/files/_SUCCESS")
    loaded = {r.file for r in spark.read.parquet(f"{attempt}/buckets={buckets}/files").collect()} if attempt else set()
    if attempt is None or not loaded <= now:
        attempt, loaded = store.new_attempt(folder), set()
    base = f"{attempt}/buckets={buckets}"
    name = _declared(spark, f"{base}/sessions", buckets)
    if new := sorted(now - loaded):
        paths = [f.rsplit(" ", 2)[0] for f in new]
        rows = spark.read.schema(tables.SESSIONS).parquet(*paths).repartition(buckets, "session_id")
        rows.write.format("parquet").mode("append").bucketBy(buckets, "session_id").sortBy("session_id").saveAsTable(name)
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").parquet(f"{base}/files")
    return spark.table(name)
