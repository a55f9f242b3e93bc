"""Score lookups answered as requests arrive.

Requests stream in; repeated deliveries are dropped by request_id and each
request is joined to the current score table (fixed for the run, one row per
user).  Answers go to a Parquet file sink, whose commit log makes the output
exactly-once across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import predictions as preds
from propensa.plans.predictions import LOOKUP_PROBABILITY_SQL
from propensa.sources import store, tables
from propensa.streaming.activity import table_source


def lookup_stream(spark: SparkSession, source: str, current: DataFrame, out: str | None = None, version: str = "") -> DataFrame:
    """Answer requests arriving under ``source`` from ``current`` scores;
    returns every answer written so far.

    Repeated deliveries are dropped exactly: every request id seen stays in
    the stream's state.  The score table is reduced to one row for each user
    once, before the first batch.  ``version`` names its state: with another
    one, all requests are answered anew."""
    base = out or store.stream_folder(spark, "lookups", source, version)
    scores = store.new_attempt(f"{base}/scores")
    preds.latest(current).write.parquet(scores)
    requests = spark.readStream.schema(tables.LOOKUP_REQUESTS).parquet(source)
    answers = preds.lookup(preds.unique_requests(requests), spark.read.parquet(scores))
    query = (
        answers.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/answers")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/answers")


def stream_lookup_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup requests streamed from their table, answered from the stored scores."""
    return lookup_stream(
        spark,
        table_source(tables_dir, "lookup_requests"),
        tables.predictions(spark, tables_dir),
        version=store.version_key(spark, tables.table_path(tables_dir, "predictions")),
    )


# The streamed answers equal the batch lookup; its DuckDB check applies.
STREAM_LOOKUP_PROBABILITY_SQL = LOOKUP_PROBABILITY_SQL
