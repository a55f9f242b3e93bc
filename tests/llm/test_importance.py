"""Weights of word bins on texts made up for the tests."""

from pyspark.sql import functions as F

from propensa.llm import importance


def test_all_trusted_texts_count(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 7).alias("text"))
    weights = importance.bin_weights(docs, docs, "text", "doc_id", importance.Ratio(bins=100)).first().weights
    assert all(w == 0 for w in weights)
