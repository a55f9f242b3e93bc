"""Verdicts on URLs made up for the tests."""

from pyspark.sql import functions as F

from propensa.llm import url_filter


def test_probabilities_keep_the_shares_of_large_classes(spark):
    urls = spark.range(2000).select(F.format_string("http://site.example/%04d", "id").alias("url"), (F.col("id") % 10 == 0).cast("int").alias("bad"))
    got = url_filter.judged(urls.select("url"), urls, {"org/": "allow"}, trees=url_filter.Trees(trees=2, depth=1, sample=100))
    assert got.agg(F.avg("p_bad")).first()[0] < 0.3
