"""From raw documents to a training corpus.

Each stage takes (spark, documents, folder of tables) and returns the
documents that go on, with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import decontamination, line_quality, near_duplicates, repeated_passages, source_mix
from propensa.llm.storage import shared_folder

LEAST_QUALITY = 0.7
# Texts that share 80% of their word sequences are copies; with 35 bands, a pair
# at this limit is missed with a probability below one in a million.
NEAR = near_duplicates.SetSketch(percent=80, bands=35)
# Each task holds one row group of whole texts in memory while it writes.
ROW_GROUP_BYTES = 16 << 20


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line model scores as bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = line_quality.train(docs, labels)
    return line_quality.score(docs, model, name="_quality").where(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.first_of_each_group(docs, config=NEAR)


def repeats_cut(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take later copies of long passages out of the texts; documents that
    were nothing else go."""
    cut = repeated_passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def balanced(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their weights."""
    return source_mix.sample(docs)


STAGES = [
    ("line quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_cut),
    ("benchmark decontamination", no_benchmark_items),
    ("source mix", balanced),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written before the
    next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        docs = spark.read.parquet(path)
    return docs
