"""The corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import (
    chat_views,
    decontamination,
    importance,
    line_quality,
    near_duplicates,
    nearest_vectors,
    ngram_filter,
    page_text,
    periodic_runs,
    repeated_passages,
    source_mix,
    url_filter,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate group of every document, and whether it is the one kept."""
    groups = near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def repeated_passages_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later copies of passages of 50 words or more, by document."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))


def fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a quarter of the labels is held out, so
    that the scores can be judged on it."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = line_quality.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (
        line_quality.score(docs.select("doc_id", "text"), model, keep_text=False)
        .select("doc_id", held_out.alias("held_out"), "score")
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to one error in 20 letters."""
    return decontamination.leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def source_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability with which every document enters the mix, and whether
    it was drawn."""
    return source_mix.calibrated(table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "drawn"
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document; texts labelled good and not
    toxic are the trusted ones."""
    labels = table(spark, tables_dir, "labels")
    return importance.judged(table(spark, tables_dir, "documents"), labels.where("quality = 1 and toxic = 0"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document by a model that a seventh of the
    documents is kept out of."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = ngram_filter.scores(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL; the trees learn from URLs that the
    terms in their host name label."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    hosts = url_filter.with_parts(pages.select("url").where("url is not null"), "url")
    labelled = hosts.select("url", url_filter.by_host_terms(F.col("host")).alias("bad"))
    return url_filter.judged(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "p_bad")


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue from the view of each of its participants."""
    return chat_views.views(table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = page_text.main_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products for a twentieth of the vectors, among all."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_vectors.top_scores(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def _runs_more_often(best: Column, run: Column) -> Column:
    """Whether a run holds more periods than the best one before it."""
    return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most
    periods, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.aggregate("runs", nothing, lambda best, r: F.when(_runs_more_often(best, r), r).otherwise(best))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
