"""Rules for text quality: plain counts, then a log-likelihood ratio.

Words and word pairs are hashed to a fixed number of bins.  Two multinomials
over the bins, one from trusted texts and one from the whole corpus, give every
document the mean log-ratio of its bins; documents below a fixed ratio go.
Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Ratio:
    """``bins`` of the hashed words and pairs, the most ``trusted`` texts that
    are learned from, the least mean log-ratio of a kept document, and the uses
    of a bin that are taken as expected and seen in advance (so that rare bins
    say little)."""

    bins: int = 10_000
    trusted: int = 100_000
    least: float = -0.05
    prior: float = 10.0


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``words`` and the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows found twice or
    more in the text).  All are 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    docs = docs.withColumns({"words": words_of(text), "lines": lines})
    n = F.size("words").cast("bigint")
    docs = docs.select(
        "*",
        n.alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    ).drop("lines")
    # Each window becomes one number, its hash and then its place, so that
    # equal windows are neighbours once the numbers are sorted.
    room = F.expr("9223372036854775807 div greatest(n_words, 1)")
    window = F.transform(
        F.when(F.col("n_words") >= 3, F.sequence(F.lit(0).cast("bigint"), F.col("n_words") - 3)).otherwise(F.expr("array()")),
        lambda i: F.pmod(F.xxhash64(*(F.get("words", (i + k).cast("int")) for k in range(3))), F.col("room")) * F.col("n_words") + i,
    )
    docs = docs.withColumn("room", room).withColumn("windows", F.sort_array(window)).drop("room")

    docs = docs.withColumn(
        "windows",
        F.sort_array(
            F.transform(
                F.filter("windows", lambda w, i: _same(w, F.get("windows", i - 1)) | _same(w, F.get("windows", i + 1))),
                lambda w: w % F.col("n_words"),
            )
        ),
    )
    new = F.transform("windows", lambda p, i: F.least(F.lit(3).cast("bigint"), F.coalesce(F.get("windows", i + 1) - p, F.lit(3).cast("bigint"))))
    return docs.withColumn("n_repeat_words", F.aggregate(new, F.lit(0).cast("bigint"), lambda a, b: a + b)).drop("windows")


def _same(a: Column, b: Column) -> Column:
    """Whether two numbers of a text's windows have the same hash."""
    n = F.col("n_words")
    return F.coalesce(a - a % n == b - b % n, F.lit(False))


def bins_of(words: Column, bins: int) -> Column:
    """The bin of each word and of each pair of neighbours."""
    pair = F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i - 1)), F.lit(bins)).cast("int"))
    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(bins)).cast("int")), pair)


def bin_weights(docs: DataFrame, trusted: DataFrame, text_col: str, id_col: str, ratio: Ratio) -> DataFrame:
    """One row with ``weights``, the log-ratio of each bin: how much likelier
    trusted texts (ids in ``trusted``) use it than the corpus does.

    The corpus counts cover every text.  If there are more trusted ids than
    ``ratio.trusted``, those with the smallest hashes are taken: few enough to
    go to every task, so that no text is shuffled to find them."""
    ids = trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct()
    ids = F.broadcast(ids.orderBy(F.xxhash64("_trusted"), "_trusted").limit(ratio.trusted))
    known = docs.join(ids, F.col(id_col) == F.col("_trusted"), "left").select(
        F.col("_trusted").isNotNull().cast("int").alias("trusted"), words_of(F.col(text_col)).alias("words")
    )
    used = known.select("trusted", F.explode(bins_of(F.col("words"), ratio.bins)).alias("bin"))
    counted = used.groupBy("bin").agg(F.count("*").alias("n"), F.sum("trusted").alias("good"))
    every = docs.sparkSession.range(ratio.bins).select(F.col("id").cast("int").alias("bin"))
    full = every.join(counted, "bin", "left").fillna(0)
    together = full.agg(
        F.array_sort(F.collect_list(F.struct("bin", "n", "good"))).alias("all"),
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
    )
    expected = F.col("good") / F.greatest("n", F.lit(1))
    return together.select(
        F.transform("all", lambda b: F.log((b["good"] + ratio.prior) / (b["n"] * expected + ratio.prior))).alias("weights")
    )


def judged(docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id", ratio: Ratio | None = None) -> DataFrame:
    """The id of every document with its counts, ``base_failed`` (fewer than
    50 words, or over half of them in repeated windows), ``log_ratio`` and
    ``kept``.  A text without words has ratio 0; without trusted texts all
    have."""
    ratio = ratio or Ratio()
    weights = bin_weights(docs, trusted, text_col, id_col, ratio).scalar()
    counted = counts(docs.select(F.col(id_col), F.col(text_col)), text_col)
    total = F.aggregate(F.col("bins"), F.lit(0.0), lambda s, b: s + F.get(F.col("weights"), b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumn("bins", bins_of(F.col("words"), ratio.bins))
        .withColumn("weights", weights)
        .withColumn("log_ratio", total / F.greatest(F.size("bins"), F.lit(1)))
        .withColumn("base_failed", failed)
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("log_ratio") >= ratio.least)).alias("kept"), "log_ratio",
        )
    )
