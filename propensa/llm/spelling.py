"""Spelling variants: rare words one edit away from much more frequent ones.

1. Words are counted over all texts; tasks send counts, not words.
2. Of two words that differ by one inserted, deleted or replaced letter, the
   shorter contributes two disjoint chunks, which make up the whole word, and
   the other its positional grams of the chunks' sizes.  One edit leaves a
   chunk whole and moves it by one place at most, so the words meet in a join
   on gram and place.
3. Pairs that meet are verified by their edit distance.
4. Each word's form is its most frequent near word, if that is frequent enough;
   roots follow from forms by repeated doubling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.storage import saved

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
HELD_WORDS = 1 << 18


@dataclass(frozen=True)
class Variants:
    """The shortest word (2 letters or more), the fewest uses of a word, and
    how many times as frequent as a word its form must be."""

    min_letters: int = 7
    min_uses: int = 2
    ratio: int = 10


def letter_runs(text: str | None) -> list[str]:
    """The words of a text, with A-Z in lower case and all else as it is."""
    return LETTERS.findall((text or "").encode().lower().decode())


def _counted(min_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def batch_of_held():
            long = [w for w in held if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([held[w] for w in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                held.update(letter_runs(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield batch_of_held()
                    held.clear()
        yield batch_of_held()

    return run


def word_counts(docs: DataFrame, text_col: str = "text", config: Variants | None = None) -> DataFrame:
    """(word, n) for every word that is long and frequent enough."""
    config = config or Variants()
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted(config.min_letters), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= config.min_uses)


def _chunks(word: Column) -> Column:
    """Both halves of a word with their places."""
    half = F.floor(F.length(word) / 2).cast("int")
    return F.array(
        F.struct(F.substring(word, F.lit(1), half).alias("gram"), F.lit(0).alias("place")),
        F.struct(F.substring(word, half + 1, F.length(word)).alias("gram"), half.alias("place")),
    )


def _grams(word: Column, shorter: int) -> Column:
    """The grams of a word that are as long as a chunk of a word ``shorter``
    letters shorter, each with the place of the chunk it can meet: its own, or
    one before.  Grams that lie elsewhere can't meet any and are left out."""
    length = F.length(word) - shorter
    half = F.floor(length / 2).cast("int")

    def at(place: Column, size: Column) -> list[Column]:
        moved = range(shorter + 1)
        return [F.struct(F.substring(word, place + 1 + by, size).alias("gram"), place.alias("place")) for by in moved]

    return F.array(*at(F.lit(0), half), *at(half, length - half))


def _letter_set(word: Column) -> Column:
    """The letters of a word as bits; one edit changes two of them at most."""

    def bit(letter: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letter) % 61)

    return F.aggregate(F.split(word, ""), F.lit(0).cast("bigint"), lambda bits, letter: bits.bitwiseOR(bit(letter)))


def near_pairs(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words of ``counts`` one edit apart,
    both ways round."""
    size = F.length("word")
    counts = saved(counts.select("word", "n", _letter_set(F.col("word")).alias("letters")))
    chunks = counts.select("word", "n", "letters", size.alias("size"), F.explode(_chunks(F.col("word"))).alias("chunk"))
    grams = [
        counts.select(
            F.col("word").alias("other"),
            F.col("n").alias("other_n"),
            F.col("letters").alias("other_letters"),
            (size - shorter).alias("size"),
            F.explode(F.array_distinct(_grams(F.col("word"), shorter))).alias("chunk"),
        )
        for shorter in (0, 1)
    ]
    met = chunks.join(grams[0].union(grams[1]), ["size", "chunk"])
    # Words of one length meet from both sides; one of them is enough.
    once = (F.length("other") > F.col("size")) | (F.col("word") < F.col("other"))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    near = met.where(alike & once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n").distinct()
    return near.union(near.select("other", "other_n", "word", "n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): forms are followed to the last.  A form is
    always more frequent than its word, so there are no circles."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(counts: DataFrame, config: Variants | None = None) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``counts`` (word, n).

    ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is ``ratio`` times as frequent, else null; ``root``
    follows forms to the last and is the word itself without one; ``n_near``
    counts the words one edit away."""
    config = config or Variants()
    counts = saved(counts)
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    much = -F.col("best.less") >= config.ratio * F.col("n")
    rows = saved(
        counts.join(near, "word", "left").select(
            "word",
            F.when(much, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(much, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _with_roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
