"""Passages that repeat across or within documents, found from sparse suffixes.

1. Of all suffixes of all texts, only those that start at a minimiser are
   retained: the word whose following ``head`` words have the smallest hash
   among ``min_words - head + 1`` neighbouring starts.  Equal passages select
   equal starts, so every passage of ``min_words`` words holds at least one.
2. The retained suffixes are counted by their heads; those whose head occurs
   again may belong to a repeated passage.
3. From each such suffix the match is extended to the left and to the right:
   every stretch of ``min_words`` words through its head is looked up among
   all of them.  Comparing a suffix only with its neighbours in sorted order
   would not do: the suffix that agrees with it longest to the right need not
   be the one that agrees with it to the left.  Stretches found more than once join up to the whole repeated
   passage.

Only one row for each stretch and task is shuffled, so a passage held by a
third of all documents is counted before it is moved and no pair of its copies
is ever formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm import words
from propensa.llm.storage import saved


@dataclass(frozen=True)
class Passages:
    """Shortest passage that counts, and the words by which suffixes are sorted first."""

    min_words: int = 50
    head: int = 25


def minimisers(heads: np.ndarray, window: int) -> np.ndarray:
    """The places of the smallest value in every run of ``window`` values."""
    if len(heads) == 0:
        return np.zeros(0, np.int64)
    if len(heads) <= window:
        return np.array([heads.argmin()])
    runs = np.lib.stride_tricks.sliding_window_view(heads, window)
    return np.unique(runs.argmin(axis=1) + np.arange(len(runs)))


def _suffixes(config: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"))
            all_heads = words.sequences(found.hashes, config.head)
            heads, places, rows = [], [], []
            for i, (a, b) in enumerate(zip(found.bounds, found.bounds[1:], strict=False)):
                if b - a < config.min_words:
                    continue
                own = all_heads[a : b - config.head + 1]
                at = minimisers(own, config.min_words - config.head + 1)
                heads.append(own[at])
                places.append(at)
                rows.append(np.full(len(at), i))
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(row),
                        batch.column("row").take(row),
                        pa.array(np.concatenate(heads).view(np.int64)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                    ],
                    ["id", "row", "head", "place"],
                )

    return run


def _stretches(config: Passages):
    """Every stretch of ``min_words`` words that holds the head of a shared
    suffix; ``again`` marks those found earlier in the same text."""
    reach = config.min_words - config.head

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"))
            runs = words.sequences(found.hashes, config.min_words)
            for i, places in enumerate(batch.column("places").to_pylist()):
                a, b = found.bounds[i], found.bounds[i + 1]
                starts = np.array(places)[:, None] + np.arange(-reach, 1)[None, :]
                starts = np.unique(starts[(starts >= 0) & (starts <= b - a - config.min_words)])
                own = runs[a + starts]
                again = np.ones(len(own), bool)
                again[np.unique(own, return_index=True)[1]] = False
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column("row")[i], len(starts)),
                        pa.array(own.view(np.int64)),
                        pa.array(starts.astype(np.int32)),
                        pa.array(again),
                    ],
                    ["row", "stretch", "place", "again"],
                )

    return run


def joined(starts: list[int], length: int) -> list[tuple[int, int]]:
    """Stretches of ``length`` words from the given starts as disjoint spans
    (first word, word after the last)."""
    spans: list[tuple[int, int]] = []
    for s in sorted(starts):
        if spans and s <= spans[-1][1]:
            spans[-1] = (spans[-1][0], s + length)
        else:
            spans.append((s, s + length))
    return spans


def _cut(config: Passages):
    """Take the stretches out of the texts, from the first letter of a span to
    the last; the space around it stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"))
            texts = batch.column("text").to_pylist()
            for i, places in enumerate(batch.column("places").to_pylist()):
                if not places:
                    continue
                start, end = (x[found.bounds[i] : found.bounds[i + 1]] for x in (found.start, found.end))
                data = found.data[found.text_start[i] : found.text_start[i + 1]].tobytes()
                left, at = [], 0
                for a, b in joined(places, config.min_words):
                    left.append(data[at : start[a] - found.text_start[i]])
                    at = end[b - 1] - found.text_start[i]
                texts[i] = (b"".join(left) + data[at:]).decode()
            yield batch.drop_columns(["places", "text"]).append_column("text", pa.array(texts, pa.string()))

    return run


def _row(id_col: str, text_col: str) -> Column:
    """A number that follows from id and text, so that it stays the same when
    a lost task runs again."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _later_copies(docs: DataFrame, id_col: str, text_col: str, config: Passages) -> tuple[DataFrame, DataFrame]:
    """(row, place, first) for each stretch with a copy in a row of smaller
    number or earlier in its own text, and (id, row) of all long texts."""
    source = docs.select(F.col(id_col).alias("id"), _row(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    suffixes = saved(source.mapInArrow(_suffixes(config), f"id {id_type}, row bigint, head bigint, place int"))
    # Written out, so that a head in very many texts can be split in the join.
    shared = saved(suffixes.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head"))
    places = suffixes.join(shared, "head").groupBy("row").agg(F.collect_set("place").alias("places"))
    stretches = saved(
        source.join(places, "row")
        .select("row", "text", "places")
        .mapInArrow(_stretches(config), "row bigint, stretch bigint, place int, again boolean")
    )
    first = stretches.groupBy("stretch").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    across = saved(first.where("first < last").select("stretch", "first"))
    later = (
        stretches.where("not again").join(across, "stretch").where("row != first").select("row", "place", "first")
    ).union(stretches.where("again").select("row", "place", F.col("row").alias("first")))
    return later, suffixes.select("id", "row").distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: Passages | None = None) -> DataFrame:
    """The later copies of repeated passages: a row for each document that
    holds one, with the id, ``spans`` (first and last word, counted from 0),
    ``n_words`` inside the spans and ``source_ids``, the documents with the
    copies that stay.

    Of several copies the one in the document of the smallest row number stays,
    a number drawn from id and text; within a text it is the earliest.  Texts
    that are null or shorter than a passage hold none.  Rows equal in id and
    text are one document."""
    config = config or Passages()
    later, ids = _later_copies(docs, id_col, text_col, config)
    later = saved(later.groupBy("row").agg(F.array_sort(F.collect_set("place")).alias("places"), F.collect_set("first").alias("first")))
    sources = (
        later.select("row", F.explode("first").alias("first"))
        .join(ids.select(F.col("id").alias("source"), F.col("row").alias("first")), "first")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("source")).alias("source_ids"))
    )
    # A span begins where the start before lies more than a passage back.
    n = config.min_words
    begins = F.filter("places", lambda s, i: (i == 0) | (s - F.get("places", i - 1) > n))
    ends = F.filter("places", lambda s, i: (i == F.size("places") - 1) | (F.get("places", i + 1) - s > n))
    spans = F.arrays_zip(begins.alias("first"), F.transform(ends, lambda s: s + n - 1).alias("last"))
    return (
        later.join(ids, "row")
        .join(sources, "row", "left")
        .select(F.col("id").alias(id_col), spans.alias("spans"), "source_ids")
        .withColumn("n_words", F.aggregate("spans", F.lit(0), lambda s, x: s + x["last"] - x["first"] + 1))
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: Passages | None = None) -> DataFrame:
    """``docs`` with the later copies of repeated passages taken out of the
    texts; all rows and columns stay, other texts unchanged."""
    config = config or Passages()
    later, _ = _later_copies(docs, id_col, text_col, config)
    places = later.groupBy("row").agg(F.collect_set("place").alias("places"))
    # The other columns travel as one, so that their names can't clash.
    rest = [c for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*rest).alias("rest"), F.col(text_col).alias("text"), _row(id_col, text_col).alias("row"))
    kind = packed.schema["rest"].dataType.simpleString()
    cut = packed.join(places, "row", "left").select("rest", "text", "places").mapInArrow(_cut(config), f"rest {kind}, text string")
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns))
