"""Benchmark items inside training documents, by pigeonhole edit matching.

An item that occurs with at most ``e`` errors, cut into ``e + 1`` pieces,
leaves at least one piece untouched.  All pieces of all items are searched in
one pass over each text; around every hit the whole item is verified with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.05
BLOCK_CHARS = 1_000_000


def normal(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str, most: int) -> int | None:
    """The smallest edit distance between ``item`` and any part of ``text``,
    or None if it is above ``most``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, now, least = full, 0, size, size
    for c in text:
        here = masks.get(c, 0)
        diagonal = (((here & up) + up) ^ up) | here | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & last:
            now += 1
        elif fall & last:
            now -= 1
            least = min(least, now)
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
    return least if least <= most else None


def finder(items: list[str], error_rate: float) -> Callable[[str | None], dict[int, int]]:
    """A function from a text to the items found in it and their distances."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    budgets = [int(len(item) * error_rate) for item in items]
    for i, item in enumerate(items):
        parts = budgets[i] + 1
        cuts = [len(item) * k // parts for k in range(parts + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            pieces.setdefault(item[a:b], []).append((i, a))
    search = ahocorasick.Automaton()
    for piece, places in pieces.items():
        search.add_word(piece, (len(piece), places))
    search.make_automaton()

    def find(text: str | None) -> dict[int, int]:
        text, found, tried = normal(text), {}, set()
        for end, (length, places) in search.iter(text) if pieces else ():
            for i, offset in places:
                # Hits that put the item at about the same place are tried once.
                step = budgets[i] + 1
                place = (end + 1 - length - offset) // step
                if i in found and found[i] == 0 or (i, place) in tried:
                    continue
                tried.add((i, place))
                a = max(0, place * step - budgets[i])
                least = distance_within(items[i], text[a : (place + 1) * step + len(items[i]) + budgets[i]], budgets[i])
                if least is not None:
                    found[i] = min(least, found.get(i, least))
        return found

    return find


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """(id, normalised text) of the items in blocks of about BLOCK_CHARS, so
    that what goes to the tasks stays bounded however many items there are."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("trim(text) != ''")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).distinct().orderBy("id", "text").collect()
        yield [(r.id, t) for r in rows if (t := normal(r.text))]


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """(document id, item id, distance) for every item found in a document
    with at most ``error_rate`` errors for each letter.  Case and white space
    don't count.  Items without text match nothing."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc_type, item_type = source.schema["id"].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    found = None
    for block in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = finder([t for _, t in shared.value], error_rate)
            for batch in batches:
                hits = [(row, i, d) for row, t in enumerate(batch.column("text")) for i, d in find(t.as_py()).items()]
                schema = [batch.column("id").take(pa.array([h[0] for h in hits], pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [*schema, pa.array([h[1] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int32())],
                    ["id", "at", "distance"],
                )

        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"at bigint, item {item_type}")
        part = source.mapInArrow(run, f"id {doc_type}, at bigint, distance int").join(F.broadcast(ids), "at")
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "distance")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for block in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast([t for _, t in block])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = finder(shared.value, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not find(t.as_py()) for t in batch.column(text_col)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
