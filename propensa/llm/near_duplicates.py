"""Near-duplicate documents by SetSketch registers.

1. Every text becomes the set of its distinct five-word sequences, and the
   set a sketch: register ``i`` holds the exponentially spaced level of the
   smallest of the set's hashes under the ``i``-th permutation, cut to 16
   bits.  The sketch of a union is the element-wise maximum of the sketches.
2. Bands of registers are bucket keys.  Sets that share a key with the
   smallest set of the bucket are tied to it, so a bucket of any size costs
   one link for each member; what hangs together is a neighbourhood.
3. Inside a neighbourhood, pairs that are not connected yet are compared: the
   registers of both give a joint maximum-likelihood estimate of the
   similarity, and pairs that may reach the threshold are confirmed on the
   full sets.  Large neighbourhoods are dealt out in pairs of blocks.
4. Connected components over the confirmed links are the duplicate groups.

Equal sets collapse to one before step 2, so thousands of exact copies cost
no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm import words
from propensa.llm.graph import components
from propensa.llm.storage import saved


@dataclass(frozen=True)
class SetSketch:
    """Parameters of the search.

    A pair at the threshold similarity of 0.85 misses all 25 bands of 5
    registers with a probability below one in a million."""

    bands: int = 25
    band_size: int = 5
    base: float = 1.001
    rate: float = 20.0
    levels: int = 65534
    shingle: int = 5
    percent: int = 85
    block: int = 1024

    @property
    def registers(self) -> int:
        return self.bands * self.band_size


def shingle_sets(found: words.Words, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of ``n``-word sequences of each text; a
    shorter text has its whole sequence as one, an empty text none."""
    runs = words.sequences(found.hashes, n)
    for a, b in zip(found.bounds, found.bounds[1:], strict=False):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        elif b > a:
            yield words.sequences(found.hashes[a:b], int(b - a))
        else:
            yield runs[:0]


def registers(shingles: np.ndarray, config: SetSketch) -> np.ndarray:
    """The sketch of a non-empty set of hashes."""
    odd = words.mix(np.arange(1, config.registers + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(config.registers, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 4096):
        least = np.minimum(least, (odd[:, None] * shingles[None, a : a + 4096]).min(axis=1))
    point = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / config.rate
    level = np.floor(1 - np.log(np.maximum(point, 1e-300)) / np.log(config.base))
    return np.clip(level, 0, config.levels + 1).astype(np.uint16)


def similarity(a: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray, config: SetSketch) -> np.ndarray:
    """Maximum-likelihood estimates of the Jaccard similarity of one sketch to
    many, given the set sizes: how often a register of the one is above, below
    or equal to the other's has known probabilities for every similarity."""
    above = (a > many).sum(axis=1)
    below = (a < many).sum(axis=1)
    equal = config.registers - above - below
    u = size / (size + sizes)
    v = 1 - u
    grid = np.linspace(0.0, 1.0, 51)[None, :]
    most = np.minimum(u / v, v / u)[:, None]
    j = grid * most

    def share(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (config.base - 1) / config.base) / np.log(config.base)

    up, down = share(u[:, None] - v[:, None] * j), share(v[:, None] - u[:, None] * j)
    tiny = 1e-12
    likelihood = (
        above[:, None] * np.log(up + tiny)
        + below[:, None] * np.log(down + tiny)
        + equal[:, None] * np.log(np.maximum(1 - up - down, 0) + tiny)
    )
    return j[np.arange(len(many)), likelihood.argmax(axis=1)]


def _sketches(config: SetSketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = words.split(batch.column("text"))
            sizes, sets, bands = [], [], []
            for shingles in shingle_sets(found, config.shingle):
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    sets.append(None)
                    bands.append(None)
                    continue
                sets.append(set_key(shingles))
                sketch = registers(shingles, config).astype(np.uint64).reshape(config.bands, config.band_size)
                keys = words.mix(sketch * words.powers(np.uint64(0x9E3779B97F4A7C15), config.band_size)[None, :])
                keys = keys.sum(axis=1, dtype=np.uint64) + np.arange(config.bands, dtype=np.uint64)
                bands.append(words.mix(keys).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["row", "id", "n_shingles", "node", "bands"],
            )

    return run


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set, whatever the order of its text."""
    total = words.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(words.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _member_sets(config: SetSketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            keep, kept_sets, sketches = [], [], []
            nodes = batch.column("node").to_pylist()
            for row, shingles in enumerate(shingle_sets(words.split(batch.column("text")), config.shingle)):
                # A repeated id may bring a text other than the one meant.
                if len(shingles) and set_key(shingles) == nodes[row]:
                    keep.append(row)
                    kept_sets.append(shingles.tobytes())
                    sketches.append(registers(shingles, config).tobytes())
            part = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("near"), part.column("blocks"), pa.array(kept_sets, pa.binary()), pa.array(sketches, pa.binary())],
                ["node", "near", "blocks", "shingles", "sketch"],
            )

    return run


class _Forest:
    """Which of a few rows are connected already."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def tie(self, a: int, b: int) -> None:
        self.root[self.root == self.root[b]] = self.root[a]


def _confirm(nodes: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, sides: np.ndarray, config: SetSketch):
    """Links that connect what belongs together among the given rows.  With
    two blocks (sides 0 and 1), pairs inside one block are left to the task
    that holds this block alone."""
    sizes = np.array([len(s) for s in sets])
    forest, links = _Forest(len(nodes)), []
    two = sides.any() and not sides.all()
    # Six standard errors of an estimate from these registers at the threshold.
    level = config.percent / 100
    floor = level - 6 * (level * (1 - level) / config.registers) ** 0.5
    for i in range(len(nodes) - 1):
        open_ = forest.root[i + 1 :] != forest.root[i]
        open_ &= 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= config.percent * np.maximum(sizes[i + 1 :], sizes[i])
        if two:
            open_ &= sides[i + 1 :] != sides[i]
        others = np.flatnonzero(open_) + i + 1
        if len(others):
            others = others[similarity(sketches[i], sketches[others], sizes[i], sizes[others], config) >= floor]
        for k in others:
            if forest.root[k] == forest.root[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
            if 100 * both >= config.percent * (sizes[i] + sizes[k] - both):
                forest.tie(i, k)
                links.append((nodes[i], nodes[k]))
    return links


def _confirmed(config: SetSketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, {}

        def links():
            if len(rows) < 2:
                return
            nodes = np.array(list(rows), dtype=np.int64)
            sets = [np.frombuffer(r[0], np.uint64) for r in rows.values()]
            sketches = np.stack([np.frombuffer(r[1], np.uint16) for r in rows.values()])
            found = _confirm(nodes, sets, sketches, np.array([r[2] for r in rows.values()]), config)
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["node", "to"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("near", "first", "second", "node", "shingles", "sketch", "side")), strict=True):
                if row[:3] != key:
                    yield from links()
                    key, rows = row[:3], {}
                rows[row[3]] = row[4:]
        yield from links()

    return run


def _grouped(docs: DataFrame, id_col: str, text_col: str, config: SetSketch) -> DataFrame:
    """(row, id, n_shingles, node, component) for every row of ``docs``: row
    is a hash of id and text, node the key of the set of shingles, component
    the smallest node of the group; the last two are null for an empty set."""
    id_, text = F.col(id_col), F.col(text_col)
    source = docs.select(F.xxhash64(id_, text).alias("row"), id_.alias("id"), text.alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sets = saved(
        source.mapInArrow(
            _sketches(config), f"row bigint, id {id_type}, n_shingles bigint, node bigint, bands array<bigint>"
        )
    )

    distinct = sets.where("node is not null").groupBy("node").agg(F.min("bands").alias("bands"))
    buckets = distinct.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("to"), F.max("node").alias("last")).where("to < last")
    near = components(buckets.join(shared.select("band", "to"), "band").select("node", "to"))

    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / config.block).cast("int").alias("blocks"))
    wanted = (
        sets.join(near, "node")
        .groupBy("node", "component")
        .agg(F.min("row").alias("row"))
        .join(blocks, "component")
        .select("row", "node", F.col("component").alias("near"), "blocks")
    )
    members = (
        source.join(wanted, "row")
        .select("node", "near", "blocks", "text")
        .mapInArrow(_member_sets(config), "node bigint, near bigint, blocks int, shingles binary, sketch binary")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "near",
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "node",
            "shingles",
            "sketch",
        )
    )
    links = (
        dealt.repartition("near", "first", "second")
        .sortWithinPartitions("near", "first", "second", "node")
        .mapInArrow(_confirmed(config), "node bigint, to bigint")
    )
    return sets.join(components(links), "node", "left").select(
        "row", "id", "n_shingles", "node", F.coalesce("component", "node").alias("component")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: SetSketch | None = None) -> DataFrame:
    """Group documents whose sets of word sequences are similar enough.

    Returns a row for every row of ``docs``: the id, ``n_shingles`` (size of
    its set) and ``component_id``, the smallest id that can be reached over
    links.  A text without words is linked with nothing and keeps its own id.
    Rows without an id take part, but name a group only if it has no other."""
    rows = saved(_grouped(docs, id_col, text_col, config or SetSketch()))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: SetSketch | None = None) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id, and all
    texts without words.  Rows equal in id and text count as one."""
    rows = _grouped(docs, id_col, text_col, config or SetSketch())
    group = F.coalesce("component", "row")
    kept = rows.groupBy(group.alias("group")).agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    packed = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    return packed.join(kept.select("first.row"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
