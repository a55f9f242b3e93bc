"""Language-model scores from a log-frequency Bloom filter.

Words and pairs of neighbouring words are counted over the corpus.  A count is
quantised to a level, and the filter holds the pair (n-gram, j) for every j up
to its level.  The filter goes to all workers; there, a count is found by
asking for level after level until one is missing, and smoothed probabilities
are made from these counts.

The filter grows with the corpus and holds every n-gram.  Workers map it from a
file on their own disk, so it need not fit into their memory.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm import words
from propensa.llm.storage import saved

# Bits for each entry: about one in 40 questions for a missing one is answered wrongly.
ENTRY_BITS = 8
LEAST_BYTES = 1 << 10
COUNTED_TOKENS = 1 << 21
# Levels are held in a byte.
LEVELS = 256
END = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class Filter:
    """``blocks``, each as large as its n-grams need; ``base`` of the levels;
    ``pair_weights``, the shares to choose from for how much of a word's
    probability comes from the word before it; and ``exact``, how many of the
    most frequent words go to all workers with their exact counts (others are
    joined)."""

    blocks: int = 4096
    base: float = 1.5
    pair_weights: tuple[float, ...] = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
    exact: int = 1 << 18

    def level(self, n: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(n) / np.log(self.base) + 1e-9).astype(np.int64)

    def count(self, level: np.ndarray) -> np.ndarray:
        """The middle of a level's counts; 0 for level 0."""
        first = np.ceil(self.base ** (level - 1.0) - 1e-6)
        last = np.maximum(np.ceil(self.base**level - 1e-6) - 1, first)
        return np.where(level > 0, np.sqrt(first * last), 0.0)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by an end mark, and where
    each text begins (one more entry at the end)."""
    found = words.split(texts)
    text = np.searchsorted(found.bounds[1:], np.arange(len(found.hashes)), side="right")
    bounds = found.bounds + np.arange(len(found.bounds))
    tokens = np.full(bounds[-1], END)
    tokens[np.arange(len(found.hashes)) + text] = found.hashes
    return tokens, bounds


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before; the first word follows an end mark."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return words.mix(before * np.uint64(0xBF58476D1CE4E5B9) + tokens)


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(pair: boolean, gram: hash, n) over all texts; an n-gram has a row for
    each stretch of texts that it was counted in."""

    def counted(held: list[np.ndarray], pair: bool) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(pair, len(gram)), pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))], ["pair", "gram", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in words.slices(batches, "text"):
            held.append(tokens_of(batch.column("text"))[0])
            if sum(map(len, held)) >= COUNTED_TOKENS:
                yield counted(held, False)
                yield counted([pairs_of(tokens) for tokens in held], True)
                held = []
        if held:
            yield counted(held, False)
            yield counted([pairs_of(tokens) for tokens in held], True)

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "pair boolean, gram bigint, n bigint")


def _bits(grams: np.ndarray, level: int | np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Four bits of each n-gram for a level, in its block of ``size`` bytes
    from ``start``: the first bits of all, then the second ones, and so on."""
    drawn = words.mix(grams + np.uint64(0x94D049BB133111EB) * np.asarray(level, np.uint64))
    first, span = 8 * start, 8 * size
    at = ((drawn & np.uint64(0xFFFFFFFF)) % span.view(np.uint64)).view(np.int64)
    step = ((drawn >> np.uint64(32) | np.uint64(1)) % span.view(np.uint64)).view(np.int64)
    yield first + at
    for _ in range(3):
        # Both are below the span, so one subtraction does for a division.
        at = at + step
        at -= span * (at >= span)
        yield first + at


@dataclass
class CountFilter:
    """The file that Spark brings to all workers, and where each block is in it."""

    name: str
    start: np.ndarray
    size: np.ndarray
    config: Filter

    def levels(self, grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
        """The level of each n-gram; 0 if the filter doesn't hold it.

        ``counts`` are the exact counts of n-grams where they are known, else 0.
        The filter surely holds the levels up to these, so it is asked for
        higher ones only."""
        held = np.memmap(SparkFiles.get(self.name), np.uint8, "r").view(np.ndarray)
        out = np.zeros(len(grams), np.int64)
        if counts is not None:
            out[counts > 0] = self.config.level(counts[counts > 0])
        block = grams.view(np.int64) % self.config.blocks
        # Block after block, so that the file is read in order; small types sort faster.
        open_ = np.argsort(block.astype(np.min_scalar_type(self.config.blocks)), kind="stable")
        asked, level, start, size = grams[open_], out[open_] + 1, self.start[block[open_]], self.size[block[open_]]
        while len(open_):
            there = np.ones(len(open_), np.int64)
            for at in _bits(asked, level, start, size):
                there &= held[at >> 3] >> (at & 7)
            kept = np.flatnonzero(there)
            open_, asked, level, start, size = (x[kept] for x in (open_, asked, level, start, size))
            out[open_] = level
            level += 1
        return out


def probabilities(one: np.ndarray, two: np.ndarray, before: np.ndarray, size: int, weight: float) -> np.ndarray:
    """Smoothed probabilities of words from their counts, those of their pairs
    with the word before and those of that word."""
    after = np.where(two > 0, two / np.maximum(np.maximum(before, two), 1), 0.0)
    return weight * after + (1 - weight) * (one + 1) / size


def exact_counts(kinds: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The counts of words by the sorted words and counts in ``known``; 0 for others."""
    keys, counts = known
    if not len(keys):
        return np.zeros(len(kinds), np.int64)
    at = np.minimum(np.searchsorted(keys, kinds), len(keys) - 1)
    return np.where(keys[at] == kinds, counts[at], 0)


def token_levels(held: CountFilter, distinct: tuple[np.ndarray, np.ndarray], tokens: np.ndarray, exact: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter's levels of all tokens, of their pairs and of the tokens
    before.  ``distinct`` holds the different tokens and which of them each token
    is, ``exact`` their counts where known."""
    kind, which = distinct
    one = held.levels(kind, exact)[which]
    pair, of_pair = np.unique(pairs_of(tokens), return_inverse=True)
    two = held.levels(pair)[of_pair]
    # The last token is an end mark, like the one before the first.
    return one, two, np.roll(one, 1)


def pair_weight(training: DataFrame, held: CountFilter, size: int, text_col: str, known: Broadcast | None = None) -> float:
    """The weight that makes all training texts likeliest when each token is
    predicted without its own occurrence.

    A token's probability depends only on its three levels, so it is enough to
    count how often each combination of levels occurs.  ``known`` holds
    frequent words and their exact counts, which spare questions to the filter."""
    config = held.config

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            tokens, _ = tokens_of(batch.column("text"))
            kind, which = np.unique(tokens, return_inverse=True)
            exact = exact_counts(kind, known.value) if known else None
            one, two, before = token_levels(held, (kind, which), tokens, exact)
            levels, n = np.unique((one * LEVELS + two) * LEVELS + before, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(levels), pa.array(n.astype(np.int64))], ["levels", "n"])

    texts = training.select(F.col(text_col).alias("text"))
    found = texts.mapInArrow(run, "levels bigint, n bigint").groupBy("levels").agg(F.sum("n").alias("n")).orderBy("levels").toArrow()
    levels, n = found["levels"].to_numpy(), found["n"].to_numpy()
    others = np.maximum(config.count(np.arange(LEVELS)) - 1, 0)
    counts = [others[levels // LEVELS**2], others[levels // LEVELS % LEVELS], others[levels % LEVELS]]
    logs = [float((n * np.log10(probabilities(*counts, size, w))).sum()) for w in config.pair_weights]
    return config.pair_weights[int(np.argmax(logs))]


def filled(counts: DataFrame, config: Filter) -> DataFrame:
    """The blocks of the filter (block, bits) from (pair, gram, n), and in rows
    of their own the words with their counts (gram, n)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "bits", "gram", "n"]
        held, tops = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for batch in batches:
            held.append(batch.column("gram").to_numpy().view(np.uint64))
            tops.append(config.level(batch.column("n").to_numpy()).astype(np.uint8))
            single = batch.filter(pc.invert(batch.column("pair")))
            none = [pa.nulls(single.num_rows, pa.int64()), pa.nulls(single.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, single.column("gram"), single.column("n")], names)
        grams, top = np.concatenate(held), np.concatenate(tops)
        own, which = np.unique(grams.view(np.int64) % config.blocks, return_inverse=True)
        entries = np.bincount(which, weights=top, minlength=len(own)).astype(np.int64)
        size = np.maximum(-(-entries * ENTRY_BITS // 8), LEAST_BYTES)
        start = np.cumsum(size) - size
        marks = np.zeros(8 * int(size.sum()), bool)
        for j in range(1, int(top.max(initial=0)) + 1):
            some = top >= j
            for at in _bits(grams[some], j, start[which[some]], size[which[some]]):
                marks[at] = True
        bits = np.packbits(marks, bitorder="little")
        for b, at, n in zip(own.tolist(), start.tolist(), size.tolist(), strict=True):
            row = [pa.array([b]), pa.array([bits[at : at + n].tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays([*row, pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names)

    # Dealt out by block before the sums, so that these need no further exchange.
    dealt = counts.withColumn("block", F.pmod("gram", F.lit(config.blocks))).repartition("block")
    summed = dealt.groupBy("block", "pair", "gram").agg(F.sum("n").alias("n"))
    return summed.select("pair", "gram", "n").mapInArrow(fill, "block bigint, bits binary, gram bigint, n bigint")


def gathered(blocks: DataFrame, config: Filter) -> CountFilter:
    """Write the blocks to one file, a few at a time, and have Spark bring it
    to all workers.  It stays until the session ends."""
    start, size = np.zeros(config.blocks, np.int64), np.ones(config.blocks, np.int64)
    folder = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    path = f"{folder}/{os.path.basename(folder)}.filter"
    with open(path, "wb") as file:
        # Blocks without n-grams share this empty byte.
        file.write(b"\0")
        for row in blocks.where("bits is not null").select("block", "bits").toLocalIterator():
            start[row.block], size[row.block] = file.tell(), len(row.bits)
            file.write(row.bits)
    blocks.sparkSession.sparkContext.addFile(path)
    return CountFilter(os.path.basename(path), start, size, config)


def build(counts: DataFrame, config: Filter) -> CountFilter:
    """The filter of (gram, n)."""
    return gathered(filled(counts.select(F.lit(True).alias("pair"), "gram", "n"), config), config)


def scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: Filter | None = None) -> DataFrame:
    """Score whole texts by a model of the words and word pairs in ``training``.

    For every row of ``docs``: the id, ``n_tokens`` (words and one end mark),
    ``n_known`` of them in the training texts, ``train_tokens`` in all of them,
    ``base_score`` (log10 probability by exact word counts plus one) and
    ``score`` (log10 probability by the filter).  Null and empty texts are the
    end mark alone."""
    config = config or Filter()
    spark = docs.sparkSession
    made = saved(filled(ngram_counts(training, text_col), config))
    vocabulary = made.where("gram is not null").select("gram", "n")
    kinds, total = vocabulary.agg(F.count("*"), F.sum("n")).first()
    total = total or 0
    size = total + kinds + 1
    held = gathered(made, config)

    # The count from which words are frequent enough to be among the exact ones.
    power = F.floor(F.log2("n")).cast("int")
    least, many = 1, 0
    for row in sorted(vocabulary.groupBy(power.alias("power")).agg(F.count("*").alias("grams")).collect(), reverse=True):
        many += row.grams
        if many > config.exact:
            least = 2 ** (row.power + 1)
            break
    frequent = vocabulary.where(F.col("n") >= least).toArrow()
    keys = frequent["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    known = spark.sparkContext.broadcast((keys[order], frequent["n"].to_numpy()[order]))
    weight = pair_weight(training, held, size, text_col, known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = config.count(np.arange(LEVELS))
        for batch in words.slices(batches, "text"):
            tokens, bounds = tokens_of(batch.column("text"))
            kind, which = np.unique(tokens, return_inverse=True)
            exact = exact_counts(kind, known.value)
            starts = bounds[:-1]
            levels = token_levels(held, (kind, which), tokens, exact)
            p = probabilities(*(counts[level] for level in levels), size, weight)
            seen = exact[which]
            rare = np.flatnonzero(seen == 0)
            rare_bounds = np.searchsorted(rare, bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("id"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.log10(seen + 1.0), starts)),
                    pa.array(np.add.reduceat(np.log10(p), starts)),
                    pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pa.array(tokens[rare].view(np.int64))),
                ],
                ["row", "id", "n_tokens", "n_known", "logs", "score", "rare"],
            )

    id_, text = F.col(id_col), F.col(text_col)
    source = docs.select(F.xxhash64(id_, text).alias("row"), id_.alias("id"), text.alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    scored = saved(
        source.mapInArrow(
            run, f"row bigint, id {id_type}, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>"
        )
    )
    # Words that are not among the frequent ones get their counts by a join.
    # Rows equal in id and text meet in one group, so sums are shared out.
    rare = scored.select("row", F.posexplode("rare").alias("at", "gram"))
    added = (
        rare.join(vocabulary.where(F.col("n") < least), "gram", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("at") == 0, 1)).alias("copies"),
            F.count("n").alias("known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"),
        )
        .select("row", (F.col("known") / F.col("copies")).cast("bigint").alias("known"), (F.col("more") / F.col("copies")).alias("more"))
    )
    return scored.drop("rare").join(added, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        "score",
    )
