"""Stretches of text that repeat themselves with a fixed period.

A run of period q that lasts three periods and ``min_words`` words agrees with
itself, q words further on, over at least max(2q, min_words - q) words.

1. Lags are taken in classes of doubling size.  For each class, all word
   sequences of the overlap that the class guarantees are indexed.
2. Neighbouring occurrences of a sequence in the same text, with a lag of the
   class, are seeds.  The sequence is no shorter than the lag, so the next
   occurrence within a run always lies one smallest period further on, and no
   other pairs need be formed.
3. A seed is extended along its diagonal, left and right, while words agree.  A
   table holds, for every lag, how far its diagonal is covered; seeds before
   that point are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm import words

Run = tuple[int, int, int]


@dataclass(frozen=True)
class Periods:
    """A run has at least ``min_words`` words (4 or more) and three periods."""

    min_words: int = 24

    def classes(self, n: int) -> Iterator[tuple[int, int, int]]:
        """(smallest lag, largest lag, guaranteed overlap) for a text of ``n`` words."""
        last = max(1, self.min_words // 3)
        yield 1, last, self.min_words - last
        while 3 * (last + 1) <= n:
            yield last + 1, 2 * last, 2 * (last + 1)
            last *= 2


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` codes, put together from halves."""
    out, have = words.mix(codes), 1
    while have < size and len(out):
        step = min(have, size - have)
        out = words.mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:] + np.uint64(step))
        have += step
    return out


def next_equal(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place whose value comes again, and the next place that has it."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    return order[:-1][same], order[1:][same]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at : min(at + step, n)] != b[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def runs(codes: np.ndarray, config: Periods) -> list[Run]:
    """(start, length, period) of all runs, by start, then period."""
    found = []
    for low, high, overlap in config.classes(len(codes)):
        first, second = next_equal(grams(codes, overlap))
        lag = second - first
        usable = (lag >= low) & (lag <= high)
        first, lag = first[usable], lag[usable]
        order = np.lexsort((first, lag))
        covered: dict[int, int] = {}
        for i, q in zip(first[order].tolist(), lag[order].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            left = _agreeing(codes[:i][::-1], codes[: i + q][::-1][: i])
            right = _agreeing(codes[i:-q], codes[i + q :])
            covered[q] = i + right
            length = left + right + q
            if length >= max(config.min_words, 3 * q):
                found.append((i - left, length, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def kept(n: int, found: list[Run]) -> np.ndarray:
    """Which of ``n`` words stay when every run is cut to its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def _candidates(found: words.Words, config: Periods) -> set[int]:
    """The texts that hold a sequence of the shortest overlap twice."""
    size = min(overlap for _, _, overlap in config.classes(3 * config.min_words))
    keys = words.sequences(found.hashes, size)
    text = np.searchsorted(found.bounds[1:], np.arange(len(keys)), side="right")
    inside = np.arange(len(keys)) + size <= found.bounds[1:][text]
    text = text[inside]
    first, _ = next_equal(keys[inside] + words.mix(text.astype(np.uint64)))
    return set(text[first].tolist())


def _marked(config: Periods):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            candidates = _candidates(words.split(batch.column("text")), config)
            n_words, spans, collapsed = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                # Bytes split at the six separators of words and at nothing else.
                own = (text or "").encode().split()
                found: list[Run] = []
                if i in candidates:
                    number: dict[bytes, int] = {}
                    found = runs(np.array([number.setdefault(w, len(number)) for w in own], np.uint64), config)
                n_words.append(len(own))
                spans.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                if found:
                    own = [own[k] for k in np.flatnonzero(kept(len(own), found))]
                collapsed.append(b" ".join(own).decode())
            span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(collapsed, pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )

    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", config: Periods | None = None) -> DataFrame:
    """A row for every row of ``docs``: the id, ``n_words``, ``runs`` and
    ``collapsed``, the words that stay when each run is cut to its first
    period, joined by one space.

    Words are runs of characters other than space and U+0009 to U+000D, and are
    compared as written.  A run has ``start`` (counted from 0), ``length`` and
    ``period`` in words; no word beside it continues its period, and no smaller
    period fits it.  Null and empty texts have no words and collapse to an
    empty text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    span = "struct<start: bigint, length: bigint, period: bigint>"
    found = source.mapInArrow(_marked(config or Periods()), f"id {id_type}, n_words bigint, runs array<{span}>, collapsed string")
    return found.withColumnRenamed("id", id_col)
