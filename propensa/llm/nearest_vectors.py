"""Exact top-k search by inner product as a Voronoi join.

1. Vectors are cut to whole steps and grouped by their nearest pivot and by
   how far from it they lie.  A group's summary is its count and its radius.
2. The summaries alone prove a least score for every group of queries: as many
   vectors as are asked for must reach it.
3. A vector is sent only to those query groups in which it may reach that
   score; for vectors that crowd together, this rules out most of the table.
4. Each group is solved in blocks, which keep the best of what streams past,
   and the blocks' results are merged.

Pivots only decide how much work is saved, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.storage import saved

# Longer vectors could give scores beyond 64 bits.
LONGEST = 2.0**31
# Products of sums below this are exact in double precision.
EXACT = 2.0**53


@dataclass(frozen=True)
class Search:
    """``k`` results a query.  Components count in steps of 1 / ``steps``.
    ``pivots`` bounds the vectors that are sent to all tasks.  A task holds up
    to about twice ``queries`` queries; ``block`` and ``blocks`` are the fewest
    vectors of a block and the most blocks that a group's vectors are dealt to."""

    k: int = 20
    steps: int = 64
    pivots: int = 128
    queries: int = 1024
    block: int = 1 << 14
    blocks: int = 64


def _ring(distance: np.ndarray) -> np.ndarray:
    """Distances in powers of the square root of two, rounded up."""
    return np.ceil(2 * np.log2(np.maximum(distance, 1.0))).astype(np.int64)


def _radius(ring: np.ndarray) -> np.ndarray:
    return 2.0 ** (ring / 2.0) * (1 + 1e-9)


def _whole(vectors: pa.Array, steps: int) -> tuple[np.ndarray, list[bytes]]:
    """The places of usable vectors, and their whole steps as 32-bit numbers."""
    places, out = [], []
    for i, v in enumerate(vectors):
        if v.is_valid and len(v) and v.values.null_count == 0:
            x = np.floor(np.asarray(v.values, dtype=np.float64) * steps)
            if np.isfinite(x).all() and np.linalg.norm(x) < LONGEST:
                places.append(i)
                out.append(x.astype(np.int32).tobytes())
    return np.array(places, np.int64), out


def _stepped(steps: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, vectors = _whole(batch.column("vector"), steps)
            kept = batch.drop_columns(["vector"]).take(pa.array(places))
            yield kept.append_column("vector", pa.array(vectors, pa.binary()))

    return run


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """Rows of ``size`` numbers; shorter vectors are filled up with zeros."""
    rows = np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in vectors), np.int32)
    return rows.reshape(len(vectors), size).astype(np.float64)


def _cell(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row and the ring around it."""
    squares = (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)[None, :]
    nearest = squares.argmin(axis=1)
    return nearest, _ring(np.linalg.norm(x - pivots[nearest], axis=1))


def _cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, ring = _cell(_matrix(batch.column("vector").to_pylist(), pivots.shape[1]), pivots)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(ring), batch.column("asked")], ["cell", "ring", "asked"])

    return run


@dataclass
class Plan:
    """What tasks need to know of all query groups: the cell and ring, the
    score that the best ``k`` surely reach, the team that solves it, and into
    how many blocks a team's queries and vectors are dealt."""

    pivots: np.ndarray
    cell: np.ndarray
    ring: np.ndarray
    least: np.ndarray
    team: np.ndarray
    query_blocks: np.ndarray
    vector_blocks: np.ndarray

    def team_of(self, cell: np.ndarray, ring: np.ndarray) -> np.ndarray:
        known = {(c, r): t for c, r, t in zip(self.cell.tolist(), self.ring.tolist(), self.team.tolist(), strict=True)}
        return np.array([known[c, r] for c, r in zip(cell.tolist(), ring.tolist(), strict=True)])

    def wanted(self, x: np.ndarray) -> np.ndarray:
        """For each row and team: whether the row may be among the best of any
        of the team's queries."""
        most = (x @ self.pivots.T)[:, self.cell] + np.linalg.norm(x, axis=1)[:, None] * _radius(self.ring)[None, :]
        teams = np.zeros((len(x), len(self.query_blocks)), bool)
        for team in range(len(self.query_blocks)):
            own = self.team == team
            teams[:, team] = (most[:, own] >= self.least[own]).any(axis=1)
        return teams


def plan(pivots: np.ndarray, groups: list[tuple[int, int, int, int]], config: Search) -> Plan:
    """Bounds and teams from the summaries (cell, ring, vectors, queries).

    For a query within r of pivot g and a vector within d of pivot p, the score
    is at least g.p - r|p| - (|g| + r) d."""
    cell, ring, n, asked = (np.array(c, np.int64) for c in zip(*sorted(groups, key=lambda g: (g[1], g[0])), strict=True))
    length, far = np.linalg.norm(pivots, axis=1), _radius(ring)
    queries = np.flatnonzero(asked)
    least = np.empty(len(queries))
    for i, q in enumerate(queries):
        g, r = cell[q], far[q]
        low = pivots[cell] @ pivots[g] - r * length[cell] - (length[g] + r) * far
        order = np.argsort(-low)
        # One more than k: the query itself is among the vectors.
        enough = np.searchsorted(np.cumsum(n[order]), config.k + 1)
        rounding = 1 + 1e-9 * (length[g] + r) * (length[cell] + far).max()
        least[i] = low[order[enough]] - rounding if enough < len(order) else -np.inf
    before = np.cumsum(asked[queries]) - asked[queries]
    team = np.unique(before // config.queries, return_inverse=True)[1]
    sizes = np.bincount(team, weights=asked[queries])
    vector_blocks = int(min(config.blocks, np.ceil(n.sum() / config.block)))
    return Plan(
        pivots,
        cell[queries],
        ring[queries],
        least,
        team,
        np.ceil(sizes / (2 * config.queries)).astype(np.int64),
        np.full(len(sizes), vector_blocks),
    )


def _dealt(made: Plan):
    """Send queries to every vector block of their team, and vectors to every
    query block of the teams that may need them."""
    names = ["team", "query_block", "vector_block", "is_vector", "id", "vector"]

    def rows(batch, place, team, query_block, vector_block, is_vector):
        part = batch.take(pa.array(place))
        columns = [pa.array(team), pa.array(query_block), pa.array(vector_block), pa.array(np.full(len(place), is_vector))]
        return pa.RecordBatch.from_arrays([*columns, part.column("id"), part.column("vector")], names)

    def spread(place, team, blocks):
        times = blocks[team]
        first = np.repeat(np.cumsum(times) - times, times)
        return np.repeat(place, times), np.repeat(team, times), np.arange(times.sum()) - first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 1024):
                batch = whole.slice(a, 1024)
                x = _matrix(batch.column("vector").to_pylist(), made.pivots.shape[1])
                draw = batch.column("draw").to_numpy()
                place, team = np.nonzero(made.wanted(x))
                place, team, block = spread(place, team, made.query_blocks)
                yield rows(batch, place, team, block, draw[place] % made.vector_blocks[team], True)
                place = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
                if len(place):
                    team = made.team_of(*_cell(x[place], made.pivots))
                    place, team, block = spread(place, team, made.vector_blocks)
                    yield rows(batch, place, team, draw[place] % made.query_blocks[team], block, False)

    return run


class Best:
    """The best ``k`` for each of some queries among the vectors seen so far;
    equal scores go by the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        _, first = np.unique(np.column_stack([ids, queries]), axis=0, return_index=True)
        self.ids, self.queries, self.k = ids[first], queries[first], k
        self.longest = np.linalg.norm(queries, axis=1).max()
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(self.ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self.longest * np.linalg.norm(vectors, axis=1).max() < EXACT:
            scores = self.queries @ vectors.T
        else:
            scores = self.queries.astype(np.int64) @ vectors.astype(np.int64).T
        own = self.ids[:, None] == ids[None, :]
        if len(ids) > self.k + 1 and np.isinf(self.least).any():
            # At most one of the k + 1 best is the query itself.
            self.least = np.maximum(self.least, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        query, place = np.nonzero((scores >= self.least[:, None]) & ~own)
        query, id_, score = (
            np.concatenate(pair)
            for pair in ((self.query, query), (self.id, ids[place]), (self.score, scores[query, place].astype(np.int64)))
        )
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], id_[kept], score[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def _solved(k: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, asked, best = None, [], None

        def found():
            if best is not None and len(best.query):
                columns = [best.ids[best.query], best.id, best.score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

        for batch in batches:
            blocks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("team", "query_block", "vector_block", "is_vector")])
            cuts = np.flatnonzero((np.diff(blocks, axis=1) != 0).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if a == b:
                    continue
                if (new := tuple(blocks[:3, a])) != key:
                    yield from found()
                    key, asked, best = new, [], None
                ids, vectors = batch.column("id")[a:b].to_numpy(), batch.column("vector")[a:b].to_pylist()
                if not blocks[3, a]:
                    asked.append((ids, _matrix(vectors, size)))
                elif asked:
                    best = best or Best(np.concatenate([i for i, _ in asked]), np.concatenate([v for _, v in asked]), k)
                    for c in range(0, len(ids), 1024):
                        best.add(ids[c : c + 1024], _matrix(vectors[c : c + 1024], size))
        yield from found()

    return run


def top_scores(vectors: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding", config: Search | None = None) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` best others for every row
    where ``asked`` holds; fewer if there are fewer.

    The score is the inner product of the vectors in whole steps; ties go to
    the smaller id.  Rows without an id, and vectors that are null, empty, hold
    a null or non-finite component or are longer than 2**31 steps take no part.
    Shorter vectors count as filled up with zeros.  A repeated row is a result
    of its own, but asks once; if different vectors share an id, all of them
    ask, and the best results of all are taken."""
    config = config or Search()
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"), F.col(vector_col).alias("vector"))
    stepped = source.where("id is not null").mapInArrow(_stepped(config.steps), "id bigint, asked boolean, vector binary")
    rows = saved(stepped.withColumn("draw", F.xxhash64("id").bitwiseAND(0xFFFFFF)))
    spark = vectors.sparkSession
    nothing = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    size = (rows.agg(F.max(F.length("vector"))).first()[0] or 0) // 4
    if size == 0:
        return nothing
    chosen = rows.select("vector", F.xxhash64("vector").alias("order")).distinct().orderBy("order").limit(config.pivots)
    pivots = _matrix([r.vector for r in chosen.collect()], size)
    cells = rows.mapInArrow(_cells(pivots), "cell bigint, ring bigint, asked boolean").groupBy("cell", "ring")
    groups = [tuple(r) for r in cells.agg(F.count("*"), F.count_if("asked")).collect()]
    if not any(asked for *_, asked in groups):
        return nothing
    made = plan(pivots, groups, config)
    key = ["team", "query_block", "vector_block"]
    blocks = int((made.query_blocks * made.vector_blocks).sum())
    solved = (
        rows.mapInArrow(_dealt(made), "team bigint, query_block bigint, vector_block bigint, is_vector boolean, id bigint, vector binary")
        .repartition(4 * blocks, *key)
        .sortWithinPartitions(*key, "is_vector")
        .mapInArrow(_solved(config.k, size), "query_id bigint, id bigint, score bigint")
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, config.k)
    return (
        solved.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "one"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "one.id", (-F.col("one.less")).alias("score"))
    )
