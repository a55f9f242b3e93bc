"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from what it looks like, what its
neighbours look like, and how likely labels follow each other.  The
forward-backward probabilities of "good", weighted by the length of the lines,
make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm import words

LINE_FEATURES = [
    "symbols", "capitals", "digits", "marks", "word_length", "repeated_words", "repeated_runs", "length", "blank"
]
# The characters of each kind, by byte.
_SYMBOLS, _MARKS = b"#*$%&|<>@^~=+_{}[]\\/", b"!?.,;:'\"()-"


@dataclass(frozen=True)
class Training:
    """``documents`` bounds the labelled texts that the model is fitted on,
    ``lines`` their length: longer texts are scored, but not learned from."""

    documents: int = 4000
    lines: int = 256
    steps: int = 200
    penalty: float = 1e-3


@dataclass
class LineModel:
    """``weights`` (features of a line, its two neighbours, constant) for good
    against bad; ``follow`` is the gain when two neighbours share a label;
    ``level`` and ``slope`` turn the share of good text into a probability;
    ``empty`` is that of a text without lines."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    follow: float
    level: float = 0.0
    slope: float = 1.0
    empty: float = 0.0


def _kinds() -> np.ndarray:
    kind = np.zeros((4, 256))
    kind[0, list(_SYMBOLS)] = 1
    kind[1, 65:91] = 1
    kind[2, 48:58] = 1
    kind[3, list(_MARKS)] = 1
    return kind


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the length of the lines in bytes, and where the
    lines of each text begin (one more entry at the end)."""
    found = words.split(texts)
    data, at = found.data, found.text_start
    size = np.diff(at)
    ends = np.union1d(np.flatnonzero(data == 10) + 1, at[1:][size > 0])
    if len(ends) == 0:
        return np.zeros((0, len(LINE_FEATURES))), np.zeros(0), np.zeros(len(at), np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    length = (ends - starts).astype(np.float64)
    shares = [np.add.reduceat(kind[data], starts) / length for kind in _kinds()]
    line = np.searchsorted(starts, found.start, side="right") - 1
    n = np.bincount(line, minlength=len(starts)).astype(np.float64)
    letters = np.bincount(line, weights=found.end - found.start, minlength=len(starts))
    text = np.searchsorted(at, found.start, side="right")

    def seen_before(keys: np.ndarray, of: np.ndarray, line: np.ndarray) -> np.ndarray:
        first = np.zeros(len(keys), bool)
        first[np.unique(words.mix(keys ^ words.mix(of.astype(np.uint64))), return_index=True)[1]] = True
        return np.bincount(line, weights=~first, minlength=len(starts))

    again = seen_before(found.hashes, line, line)
    runs = words.sequences(found.hashes, 4)
    inside = np.flatnonzero(text[: len(runs)] == text[3:]) if len(runs) else np.zeros(0, np.int64)
    run_again = seen_before(runs[inside], text[inside], line[inside])
    some = np.maximum(n, 1)
    features = np.stack(
        [*shares, np.minimum(letters / some, 30) / 10, again / some, run_again / some, np.log1p(n) / 5, (n == 0) * 1.0],
        axis=1,
    )
    return features, length, np.searchsorted(starts, at)


def _with_neighbours(features: np.ndarray, bounds: np.ndarray, model: LineModel) -> np.ndarray:
    """Scaled features of each line, of the one before and of the one after in
    the same text (0 where there is none), and a constant."""
    x = (features - model.mean) / model.scale
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    inner = bounds[(bounds > 0) & (bounds < len(x))]
    before[inner], after[inner - 1] = 0, 0
    return np.concatenate([x, before, after, np.ones((len(x), 1))], axis=1)


def marginals(gain: np.ndarray, bounds: np.ndarray, follow: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``gain`` is the log-odds of good for each line alone.  Returns the
    probability that a line is good, the probability that it shares the label
    of the line before (0 for first lines), and each text's log-normaliser."""
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    first, n = bounds[:-1][order], n[order]
    steps = int(n[0]) if len(n) else 0
    alive = [int(np.searchsorted(-n, -t, side="left")) for t in range(steps)]
    stay = 1 / (1 + np.exp(-follow))
    # Factors of bad and good, scaled to a sum of 1 so that nothing overflows.
    good = 1 / (1 + np.exp(-np.clip(gain, -500, 500)))
    factor = np.stack([1 - good, good], axis=1)
    forward, backward = np.zeros_like(factor), np.ones_like(factor)
    total = np.zeros(len(n))
    for t in range(steps):
        at = first[: alive[t]] + t
        f = factor[at]
        if t:
            p = forward[at - 1]
            f = f * (stay * p + (1 - stay) * p[:, ::-1])
        scale = f.sum(axis=1)
        total[: alive[t]] += np.log(scale)
        forward[at] = f / scale[:, None]
    for t in range(steps - 1, 0, -1):
        at = first[: alive[t]] + t
        b = backward[at] * factor[at]
        b = stay * b + (1 - stay) * b[:, ::-1]
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    p_good = both[:, 1] / both.sum(axis=1) if len(both) else np.zeros(0)
    same = np.zeros(len(gain))
    if len(gain) > 1:
        a, b = forward[:-1], factor[1:] * backward[1:]
        equal = stay * (a * b).sum(axis=1)
        other = (1 - stay) * (a * b[:, ::-1]).sum(axis=1)
        same[1:] = equal / (equal + other)
        same[bounds[:-1][np.diff(bounds) > 0]] = 0
    return p_good, same, total


def fit(features: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray, training: Training) -> LineModel:
    """Maximum-likelihood weights; every line has the label of its text.  With
    no labels at all, every line is as likely good as bad."""
    columns = len(LINE_FEATURES)
    x = np.concatenate([np.zeros((0, columns)), *features])
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in features], dtype=np.int64)]).astype(np.int64)
    scale = x.std(axis=0) if len(x) else np.ones(columns)
    model = LineModel(x.mean(axis=0) if len(x) else np.zeros(columns), np.where(scale > 1e-9, scale, 1.0), np.zeros(3 * columns + 1), 0.0)
    if len(x) == 0:
        return model
    x = _with_neighbours(x, bounds, model)
    y = np.repeat(labels, np.diff(bounds)).astype(np.float64)
    # Texts count alike, however many lines they have.
    weight = np.repeat(1 / np.maximum(np.diff(bounds), 1), np.diff(bounds)) / len(labels)
    pairs = np.ones(len(y))
    pairs[bounds[:-1][np.diff(bounds) > 0]] = 0
    params, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, training.steps + 1):
        p, same, _ = marginals(x @ params[:-1], bounds, params[-1])
        slope = np.append(x.T @ (weight * (y - p)), (weight * (pairs - same)).sum()) - training.penalty * params
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        params = params + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.weights, model.follow = params[:-1], float(params[-1])
    p, _, _ = marginals(x @ model.weights, bounds, model.follow)
    share = shares(p, np.concatenate(lengths), bounds)
    level, slope = 0.0, 1.0
    z = _odds(share)
    for _ in range(50):
        q = 1 / (1 + np.exp(-(level + slope * z)))
        g = np.array([(labels - q).sum() - 0.1 * level, ((labels - q) * z).sum() - 0.1 * (slope - 1)])
        w = q * (1 - q)
        h = np.array([[w.sum() + 0.1, (w * z).sum()], [(w * z).sum(), (w * z * z).sum() + 0.1]])
        level, slope = np.array([level, slope]) + np.clip(np.linalg.solve(h, g), -1, 1)
    model.level, model.slope = float(level), float(max(slope, 0.01))
    return model


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def shares(good: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of each text that is good, by length of its lines; 0 without lines."""
    total = np.concatenate([[0], np.cumsum(good * length)])
    size = np.concatenate([[0], np.cumsum(length)])
    return np.diff(total[bounds]) / np.maximum(np.diff(size[bounds]), 1e-9)


def scores(texts: pa.Array, model: LineModel) -> np.ndarray:
    """The probability that each text is good; null and empty texts have that
    of the labelled ones, or 0 if none are labelled."""
    features, length, bounds = line_features(texts)
    p, _, _ = marginals(_with_neighbours(features, bounds, model) @ model.weights, bounds, model.follow)
    out = 1 / (1 + np.exp(-(model.level + model.slope * _odds(shares(p, length, bounds)))))
    return np.where(np.diff(bounds) > 0, out, model.empty)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", training: Training | None = None) -> LineModel:
    """Fit the model on at most ``training.documents`` labelled texts, chosen
    by a hash of their id.  Rows without id, text or label aren't learned
    from; of an id with several labels the lowest counts."""
    training = training or Training()
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training.documents)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            x, length, bounds = line_features(batch.column("text"))
            keep = [i for i in range(batch.num_rows) if bounds[i + 1] - bounds[i] <= training.lines]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").cast(pa.string()).take(pa.array(keep, pa.int64())),
                    batch.column("label").take(pa.array(keep, pa.int64())),
                    pa.array([x[bounds[i] : bounds[i + 1]].tobytes() for i in keep], pa.binary()),
                    pa.array([length[bounds[i] : bounds[i + 1]].tobytes() for i in keep], pa.binary()),
                ],
                ["id", "label", "features", "lengths"],
            )

    # The chosen labels are few by the bound above, so they go to every task.
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .mapInArrow(features, "id string, label int, features binary, lengths binary")
        .orderBy("id", "features")
        .limit(training.documents)
        .toPandas()
    )
    empty = rows["lengths"].str.len() == 0
    lined = rows[~empty]
    model = fit(
        [np.frombuffer(f).reshape(-1, len(LINE_FEATURES)) for f in lined["features"]],
        [np.frombuffer(f) for f in lined["lengths"]],
        lined["label"].to_numpy(dtype=np.float64),
        training,
    )
    if empty.any():
        model.empty = float((rows["label"][empty].sum() + 0.5) / (empty.sum() + 1))
    return model


def score(docs: DataFrame, model: LineModel, text_col: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the model's score of each whole text, from 0 to 1; without
    the text itself unless ``keep_text``."""
    rest = [c for c in docs.columns if c not in (name, text_col)]
    packed = docs.select(F.struct(*rest).alias("rest"), F.col(text_col).alias("text"))
    text = ["text"] * keep_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield batch.select(["rest", *text]).append_column("score", pa.array(scores(batch.column("text"), model)))

    kind = packed.schema["rest"].dataType.simpleString()
    scored = packed.mapInArrow(run, f"rest {kind}, {'text string, ' * keep_text}score double")
    columns = [F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns if c in rest or c == text_col and keep_text]
    return scored.select(*columns, F.col("score").alias(name))
