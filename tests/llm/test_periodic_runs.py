"""Periodic runs against a brute force.  All texts are made up."""

import random

import numpy as np
import pytest

from propensa.llm import periodic_runs
from propensa.llm.periodic_runs import Periods
from propensa.llm.queries import run_digests


def by_hand(words, least):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[start : end + q]
            smaller = any(all(part[i] == part[i + d] for i in range(len(part) - d)) for d in range(1, q))
            if end > start and len(part) >= max(least, 3 * q) and not smaller:
                found.append((start, len(part), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(rnd):
    for i in range(150):
        words = [rnd.choice("abcdefgh"[: 1 + i % 8]) for _ in range(rnd.randint(0, 60))]
        for _ in range(rnd.randint(0, 3)):
            period = [rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 25))]
            words += (period * 6)[: rnd.randint(3, 6 * len(period))]
        yield words


@pytest.mark.parametrize("least", [24, 10, 4])
def test_runs_equal_brute_force(least):
    rnd, total = random.Random(least), 0
    for words in texts(rnd):
        got = periodic_runs.runs(np.array([ord(w) for w in words], np.uint64), Periods(least))
        assert got == by_hand(words, least), words
        total += len(got)
    assert total > 50


def test_texts_and_digests(spark):
    import hashlib

    rnd = random.Random(9)
    made = [" ".join(w) for w in texts(rnd)]
    made += [None, "", " \n", "A b " * 20, "A b a b " * 10, "no\xa0break " * 30, "one two\x85three", "w " * 60_000]
    made += [" ".join(f"w{i % 5000}" for i in range(40_000))]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)], "doc_id bigint, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(df).collect()}
    digests = {r.doc_id: r for r in run_digests(df).collect()}
    assert len(got) == len(digests) == len(made)
    for i, text in enumerate(made):
        words = (text or "").encode().split()
        if len(words) > 1000:
            found = [(0, len(words), 1 if words[0] == words[1] else 5000)]
        else:
            found = by_hand(words, 24)
        assert [tuple(r) for r in got[i].runs] == found and got[i].n_words == len(words)
        gone = {w for s, n, p in found for w in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].collapsed == left.decode()
        d = digests[i]
        assert d.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()).hexdigest()
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (d.start, d.length, d.period) == (best or (None,) * 3)
        assert d.n_runs == len(found) and d.exponent_milli == (best and 1000 * best[1] // best[2])
    assert periodic_runs.periodic_runs(df.limit(0)).count() == 0
