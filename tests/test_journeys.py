"""Frequent journeys against an enumeration.  All sessions are made up."""

import itertools
import random

from propensa.plans import journeys
from tests import builders


def by_hand(sessions):
    """(converting, journey) of each session, then all their subsequences."""
    told = []
    for hits in sessions:
        kinds = [h.split("/") for h in hits]
        end = next((i for i, (kind, _) in enumerate(kinds) if kind == "C"), None)
        seen = [s for _, s in kinds[:end] if s != "-"]
        told.append((end is not None, tuple(s for s, _ in itertools.groupby(seen))))
    inside = lambda pattern, journey: all(s in rest for rest in [iter(journey)] for s in pattern)
    converting = [j for done, j in told if done]
    patterns = {p for j in set(converting) for n in range(1, len(j) + 1) for p in itertools.combinations(j, n)}
    counts = {p: (sum(inside(p, j) for j in converting), sum(inside(p, j) for done, j in told if not done)) for p in patterns}
    return {p: c for p, c in counts.items() if 20 * c[0] >= len(converting)}


def test_journeys_equal_an_enumeration(spark, scratch):
    rnd = random.Random(3)
    made = [[f"{rnd.choice('VVVVVVVVTcC')}/{rnd.choice(['a', 'b', 'c', '-'])}" for _ in range(rnd.randint(0, 12))] for _ in range(260)]
    builders.write_sessions(spark, scratch, [builders.session(i, "2024-03-10", f"u{i}" if i % 3 else None, hits=h) for i, h in enumerate([*made, None])])
    got = {tuple(r["sections"]): (r["converting"], r["other"]) for r in journeys.conversion_journeys(spark, scratch).collect()}
    assert got == by_hand(made) and max(map(len, got)) > 2


def test_nobody_converts(spark, scratch):
    builders.write_sessions(spark, scratch, [builders.session(1, "2024-03-10", "u1", hits=["V/a"])])
    assert journeys.conversion_journeys(spark, scratch).count() == 0
