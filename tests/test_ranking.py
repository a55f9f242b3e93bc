"""The bucketed rank and running-sum helpers equal a plain sort."""

from hypothesis import given, settings
from hypothesis import strategies as st

from propensa.operators import ranking

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.floats(min_value=-0.5, max_value=1.5, allow_nan=False), st.integers(0, 3)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(values)
def test_rank_within_matches_sort(spark, rows):
    data = [(g, v, f"k{i:03d}") for i, (g, v, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v double, k string")
    got = {r["k"]: r["rank"] for r in ranking.rank_within(df, ["g"], "v", ["k"], buckets=8).collect()}
    expected = {}
    for g in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: (d[1], d[2]))
        expected.update({d[2]: i + 1 for i, d in enumerate(ordered)})
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(values)
def test_running_below_matches_sums(spark, rows):
    totals = {}
    for g, v, w in rows:
        totals[(g, v)] = totals.get((g, v), 0) + w
    data = [(g, v, w) for (g, v), w in totals.items()]
    df = spark.createDataFrame(data, "g string, v double, w bigint")
    got = {(r["g"], r["v"]): r["w_below"] for r in ranking.running_below(df, ["g"], "v", ["w"], buckets=4).collect()}
    expected = {(g, v): sum(w2 for g2, v2, w2 in data if g2 == g and v2 < v) for g, v, _ in data}
    assert got == expected
