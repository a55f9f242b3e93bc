"""Near duplicates and repeated passages against brute force.  All texts are made up."""

import random

import pytest

import corpus_pipeline
from propensa.llm import near_duplicates, repeated_passages

VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(rnd, n):
    return [rnd.choice(VOCABULARY) for _ in range(n)]


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    base = prose(rnd, 120)
    rows = [(i, " ".join(prose(rnd, 60))) for i in range(100, 130)]
    for i in range(40):  # copies with up to six changed words, on both sides of the threshold
        copy = list(base)
        for _ in range(i % 7):
            copy[rnd.randrange(len(copy))] = f"new{rnd.random()}"
        rows.append((i, " ".join(copy)))
    rows += [(50, " ".join(base).upper()), (51, "one two"), (52, "ONE\ttwo\n"), (53, "two one"), (54, ""), (55, None), (56, " \n "), (57, None)]
    rows += [(58, "x" * 50_000), (59, "mid\xa0dle word é"), (60, "mid dle word é")]
    return rows


def groups_of(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block", [1024, 8])
def test_groups_equal_brute_force(spark, texts, block):
    df = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    got = near_duplicates.near_duplicates(df, config=near_duplicates.SetSketch(block=block)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_of(texts)


def test_one_of_each_group_with_repeated_ids_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (2, "quite another text of its own", "z"), (None, "nobody owns this text at all", "n"), (3, None, "q")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    got = near_duplicates.first_of_each_group(df)
    assert got.columns == df.columns
    assert sorted(r.row for r in got.collect()) == ["n", "q", "x", "z"]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(df).count() == 0
    assert near_duplicates.first_of_each_group(df).count() == 0
    assert repeated_passages.repeated_passages(df).count() == 0
    assert repeated_passages.without_repeats(df).count() == 0


def test_similarity_estimate_is_close():
    import numpy as np

    config = near_duplicates.SetSketch()
    rng = np.random.default_rng(1)
    for share in (0.5, 0.85, 1.0):
        both, one, two = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (int(2000 * share), 1000 - int(1000 * share), 1000 - int(1000 * share)))
        a, b = np.concatenate([both, one]), np.concatenate([both, two])
        est = near_duplicates.similarity(near_duplicates.registers(a, config), near_duplicates.registers(b, config)[None], len(a), np.array([len(b)]), config)[0]
        assert abs(est - len(both) / (len(both) + len(one) + len(two))) < 0.15
        union = near_duplicates.registers(np.concatenate([a, b]), config)
        assert (union == np.maximum(near_duplicates.registers(a, config), near_duplicates.registers(b, config))).all()


def test_passages_are_cut_to_one_copy(spark):
    rnd = random.Random(5)
    long, short, twice = prose(rnd, 70), prose(rnd, 49), prose(rnd, 55)
    rows = [(i, " ".join(prose(rnd, 30 + i) + long + prose(rnd, 20))) for i in range(20)]
    rows += [(30 + i, " ".join(prose(rnd, 30) + short + prose(rnd, 30))) for i in range(5)]
    rows += [(40, " ".join(twice + ["between"] + twice)), (41, " ".join(long)), (42, None), (43, ""), (44, "few words")]
    df = spark.createDataFrame([(*r, "kept", 7) for r in rows], "doc_id bigint, text string, places string, row int").repartition(4)
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(df).collect()}
    holders = set(range(20)) | {41}
    assert len(holders - set(found)) == 1 and set(found) - holders == {40}
    for i, r in found.items():
        assert [s["last"] - s["first"] + 1 for s in r.spans] == [55 if i == 40 else 70] == [r.n_words]
        assert r.source_ids == ([40] if i == 40 else list(holders - set(found)))
    cut = repeated_passages.without_repeats(df)
    assert cut.columns == df.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    before = dict(rows)
    assert len(left) == len(rows) and left[42] is None
    assert sum(" ".join(long) in (t or "") for t in left.values()) == 1
    assert left[40].split() == twice + ["between"]
    assert all(left[i] == before[i] for i in before if i not in found)


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    text = prose(random.Random(8), 100)
    copy = [*text[:30], "changed", *text[31:70], "changed", *text[71:]]
    a, b = shingles(" ".join(text)), shingles(" ".join(copy))
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(copy))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]
