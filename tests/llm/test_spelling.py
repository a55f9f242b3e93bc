"""Spelling variants against a brute force.  All words are made up."""

import random
from collections import Counter

from propensa.llm import spelling


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def by_hand(counts):
    near = {w: [v for v in counts if v != w and abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rnd = random.Random(6)
    counts = Counter()
    for _ in range(40):
        word = "".join(rnd.choice("abcé") for _ in range(rnd.randint(7, 10)))
        for _ in range(12):
            counts[word] = rnd.choice([2, 3, 20, 30, 200, 2500])
            at, letter = rnd.randrange(len(word)), rnd.choice("abcé")
            word = rnd.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            word = word if len(word) > 6 else word + "abc"
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    got = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    assert got == by_hand(counts)
    assert any(form and root != form for _, form, root, *_ in got)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_and_their_counts(spark):
    texts = ["Ordinary ORDINARY ordinary2ordinary", "École écoleeee ÉCOLEEEE Écoleeee", None, "", "short shorts", "x" * 50_000 + " once-only"]
    df = spark.createDataFrame([(t, 5) for t in [*texts, texts[5]]], "text string, word int")
    got = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert got == {"ordinary": 4, "x" * 50_000: 2, "Écoleeee": 2}
