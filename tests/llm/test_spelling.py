"""Spelling variants against all pairs of words in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tagtally.llm.spelling import near_words, spelling_forms


def near(a, b):
    """Exactly one inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts):
    result = {}
    for w, n in counts.items():
        others = [(-counts[v], v) for v in counts if near(w, v)]
        best = min(others, default=None)
        form = best[1] if best and -best[0] >= 2 * n else None
        result[w] = [form, w, n, len(others), counts[form] if form else None]
    for w in result:
        while result[result[w][1]][0]:
            result[w][1] = result[result[w][1]][0]
    return {w: tuple(x) for w, x in result.items()}


def invented_words(seed=1):
    """Occurrences of words made up for this test: few letters, so that many are near, ties, and a very long one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 8))) for _ in range(500)] + ["z" * 3000, "z" * 3001, "aaaaa", "aaaaaa"]
    return [w for w in words for _ in range(rng.choice([1, 2, 3, 3, 5, 11, 30]))] + [None, ""] * 4


def test_forms_equal_a_search_of_all_pairs(spark):
    words = invented_words()
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    table = spark.createDataFrame([(w, "x") for w in words], "word string, n string").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling_forms(table).collect()}
    assert got == expected(counts)
    assert spelling_forms(table.where("false")).count() == 0


def test_parts_that_many_words_share(spark):
    counts = {w: n for w, n in Counter(invented_words(2)).items() if w}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n_near, r.near_n, r.near) for r in near_words(table, candidates=7, letters_together=3000).collect()}
    for w in counts:
        others = sorted((-counts[v], v) for v in counts if near(w, v))
        # words of one letter have no half to share
        if min(map(len, [w, *(v for _, v in others)])) > 1:
            assert got.get(w) == ((len(others), -others[0][0], others[0][1]) if others else None)


def test_null_words_are_left_out(spark):
    table = spark.createDataFrame([("letter",), ("letter",), ("letter",), (None,)], "word string")
    assert [tuple(r) for r in spelling_forms(table).collect()] == [("letter", None, "letter", 3, 0, None)]
    assert spelling_forms(table.where(F.col("word").isNull())).count() == 0
