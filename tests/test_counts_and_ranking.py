"""Count-line parsing, grouped counts and rankings, checked against plain
Python over small tables (including generated ones)."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import sorted_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtally.operators.aggregate import count_by_key, count_histogram, one_per_count, sum_by_key
from tagtally.operators.ranking import (
    number_in_order,
    rank_by_count,
    top_distinct_counts,
    top_k,
    with_top_count_ties,
)


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "author STRING, n BIGINT")


TIES = [("A", 9), ("B", 9), ("C", 8), ("D", 7), ("E", 7), ("F", 6), ("G", 5), ("H", 4)]


def test_ranking_collapses_ties(spark):
    got = top_distinct_counts(_counts(spark, TIES)).collect()
    assert [tuple(r) for r in got] == [("A", 9), ("C", 8), ("D", 7), ("F", 6), ("G", 5)]


def test_top_k_keeps_ties(spark):
    got = top_k(_counts(spark, TIES), 5, rank="rank").collect()
    assert [tuple(r) for r in got] == [(1, "A", 9), (2, "B", 9), (3, "C", 8), (4, "D", 7), (5, "E", 7)]


def test_ranking_edge_cases(spark):
    assert [tuple(r) for r in top_distinct_counts(_counts(spark, [("A", 10), ("A", 9)])).collect()] == [
        ("A", 10), ("A", 9)]
    assert [tuple(r) for r in top_distinct_counts(_counts(spark, [("B", 9), ("A", 9)])).collect()] == [("A", 9)]
    assert top_distinct_counts(_counts(spark, [])).collect() == []
    assert [tuple(r) for r in top_distinct_counts(_counts(spark, [("", 3), ("x", 3)])).collect()] == [("", 3)]


def test_ties_and_ranks(spark):
    counts = _counts(spark, TIES)
    assert sorted_rows(with_top_count_ties(counts, 2)) == [("A", 9, 1), ("B", 9, 1), ("C", 8, 2)]
    assert sorted_rows(rank_by_count(counts)) == [
        ("A", 9, 1), ("B", 9, 1), ("C", 8, 3), ("D", 7, 4), ("E", 7, 4), ("F", 6, 6), ("G", 5, 7), ("H", 4, 8)]
    assert sorted_rows(count_histogram(counts)) == [(4, 1), (5, 1), (6, 1), (7, 2), (8, 1), (9, 2)]


def test_byte_order(spark):
    names = ["a", "Z", "É", "\U00020000", "Ａ"]
    df = _counts(spark, [(n, 1) for n in names])
    got = [r.author for r in number_in_order(df, [F.col("author")]).orderBy("pos").collect()]
    assert got == ["Z", "a", "É", "Ａ", "\U00020000"]
    assert got == sorted(names, key=lambda s: s.encode())


names = st.text(alphabet=st.sampled_from(["a", "b", "B", " ", "é", "\U00020000", "\t"]), max_size=3)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, st.integers(-3, 6)), max_size=40), st.integers(1, 7))
def test_rankings_match_brute_force(spark, pairs, parts):
    df = _counts(spark, pairs).repartition(parts)
    # one author per distinct count, smallest name in byte order
    best = {}
    for a, n in pairs:
        if n not in best or a.encode() < best[n].encode():
            best[n] = a
    expected_one = sorted((a, n) for n, a in best.items())
    assert sorted_rows(one_per_count(df)) == expected_one
    top = sorted(best.items(), reverse=True)[:5]
    assert [tuple(r) for r in top_distinct_counts(df).collect()] == [(a, n) for n, a in top]
    # competition ranks
    ranks = sorted((a, n, 1 + sum(1 for _, m in pairs if m > n)) for a, n in pairs)
    assert sorted_rows(rank_by_count(df)) == ranks
    # global positions follow the byte order of (author, n)
    order = sorted(pairs, key=lambda p: (p[0].encode(), p[1]))
    pos = number_in_order(df, [F.col("author"), F.col("n")]).orderBy("pos").collect()
    assert [r.pos for r in pos] == list(range(1, len(pairs) + 1))
    assert [(r.author, r.n) for r in pos] == order
    # sums per name
    sums = Counter()
    for a, n in pairs:
        sums[a] += n
    lines = Counter(a for a, _ in pairs)
    assert sorted_rows(sum_by_key(df, "author")) == sorted((a, sums[a], lines[a]) for a in sums)


def test_counts_ignore_partitioning(spark):
    rng = random.Random(7)
    values = [rng.choice(["x", "y", "z", "hot"]) if rng.random() < 0.5 else "hot" for _ in range(500)]
    base = spark.createDataFrame([(v,) for v in values], "author STRING")
    expected = sorted(Counter(values).items())
    for parts in (1, 3, 16):
        assert sorted_rows(count_by_key(base.repartition(parts), "author")) == expected
