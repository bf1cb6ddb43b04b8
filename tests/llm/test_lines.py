"""The line store against a plain count of lines, while documents come and go."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tagtally.llm.cuckoo import CuckooFilter
from tagtally.llm.lines import LineStore

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def invented_documents():
    """Texts made up for these tests: lines shared by few and by all, odd white space, no text, a very long one."""
    rng = random.Random(5)
    lines = [f"line {i} of the pool" for i in range(40)] + ["", " ", "short", "Ünïcödé lïne É", "ünïcödé lïne é", "  A COMMON line\t", "a common LINE\r", "x y z trimmed "]
    texts = [None, "", "\n", "a common line"] + ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)]
    return {i: t for i, t in enumerate([*texts, "\n".join(f"own line {i}" for i in range(9000)) + "\na common line\na common line"])}


def expected(texts, shortest=10):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    first = {}
    for i in sorted(texts, reverse=True):
        first |= {key(line): i for line in (texts[i] or "").split("\n")}
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < shortest or first[key(x)] == i]
        result[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def cleaned(store, docs):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in store.clean(docs).collect()}


def test_lines_follow_insertions_and_deletions(spark):
    texts = invented_documents()
    table = lambda ids: spark.createDataFrame([(i, texts[i], "x") for i in ids], "doc_id long, text string, high string").repartition(3)
    store = LineStore(spark, full=5000)
    store.insert(table(range(30, 50)))
    store.insert(table(range(30)))          # smaller ids take lines over
    store.insert(table(range(50, len(texts))))  # more lines than the filters had room for
    assert store.shards > 1
    assert cleaned(store, table(texts)) == expected(texts)
    gone = [3, *range(10, 30), 64]
    store.delete(table(gone))
    left = {i: t for i, t in texts.items() if i not in gone}
    assert cleaned(store, table(left)) == expected(left)
    store.insert(table(gone))
    assert cleaned(store, table(texts)) == expected(texts)
    store.delete(table(texts))
    assert store.counts.count() == 0
    assert all(not any(r.filter) for r in store.filters.collect())


def test_odd_rows(spark):
    rows = [(None, "a line that all have"), (5, "a line that all have"), (5, "a line that all have\nmore"), (9, "a line that all have\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = LineStore(spark)
    store.insert(docs.where("false"))
    assert store.clean(docs.where("false")).count() == 0
    store.insert(docs)
    got = sorted((r.doc_id or 0, r.n_dropped, r.kept) for r in store.clean(docs).collect())
    assert got == [(0, 0, rows[0][1]), (5, 0, rows[1][1]), (5, 0, rows[2][1]), (9, 1, "more")]


def test_cuckoo_filter_holds_what_it_was_given():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 420_000, dtype=np.uint64)
    own, others = hashes[:400_000], hashes[400_000:]
    found = CuckooFilter()
    found.add(own[:150_000])
    found.add(own[150_000:])
    found = CuckooFilter(found.to_bytes())
    assert found.contains(own).all() and found.contains(others).mean() < 0.001
    found.remove(own[:399_000])
    assert found.contains(own[399_000:]).all() and found.contains(own[:399_000]).mean() < 0.001
    found.remove(own[399_000:])
    assert not found.marks.any()
    with pytest.raises(KeyError):
        found.remove(own[:1])
    with pytest.raises(OverflowError):
        found.add(np.arange(600_000, dtype=np.uint64))
