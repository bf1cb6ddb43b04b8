"""Rounds of influence scores."""

from __future__ import annotations

import pytest

from tagtally.operators.graph import link_scores
from tagtally.sources.tables import WorkTables


def test_rounds_of_scores_do_not_write_the_tables_again(spark, monkeypatch):
    groups = {"p": "abc", "q": "ab", "r": "cd", "s": "de", "t": "f", "u": "gh"}
    links = {}
    for names in groups.values():
        for a in names:
            for b in names:
                if a != b:
                    links.setdefault(a, []).append(b)
    exact = dict.fromkeys(links, 1.0)
    for _ in range(200):
        exact = {a: 0.15 + 0.85 * sum(exact[b] / len(links[b]) for b in near) for a, near in links.items()}

    written, put = [], WorkTables.put
    monkeypatch.setattr(WorkTables, "put", lambda self, name, df: (written.append(name), put(self, name, df))[1])
    members = spark.createDataFrame([(k, m) for k, names in groups.items() for m in names], "key string, member string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    found = {r["member"]: r["score"] for r in link_scores(members).collect()}
    assert found == pytest.approx(exact, rel=0.01)
    assert len(written) == len(set(written))
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
