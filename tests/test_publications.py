"""The reports on whole records against plain Python, on an invented dump and on the given tables."""

from __future__ import annotations

import datetime as dt
import html
import random
import re
from collections import Counter, defaultdict, deque
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import sorted_rows
from pyspark.sql import functions as F

from tagtally.functions.markup import decode_entities, element_values, plain_text
from tagtally.operators import graph
from tagtally.operators.graph import connected_components, link_scores, pairs_in_groups, pairs_in_lists, steps_from
from tagtally.operators.records import attribute, record_texts
from tagtally.plans import publications as pubs
from tagtally.plans import scholars

TYPES = ["article", "book", "www"]
DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def invented_dump(seed=3):
    """Dump lines made up for these tests: several records on a line, tags in comments, odd names, copies, lost lines."""
    rng = random.Random(seed)
    names = ["Ana", "Bo", "Cy", "Dee", "Eva &amp; co", "J&ouml;rg", "Jörg", " Kim ", "", "<i>Lu</i>", "Z&#353;a", "&nosuch;", "&#x10FFFF;", "&#0;"]
    rows = []
    for f in range(6):
        lines = ["﻿<?xml?>", "<author>Before Any</author>"]
        for _ in range(60 if f == 0 else 12):
            kind = rng.choice(TYPES)
            attributes = "".join(rng.sample([f' key="k{rng.randrange(40)}"', f' mdate="{rng.choice(["2020-01-02", "2021-02-30", "x", "2021-03-04"])}"'], rng.randint(0, 2)))
            body = [f"<author{rng.choice(['', '', ' orcid=\"1\"'])}>{rng.choice(names)}</author>" for _ in range(rng.randint(0, 5))]
            body += [f"<title>{rng.choice(['On <i>Data</i>', 'on data!', 'Data &amp; Žs', '', 'A b 2', 'İx Straße'])}</title>"] * rng.randint(0, 2)
            body += [f"<year>{rng.choice(['1999', '2001', '2001', '20x1', '１９９９'])}</year>"] * rng.randint(0, 2)
            body += [f"<{t}>{rng.choice('VW')}</{t}>" for t in ("journal", "booktitle") if rng.random() < 0.6]
            body += [f"<url>u{len(lines) % 7}</url>"] * (len(lines) % 3)
            body.append(rng.choice(["<!-- </article> -->", "<author>Open", None, "<note>x</note>", "<books>", "<author>Tom</author> <!-- <www key=\"c\"> --> <author>Una</author>"]))
            record = [f"<{kind}{attributes}>", *body, *rng.choice([[f"</{kind}>"], [], [f"</{kind}></{kind}>"]])]
            lines += record if rng.random() < 0.8 else ["".join(x or "" for x in record)]
        path, offset = f"/in/{'_' if f == 5 else ''}f{f}.xml", 0
        for line in lines:
            rows.append((path, offset, DAY + dt.timedelta(days=f % 3), line))
            offset += len((line or "").encode()) + 1
    return rows + rows[::7]


@pytest.fixture(scope="module", params=["invented", "given"])
def dump(request, spark, data_root, tmp_path_factory):
    """(folder, rows, types): a table folder, the lines in it and its record types."""
    if request.param == "given":
        folder = f"{data_root}/sf0.001"
        table = pq.read_table(f"{folder}/bib_lines.parquet", columns=["path", "byte_offset", "modified_at", "line"])
        return folder, list(zip(*(c.to_pylist() for c in table.columns))), sorted(pq.read_table(f"{folder}/pub_types.parquet")["pub_type"].to_pylist())
    folder, rows = str(tmp_path_factory.mktemp("dump")), invented_dump()
    spark.createDataFrame(rows, "path string, byte_offset long, modified_at timestamp, line string").repartition(4).write.parquet(f"{folder}/bib_lines.parquet")
    spark.createDataFrame([(t, True) for t in TYPES], "pub_type string, in_default boolean").write.parquet(f"{folder}/pub_types.parquet")
    return folder, rows, TYPES


def landed(rows):
    return sorted({r for r in rows if r[3] is not None and r[0].rsplit("/", 1)[1][0] not in "_."})


def read_records(rows, types):
    """Records by a plain scan: each tag opens or ends one, each element goes to the open one."""
    names = "|".join(types)
    event = re.compile(rf"<({names})(\s[^>]*)?>|</(?:{names})>|<(author|title|year|journal|booktitle|url)(?:\s[^>]*)?>(?=(.*?)</\3>)")
    records, now, file = [], None, None
    for path, offset, landing, line in landed(rows):
        if path != file:
            now, file = None, path
        for m in event.finditer(line):
            if m[3]:
                if now is not None:
                    now[m[3]].append(m[4])
                continue
            now = None
            if m[1]:
                now = defaultdict(list, kind=m[1], at=(landing, path, offset, m.start()))
                key, mdate = (re.search(rf'\s{a}="([^"]*)"', m[2] or "") for a in ("key", "mdate"))
                now["key"] = key and key[1]
                try:
                    now["mdate"] = dt.date.fromisoformat(mdate[1]) if re.fullmatch(r"\d{4}-\d\d-\d\d", mdate[1]) else None
                except (TypeError, ValueError):
                    now["mdate"] = None
                records.append(now)
    return [r for r in records if r["key"] is not None]


@pytest.fixture(scope="module")
def records(dump):
    return read_records(dump[1], dump[2])


@pytest.fixture(scope="module")
def authors(records):
    """The distinct authors of every key."""
    result = defaultdict(set)
    for r in records:
        result[r["key"]] |= set(r["author"]) - {""}
    return result


def first(record, tag):
    return record[tag][0] if record[tag] else None


def plain(text):
    """html.unescape also knows HTML 5 names and maps numbers without a character."""
    return text and re.sub(r"&(?:#\w+|[A-Za-z]\w*);", lambda m: m[0] if m[0] in ("&nosuch;", "&#0;") else "\U0010ffff" if m[0] == "&#x10FFFF;" else html.unescape(m[0]),
                           re.sub("<[^>]*>", "", text))


def year_of(record):
    return int(first(record, "year")) if re.fullmatch("[0-9]{4}", first(record, "year") or "") else None


def test_current_records(spark, dump, records):
    newest = {}
    for r in sorted(records, key=lambda r: (r["mdate"] or dt.date.min, *r["at"])):
        newest[r["key"]] = (r["key"], r["kind"], r["mdate"], r["author"], *(first(r, t) for t in ("title", "year", "journal", "booktitle")))
    assert {r.key: tuple(r) for r in pubs.current_records(spark, dump[0]).collect()} == newest and newest


def test_coauthor_network(spark, dump, authors):
    expected = Counter(pair for names in authors.values() for pair in combinations(sorted(names, key=str.encode), 2))
    assert sorted_rows(pubs.coauthor_network(spark, dump[0])) == sorted((a, b, n) for (a, b), n in expected.items())


def distances(authors):
    keys = defaultdict(set)
    for key, names in authors.items():
        for name in names:
            keys[name].add(key)
    source = min(keys, key=lambda a: (-len(keys[a]), a.encode()))
    steps, queue = {source: 0}, deque([source])
    while queue:
        name = queue.popleft()
        for other in {o for k in keys[name] for o in authors[k]} - set(steps):
            steps[other] = steps[name] + 1
            queue.append(other)
    return keys, {name: steps.get(name) for name in keys}


def test_collaboration_distance(spark, dump, authors):
    assert {r.author: r.steps for r in pubs.collaboration_distance(spark, dump[0]).collect()} == distances(authors)[1]


def test_author_disambiguation(spark, dump, authors):
    expected = {}
    for name, own in distances(authors)[0].items():
        left = sorted(own, key=str.encode)
        while left:
            person, others, grew = {left[0]}, authors[left[0]] - {name}, True
            while grew:
                more = {k for k in left if k not in person and authors[k] & others}
                person, grew = person | more, bool(more)
                others |= {a for k in more for a in authors[k]} - {name}
            expected |= {(name, k): left[0] for k in person}
            left = [k for k in left if k not in person]
    assert {(r.author, r.key): r.person for r in pubs.author_disambiguation(spark, dump[0]).collect()} == expected


def test_author_name_variants(spark, dump):
    spelled = Counter(m for *_, line in landed(dump[1]) for m in re.findall(r"<author(?:\s[^>]*)?>(.*?)</author>", line))
    got = {r.author: (r.canonical, r.n) for r in pubs.author_name_variants(spark, dump[0]).collect()}
    assert got == {a: (re.sub(r"\s+", " ", plain(a)).strip(" "), n) for a, n in spelled.items()}


def test_duplicate_publications(spark, dump, records):
    groups = defaultdict(set)
    for r in records:
        title = "".join(re.findall(r"[^\W_]", plain(first(r, "title") or ""))).lower()
        names = frozenset(plain(a) for a in r["author"]) - {""}
        if title and names:
            groups[title, plain(first(r, "year")), names].add(r["key"])
    expected = {(k, min(keys)) for keys in groups.values() for k in keys if k != min(keys)}
    assert set(sorted_rows(pubs.duplicate_publications(spark, dump[0]))) == expected


def test_venue_newcomers(spark, dump, records):
    papers, people = defaultdict(set), defaultdict(set)
    for r in records:
        venue, year = first(r, "journal") if r["journal"] else first(r, "booktitle"), year_of(r)
        if venue is not None and year is not None:
            papers[venue, year].add(r["key"])
            people[venue, year] |= set(r["author"]) - {""}
    expected = []
    for (venue, year), keys in papers.items():
        earlier = {a for (v, y), names in people.items() if v == venue and y < year for a in names}
        expected.append((venue, year, len(keys), len(people[venue, year]), len(people[venue, year] - earlier)))
    assert sorted_rows(pubs.venue_newcomers(spark, dump[0])) == sorted(expected)


def test_title_term_trends(spark, dump, records):
    keys, words = defaultdict(set), defaultdict(set)
    for r in records:
        if r["title"] and year_of(r) is not None:
            keys[year_of(r)].add(r["key"])
            for word in re.findall(r"[^\W_]+", plain(first(r, "title"))):
                words[year_of(r), word.lower()].add(r["key"])
    got = {(r.year, r.word): (r.n, r.share) for r in pubs.title_term_trends(spark, dump[0]).collect()}
    assert got == {(y, w): (len(k), len(k) / len(keys[y])) for (y, w), k in words.items()}


def test_topic_experts(spark, dump, records):
    keys = defaultdict(set)
    for r in records:
        for word in re.findall(r"[^\W_]+", plain(first(r, "title")) or ""):
            for author in set(r["author"]) - {""}:
                keys[word.lower(), author].add(r["key"])
    ranked = defaultdict(list)
    for (word, author), k in keys.items():
        ranked[word].append((-len(k), author.encode(), author))
    expected = {(word, i, a, -n) for word, all_ in ranked.items() for i, (n, _, a) in enumerate(sorted(all_)[:5], 1)}
    assert {tuple(r) for r in scholars.topic_experts(spark, dump[0]).collect()} == expected and expected


def test_topic_experts_count_an_author_in_one_task_unless_frequent(spark, scratch):
    """Made-up publications, some entered twice with other titles: one author on all of them and 400 on a few each."""
    words, used, lines = ["ant", "bee", "cat", "dog", "elk"], defaultdict(set), []
    for i in range(900):
        key, people, title = f"k{i % 700}", ["Zoe", f"A{i % 400}"], [words[i % 5], words[i % 3], words[i // 700]]
        lines += [f'<article key="{key}">', *(f"<author>{a}</author>" for a in people), f"<title>{' '.join(title)}</title>", "</article>"]
        for word, author in ((w, a) for w in title for a in people):
            used[word, author].add(key)
    lines += ['<article key="no title">', "<author>Zoe</author>", "</article>", '<article key="no author">', "<title>ant</title>", "</article>"]
    spark.createDataFrame([("/in/a.xml", 100 * i, DAY, x) for i, x in enumerate(lines)],
                          "path string, byte_offset long, modified_at timestamp, line string").write.parquet(f"{scratch}/bib_lines.parquet")
    spark.createDataFrame([("article", True)], "pub_type string, in_default boolean").write.parquet(f"{scratch}/pub_types.parquet")
    best = {w: sorted((-len(keys), a) for (x, a), keys in used.items() if x == w)[:5] for w in words}
    found = scholars.topic_experts(spark, scratch)
    assert sorted_rows(found) == sorted((w, i, a, -n) for w in words for i, (n, a) in enumerate(best[w], 1))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(author#\d+, \d+\)", plan)  # whole authors move, not their words


def test_author_profiles(spark, dump, records):
    expected = {}
    for name in {a for r in records for a in r["author"]} - {""}:
        own = [r for r in records if name in r["author"]]
        papers = [r for r in own if r["kind"] != "www"]
        years = [int(y) for r in papers for y in r["year"] if re.fullmatch("[0-9]{4}", y)]
        venues = Counter(v for v, _ in {(v, r["key"]) for r in papers for v in r["journal"] + r["booktitle"] if v})
        expected[name] = (
            len({r["key"] for r in papers}), len({a for r in papers for a in r["author"]} - {"", name}),
            min(years, default=None), max(years, default=None), min(venues, key=lambda v: (-venues[v], v.encode()), default=None),
            sorted({u for r in own if r["kind"] == "www" for u in r["url"]}, key=str.encode))
    assert {r.author: tuple(r)[1:] for r in scholars.author_profiles(spark, dump[0]).collect()} == expected


def exact_scores(groups):
    """The scores of all members as the solution of their linear equations."""
    names = sorted({m for g in groups for m in g})
    weights = np.zeros((len(names), len(names)))
    for group in groups:
        at = [names.index(m) for m in group]
        weights[np.ix_(at, at)] += 1
    np.fill_diagonal(weights, 0)
    parts = weights / np.maximum(weights.sum(axis=0), 1)
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * parts, np.full(len(names), 0.15))))


def test_author_influence(spark, dump, authors):
    expected = exact_scores(authors.values())
    got = {r.author: r.score for r in scholars.author_influence(spark, dump[0]).collect()}
    assert got.keys() == expected.keys() and all(abs(got[a] / s - 1) < 0.01 for a, s in expected.items())


def test_lists_of_any_length_give_each_pair_once(spark):
    lists = {0: [], 1: ["a"], 2: ["b", "a"], 3: ["é", "a", "z", "B"], 4: [f"n{i}" for i in range(23)], 5: [f"m{i}" for i in range(4)]}
    got = pairs_in_lists(spark.createDataFrame(list(lists.items()), "key long, members array<string>"), block=4).collect()
    expected = [(k, a, b) for k, names in lists.items() for a, b in combinations(sorted(names, key=str.encode), 2)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_lists_are_dealt_to_tasks_by_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_PAIRS", 500)
    lists = spark.createDataFrame([(i, [f"n{j}" for j in range(20)]) for i in range(40)], "key long, members array<string>")
    for block in (4, 100):  # above and below the length of the lists
        made = pairs_in_lists(lists, block).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in made) == 40 * 190
        assert max(r["count"] for r in made) < 40 * 190 / 4
    assert pairs_in_lists(lists.select("key", F.lit(None).cast("array<string>").alias("members"))).count() == 0


def test_scores_of_a_hub_a_chain_and_a_large_group(spark):
    groups = [*((0, i) for i in range(1, 200)), *((i, i + 1) for i in range(300, 340)), range(195, 305), (999,)]
    members = spark.createDataFrame([(k, m) for k, g in enumerate(groups) for m in g], "key long, member long")
    got, expected = {r.member: r.score for r in link_scores(members).collect()}, exact_scores(groups)
    assert expected.pop(999) == pytest.approx(0.15)
    assert got.keys() == expected.keys() and all(abs(got[m] / s - 1) < 0.01 for m, s in expected.items())
    assert link_scores(members.where("false")).count() == 0


def test_related_venues(spark, dump, records):
    people = defaultdict(set)
    for r in records:
        venue = first(r, "journal") if r["journal"] else first(r, "booktitle")
        if venue is not None:
            people[venue] |= set(r["author"]) - {""}
    expected = {(a, b, len(people[a] & people[b]), len(people[a] & people[b]) / len(people[a] | people[b]))
                for a, b in combinations(sorted(people, key=str.encode), 2) if people[a] & people[b]}
    assert {tuple(r) for r in scholars.related_venues(spark, dump[0]).collect()} == expected


def test_records_are_the_same_in_small_chunks(spark):
    rows = [r for r in invented_dump(8) if r[0][4] != "_"]
    lines = spark.createDataFrame(rows, "path string, byte_offset long, modified_at timestamp, line string").repartition(3)
    expected = Counter((r["key"], tuple(r["author"])) for r in read_records(rows, TYPES))
    for chunk, block in ((1, 1), (60, 2), (1 << 20, 4096)):
        found = record_texts(lines, TYPES, ["author"], chunk, block)
        keyed = found.select(attribute("record.head", "key").alias("key"), element_values(F.col("text"), "author").alias("a")).where("key is not null")
        assert Counter((r.key, tuple(r.a)) for r in keyed.collect()) == expected
    assert record_texts(lines, [], ["author"]).count() == 0 and record_texts(lines.where("false"), TYPES, ["author"]).count() == 0


def test_entities_and_markup(spark):
    cases = {"a&amp;ouml;": "a&ouml;", "&#39;&#x4E2D;&apos;": "'中'", "&#xD800;&#99999999;&bogus;&amp": "&#xD800;&#99999999;&bogus;&amp",
             "<b>x</b> &lt;i&gt; &sup2;": "x <i> ²", "": "", None: None}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.p for r in df.select("t", plain_text(F.col("t")).alias("p")).collect()} == cases
    assert df.where(decode_entities(F.col("t")) == "").count() == 1


def test_a_text_is_worked_out_once_for_its_entities(spark):
    texts = spark.createDataFrame([("a &amp; b",), ("c",), (None,)], "text string").select(decode_entities(F.reverse(F.reverse("text"))).alias("text"))
    assert sorted_rows(texts.where("text is not null")) == [("a & b",), ("c",)]
    assert texts._jdf.queryExecution().optimizedPlan().toString().count("reverse(reverse(") == 1


def test_duplicates_are_joined_without_taking_records_apart_again(spark, dump):
    plan = pubs.duplicate_publications(spark, dump[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "same" in plan and "regexp" not in plan


def test_large_groups_give_every_pair_once(spark):
    sizes = {"one": 1, "two": 2, "many": 1000}
    members = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)], "key string, member long")
    got = pairs_in_groups(members).groupBy("key").agg(F.count(F.lit(1)), F.countDistinct("a", "b"), F.expr("count_if(a >= b)"))
    assert sorted_rows(got) == [("many", 499500, 499500, 0), ("two", 1, 1, 0)]


def test_components_and_steps_on_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(70)]
    hub = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *hub, (5, 5), (None, 3), (69, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(71)} | {i: 1000 for i in range(1000, 1400)}
    few = chain[:12] + hub
    members = spark.createDataFrame([(k, m) for k, link in enumerate(few) for m in link], "key long, member long")
    start = spark.createDataFrame([(0,), (1000,)], "member long")
    assert {r.member: r.steps for r in steps_from(start, members).collect()} == {i: i for i in range(13)} | {1000: 0} | {i: 1 for i in range(1001, 1400)}
    assert connected_components(links.where("false")).count() == 0


def test_components_of_links_that_differ_each_time_they_are_read(spark):
    def star(batches):
        centre = random.Random().randrange(1, 400)  # another one for every reading
        for batch in batches:
            nodes = [n for n in batch.column(0).to_pylist() if n != centre]
            yield pa.record_batch([pa.array([centre] * len(nodes), pa.int64()), pa.array(nodes, pa.int64())], ["a", "b"])

    links = spark.range(400).coalesce(1).mapInArrow(star, "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(i, 0) for i in range(400)}
