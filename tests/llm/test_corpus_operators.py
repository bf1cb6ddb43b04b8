"""The corpus operators against plain Python on small made-up tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tagtally.llm import chats, language, leaks, licenses, near_copies, neighbours, private, repeats, shards, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, alphabet="abcdefgh"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(n))


def invented_texts():
    """Null, empty, short, long, repeated and nearly repeated texts."""
    rng = random.Random(4)
    base, shared, long = sentence(rng, 80), sentence(rng, 45), sentence(rng, 9000)
    texts = [None, "", " \t\n", "one", "one", "a b c", "a a " * 60, base, base.upper(), long, long + " end", "\x00 é 中文 😀 " * 9]
    for _ in range(25):  # copies with a few words changed
        w = base.split()
        for _ in range(rng.randint(0, 4)):
            w[rng.randrange(len(w))] = "new"
        texts.append(" ".join(w))
    return texts + [f"{sentence(rng, 12)} {shared} {sentence(rng, 30)}" for _ in range(12)]


TEXTS = invented_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i % 3, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, row int, spans string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_tokens_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = tokens.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    got = rows_of(tokens.round_trip(docs, model), "doc_id", "ids", "decoded")
    assert rows_of(tokens.decode_texts(tokens.encode_texts(docs, model), model), "doc_id", "decoded") == {i: (d,) for i, (_, d) in got.items()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert got[i] == (ids, library.decode(ids))
    own, rng = tokens.PieceTokenizer(model), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["a", " ", "  ", "ing", "\n", "▁", "é", "😀", "=", "the", "\x00", "İ", "_", "."], k=rng.randint(0, 12)))
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text, add_eos=True)
        ids = rng.choices([*range(262), 300, 5000], k=4)
        assert own.decode(ids) == library.decode(ids)
    assert tokens.encode_texts(none, model).count() == 0


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_are_the_components_of_exact_links(docs, none):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = rows_of(near_copies.near_copy_groups(docs), "doc_id", "n_shingles", "component_id")
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 10
    kept = near_copies.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_copies.near_copy_groups(none).count() == 0


def test_texts_meet_only_where_they_share_a_band(spark):
    # a chain of texts made up for this test: each shares bands with the next one only
    classes = spark.createDataFrame([(i, 10, [i, i + 1]) for i in range(600)], "doc_id long, n_shingles long, bands array<long>")
    groups = spark.createDataFrame([(i, 0) for i in range(600)], "node long, component long")
    for block, shingles in ((20, 10**6), (10**6, 200)):  # 30 blocks, by texts or by shingles
        met = near_copies.meetings(classes, groups, block, shingles)
        found = {}
        for r in met.collect():
            found.setdefault((r.one, r.two), set()).add(r.doc_id)
        assert len({b for pair in found for b in pair}) == 30 and sum(map(len, found.values())) <= 3 * 600
        assert all(any({i, i + 1} <= texts for texts in found.values()) for i in range(599))


def test_corpus_keeps_one_of_texts_with_four_fifths_in_common(spark):
    text = [f"w{i}" for i in range(45)]
    texts = [" ".join(text), " ".join(text[:41] + ["new"] * 4), " ".join(text[:40] + ["other"] * 5)]  # 37 and 36 of 41 shingles kept
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, df, "").collect()} == {0, 2}


def test_copies_without_an_id_do_not_hide_the_others(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (3, text), (1, text), (2, text + " end"), (None, text), (4, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in near_copies.near_copy_groups(df).collect() if r.doc_id)
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4)]
    assert [r.component_id for r in near_copies.near_copy_groups(df).where("doc_id is null").collect()] == [None, None]
    assert sorted(r.doc_id or 0 for r in near_copies.without_copies(df).collect()) == [0, 0, 1, 4]


def test_links_found_in_blocks_connect_the_same_groups(docs):
    groups = docs.where(F.length("text") > 20).select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component"))
    classes = near_copies.sketch_documents(docs, near_copies.BANDS, near_copies.ROWS).where("n_shingles > 0")
    whole, cut = (near_copies.connected_components(
        near_copies.confirmed_links(docs, near_copies.meetings(classes, groups, size), 85)) for size in (500, 6))
    assert rows_of(whole, "node", "component") == rows_of(cut, "node", "component")


def test_repeated_windows_are_removed(docs, none):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        w = WORD.findall(text or "")
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert rows_of(repeats.remove_repeats(docs), "doc_id", "n_words", "n_removed", "kept") == expected
    assert sum(e[1] for e in expected.values()) > 500
    assert repeats.remove_repeats(none).count() == 0


def test_license_phrases_and_edited_notices(spark, none):
    mit = next(t for t in licenses.NOTICES if t.startswith("permission is hereby"))
    texts = [None, "", "The MIT License. mit license! MIT", "gnu general public", "GNU General-Public license; cc by nc",
             mit.replace("free of charge", "free of any charge"), "apache license " * 40]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [(s.start, s.label) for s in r.spans if s.exact], {s.label for s in r.spans})
           for r in licenses.scan_licenses(df).collect()}
    assert got[0] == got[1] == (0, [], set())
    assert got[2][:2] == (6, [(1, "mit"), (3, "mit")])
    assert got[3][1] == [] and got[4][1] == [(0, "gpl"), (4, "cc-by")]
    assert got[5] == (len(mit.split()) + 1, [], {"mit"})
    assert len(got[6][1]) == 40
    assert licenses.scan_licenses(none).count() == 0


def test_private_data(spark, none):
    # invented addresses and numbers
    texts = [None, "", "mail a@b.com_x@y.org now @ @x.y", "at 10.0.0.256 or 10.0.0.25 or 1.2.3.4.5", "card 4111 1111 1111 1111 and 4111111111111112",
             "call +1 (212) 555-0100 ext", "token = \"0123456789abcdef0123\"", "1 2 3 4 5 6 7 8 9", "7" * 5000, "x+" * 3000 + "@"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classifier = private.fit(df)
    strict = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if s.strict]
              for r in private.find_private_data(df, classifier).collect()}
    assert strict[2] == [("email", "a@b.com"), ("email", "_x@y.org")]
    assert strict[3] == [("ip", "10.0.0.25"), ("ip", "1.2.3.4")]
    assert strict[4] == [("card", "4111 1111 1111 1111")] and strict[5] == [("phone", "+1 (212) 555-0100")]
    assert not any(strict[i] for i in (0, 1, 6, 7, 8, 9))
    clean = rows_of(private.redact(df, classifier), "doc_id", "text")
    assert clean[5] == ("call [PHONE] ext",) and clean[0] == (None,) and clean[7] == (texts[7],)
    assert private.find_private_data(none, private.fit(none)).count() == 0


def test_long_secrets_are_redacted_to_their_end(spark):
    # invented secrets
    rng = random.Random(5)
    secrets = ["".join(rng.choices("abcdefgh0123456789", k=k)) for k in (40, 200, 201, 500, 5000)]
    df = spark.createDataFrame([(i, f'api_key = "{s}" end') for i, s in enumerate(secrets)], "doc_id long, text string")
    clean = rows_of(private.redact(df, private.fit(df)), "doc_id", "text")
    assert clean == {i: ('api_key = "[SECRET]" end',) for i in range(len(secrets))}


def test_languages_are_told_apart(spark, none):
    rng = random.Random(2)
    made = [(i, sentence(rng, 40, a), a[:2]) for i, a in enumerate(["abcde", "cdefg", "éèàbc"] * 60)]
    train, held = (spark.createDataFrame(made[a:b], "doc_id long, text string, lang string") for a, b in ((0, 120), (120, 180)))
    models = language.fit(train)
    got = rows_of(language.identify(held, models), "doc_id", "lang_pred", "accepted")
    assert sum(got[i] == (lang, True) for i, _, lang in made[120:]) >= 58
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "xyzzy qwrt plmk " * 9)], "doc_id long, text string")
    got = rows_of(language.identify(odd, models), "doc_id", "lang_pred", "accepted")
    assert got[0] == got[1] == got[2] == ("und", False) and not got[3][1]
    assert language.accepted_rows(held, models).columns == held.columns
    assert language.identify(held, language.fit(train.where("false"))).where("lang_pred <> 'und'").count() == 0
    assert language.identify(none, models).count() == 0


def test_a_language_with_one_repeated_text_is_learned(spark):
    # labelled sentences made up for this test; each language has copies of a single text
    rng = random.Random(6)
    alphabets = {f"l{i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 6) for i in range(12)}
    texts = {lang: sentence(rng, 60, letters) for lang, letters in alphabets.items()}
    df = spark.createDataFrame([(i, texts[lang], lang) for lang in texts for i in range(9)], "doc_id long, text string, lang string")
    models = language.fit(df)
    new = spark.createDataFrame([(lang, sentence(rng, 40, letters)) for lang, letters in alphabets.items()], "doc_id string, text string")
    assert rows_of(language.identify(new, models), "doc_id", "lang_pred", "accepted") == {lang: (lang, True) for lang in alphabets}


def test_a_corpus_without_labels_is_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_languages(spark, unlabelled, "").count() == len(TEXTS)


def test_shards_keep_equal_texts_together(docs, none):
    rows = shards.assign_shards(docs, 4, 8).collect()
    of = {r.doc_id: r.shard for r in rows}
    assert all(of[i] == of[j] for i, a in enumerate(TEXTS) for j, b in enumerate(TEXTS) if (a or "") == (b or ""))
    for shard, n in Counter(of.values()).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 1 for r in rows)
    assert shards.schedule([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert shards.assign_shards(none).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 16)).astype(np.float32)
    vectors[100:140] = vectors[7]  # equal vectors tie
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0] * 3), (2004, [float("inf")] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), 10).collect()
    wide, hits = vectors.astype(float), 0
    for q in range(0, 900, 20):
        scores = wide @ wide[q]
        scores[q] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 11)) and np.allclose([r[2] for r in mine], scores[[r[1] for r in mine]])
        hits += len({r[1] for r in mine} & set(np.lexsort((np.arange(900), -scores.round(9)))[:10].tolist()))
    assert hits >= 0.9 * 450
    assert neighbours.nearest_vectors(df.where("false"), df.where("false")).count() == 0


def test_vectors_of_the_shorter_length_count_if_two_are_as_frequent(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 1.0]), (4, [2.0, 0.0]), (5, [0.0, 0.0, 0.0]), (6, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, neighbours.nearest_vectors(df, df).collect())) == [(3, 1, 4, 2.0), (4, 1, 3, 2.0)]


def test_queries_find_the_same_together_as_alone():
    """Vectors near a few centres, with copies, repeated ids and queries that are rows themselves."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.02
    vectors[::5] = vectors[0]
    ids = rng.permutation(3000) // 2
    tree = neighbours.Block(ids, vectors, (vectors**2).sum(axis=1).max())
    together = list(tree.nearest(ids[:90], vectors[:90], 10))
    for own, query, (found, scores) in zip(ids, vectors, together, strict=False):
        (alone, alone_scores), = tree.nearest(np.array([own]), query[None], 10)
        assert found.tolist() == alone.tolist() and scores.tolist() == alone_scores.tolist()
        assert own not in found and sorted(zip(-scores, found)) == list(zip(-scores, found))
        products = np.sort(np.einsum("ij,j->i", vectors[ids != own], query))[::-1][:10]
        assert np.allclose(scores, products)
    (few, _), = neighbours.Block(ids[:4], vectors[:4], 99.0).nearest(ids[:1], vectors[:1], 10)
    assert set(few) == set(ids[:4]) - {ids[0]}


def test_benchmark_items_in_documents(spark, docs, none):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (20, 40, 6, 3)]
    bench = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    edited = items[1].split()
    edited[3] = "changed"
    texts = [f"{sentence(rng, 50)} {items[0].upper()}%%% {sentence(rng, 9)}", " ".join(edited), items[2], items[0][:40], None, items[3]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(df, bench).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (5, 3)]
    assert {r.doc_id for r in leaks.without_leaks(df, bench).collect()} == {3, 4}
    assert leaks.find_leaks(docs, bench.where("false")).count() == leaks.find_leaks(none, bench).count() == 0


def test_every_item_at_the_limit_of_similarity_is_found(spark):
    rng = random.Random(3)
    items = [[f"w{rng.randrange(10**9)}" for _ in range(49)] for _ in range(1500)]
    edited = [w[:44] + ["new", "words", "at", "the", "end"] for w in items]  # 40 of 50 shingles in common
    bench, df = (spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(x)], f"{key} long, text string")
                 for x, key in ((items, "item_id"), (edited, "doc_id")))
    found = {(r.doc_id, r.item_id, r.similarity) for r in leaks.find_leaks(df, bench).collect()}
    assert found == {(i, i, 0.8) for i in range(len(items))}


def test_leaks_equal_a_search_of_every_window(spark):
    # benchmark items and edited copies made up for this test: words inserted in the middle, edits near both ends
    rng = random.Random(11)
    bag = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    items = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(8, 70))] for _ in range(400)]
    texts, expected = [], {}
    for i, item in enumerate(items):
        w = list(item)
        for _ in range(rng.randint(0, 3)):
            at = rng.choice([1, len(w) // 2, len(w) - 2])
            w[at:at + rng.randint(0, 1)] = [f"x{rng.randrange(99)}"] * rng.randint(0, 2)
        around = [[f"y{rng.randrange(99)}" for _ in range(rng.choice([0, 0, 6, 40]))] for _ in range(2)]
        text = around[0] + w + around[1]
        texts.append((i, " ".join(text)))
        size, own, best = min(len(item), len(text)), bag(item), 0
        for at in range(len(text) - size + 1):
            window = bag(text[at:at + size])
            common = (own & window).total()
            best = max(best, common / (own.total() + window.total() - common))
        if best >= 0.8:
            expected[i] = round(best, 9)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), bench).collect()
    assert {r.doc_id: round(r.similarity, 9) for r in got if r.doc_id == r.item_id} == expected
    assert len(got) == len(expected) and 100 < len(expected) < 350


def test_short_items_and_scripts_without_spaces(spark):
    bench = spark.createDataFrame([(1, "Hello there"), (2, "天地玄黄宇宙洪荒日月盈昃辰宿列張"), (3, "?!"), (4, None)], "item_id long, text string")
    df = spark.createDataFrame([(1, "he said: hello, there!"), (2, "there, hello"), (3, "千字文:天地玄黄宇宙洪荒日月盈昃辰宿列張。寒來暑往"), (4, "天地"), (None, "hello there")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(df, bench).collect()} == {(1, 1), (None, 1), (3, 2)}


def test_snapshots_of_longer_chats_go(spark):
    # invented chat turns
    a, b, c = ("user", "hi"), ("assistant", "hello <|im_end|>"), (None, None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], 6: [a, ("assistant", "hey")]}
    rows = [(k, i, *t, "x") for k, turns in logs.items() for i, t in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:2], "conv_id long, turn int, role string, text string, n string")
    got = rows_of(chats.render_chats(df), "conv_id", "n_turns", "copies", "chat")
    assert {k: v[:2] for k, v in got.items()} == {3: (3, 2), 5: (2, 1), 6: (2, 1)}
    assert got[3][2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <im_end><|im_end|>\n"
                         "<|im_start|>user\n<|im_end|>")
    assert chats.render_chats(df.where("false")).count() == 0


def test_one_conversation_of_a_million_turns(spark):
    # invented chat turns; 2 is a snapshot of 1, 3 differs from it in its last turn
    n = 1_200_000
    log = lambda conv, size: spark.range(size).select(
        F.lit(conv).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
        F.when((F.col("id") == size - 1) & F.lit(conv == 3), "bye").otherwise(F.col("id").cast("string")).alias("text"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # several parts, as a larger table has
    try:
        got = rows_of(chats.maximal_conversations(log(1, n).union(log(2, n - 9)).union(log(3, 900))), "conv_id", "n_turns", "copies")
    finally:
        spark.conf.set(coalesce, "true")
    assert got == {1: (n, 1), 3: (900, 1)}
