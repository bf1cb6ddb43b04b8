"""Spelling variants: words one edit apart, each led back to its most frequent form.

Near words share either their first half or the rest, since one edit touches
only one of them.  Words are dealt to tasks by these parts, read forwards for the
first and backwards for the other.  There the sorted word list is walked as the
tree of its common prefixes: a banded row of the edit matrix is worked out once
for a prefix and serves all words that share it, and a range of words is skipped
as soon as its prefix is more than one edit away.  All words of a task walk
together, one letter a step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.words import prepare_workers
from tagtally.sources.tables import WorkTables

SHORTEST, LEAST = 5, 3   # letters and occurrences of a word that counts
LETTERS = 2_000_000      # letters in a task, about
CANDIDATES = 20_000      # words sharing a part that a task compares with others


def letters(words: pa.Array, width: int) -> np.ndarray:
    """Code points of words, one row each, filled up with zeros."""
    return np.array(words.to_pylist(), f"U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(queries: np.ndarray, longer: np.ndarray, words: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) places with an edit distance of 1, among those that share their first ``start`` letters.

    ``words`` are different, sorted and of one length; ``queries`` have that
    length or, where ``longer``, one letter more."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(queries):
        return none, none
    length = words.shape[1]
    changes = np.ones((len(words), length), bool)  # where a word leaves the one before it
    changes[1:] = words[1:] != words[:-1]
    new = changes[:, :start].any(axis=1)
    firsts = np.flatnonzero(new)  # the first word of each prefix
    head = lambda x: np.ascontiguousarray(x[:, :start]).view(f"U{start}").ravel()
    prefixes = head(words[firsts])
    node = np.minimum(np.searchsorted(prefixes, head(queries)), len(prefixes) - 1)
    query = np.flatnonzero(prefixes[node] == head(queries))
    node = node[query]
    # distances of the prefix to the query's first letters: one fewer, as many, one more
    fewer, equal, more = np.ones(len(query), np.int8), np.zeros(len(query), np.int8), np.ones(len(query), np.int8)
    padded = np.pad(queries, ((0, 0), (0, 1)))
    for at in range(start, length):
        new = new | changes[:, at]
        number = np.cumsum(new) - 1
        child = number[firsts]
        count = np.diff(np.append(child, number[-1] + 1))
        firsts = np.flatnonzero(new)
        times = count[node]
        pair = np.repeat(np.arange(len(node)), times)
        node = child[node][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
        query, fewer, equal, more = query[pair], fewer[pair], equal[pair], more[pair]
        letter = words[firsts[node], at]
        fewer = np.minimum(equal + 1, fewer + (letter != padded[query, at - 1]))
        equal = np.minimum(np.minimum(more + 1, equal + (letter != padded[query, at])), fewer + 1)
        more = np.minimum(more + (letter != padded[query, at + 1]), equal + 1)
        near = np.minimum(np.minimum(fewer, equal), more) <= 1
        query, node, fewer, equal, more = (x[near].astype(x.dtype) for x in (query, node, fewer, equal, more))
    found = np.where(longer[query], more, equal) == 1
    return query[found], node[found]


def best_near(table: pa.Table) -> pa.Table:
    """(word, n_near, near_n, near): near words counted and the most frequent of them, for the words of a task."""
    table = table.sort_by("word")  # a smaller place is then a smaller word
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    length, block, backwards, own = (table.column(c).to_numpy() for c in ("length", "block", "backwards", "own"))
    sizes = pc.utf8_length(words).to_numpy()
    sources, targets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    kinds = np.stack([length, backwards, block])
    order = np.lexsort(kinds)
    for rows in np.split(order, np.flatnonzero(np.diff(kinds[:, order]).any(axis=0)) + 1):
        if not len(rows):
            continue
        m, back = int(length[rows[0]]), bool(backwards[rows[0]])
        half = m // 2
        texts = words.take(pa.array(rows))
        forms = letters(pc.utf8_reverse(texts) if back else texts, m + 1)
        listed = np.flatnonzero(own[rows] & (sizes[rows] == m))
        listed = listed[np.argsort(np.ascontiguousarray(forms[listed]).view(f"U{m + 1}").ravel(), kind="stable")]
        query, word = near_pairs(forms, sizes[rows] > m, forms[listed][:, :m], m - half if back else half)
        word = listed[word]
        if back:  # pairs with the same first half are found forwards
            front = letters(texts, m + 1)[:, :half]
            other = (front[query] != front[word]).any(axis=1)
            query, word = query[other], word[other]
        query, word = rows[query], rows[word]
        both = sizes[query] > m  # only the shorter word of such a pair is listed
        sources += [query, word[both]]
        targets += [word, query[both]]
    source, target = np.concatenate(sources), np.concatenate(targets)
    order = np.lexsort((target, -n[target], source))
    source, target = source[order], target[order]
    first = np.flatnonzero(np.append(True, source[1:] != source[:-1])[:len(source)])
    best = pa.array(target[first])
    return pa.table({"word": words.take(pa.array(source[first])), "n_near": np.diff(np.append(first, len(source))),
                     "near_n": pa.array(n).take(best), "near": words.take(best)})


def near_words(words: DataFrame, candidates: int = CANDIDATES, letters_together: int = LETTERS) -> DataFrame:
    """(word, n_near, near_n, near) for the words (word, n) that have near words.

    ``words`` holds different words with their counts.  ``near`` is the near word
    with the largest count, the smallest of several.  Where very many words share
    a part, they are dealt to several tasks, and each word visits all of them."""
    length = F.length("word")
    roles = F.explode(F.array(*(F.struct((length - less).alias("length"), F.lit(back).alias("backwards")) for less in (0, 1) for back in (False, True))))
    half = F.expr("if(backwards, right(word, length - length div 2), left(word, length div 2))")
    dealt = words.select("word", "n", roles.alias("role")).select("word", "n", "role.*").where("length > 1").withColumn(
        "part", F.xxhash64("length", "backwards", half))
    large = dealt.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / candidates).cast("int").alias("blocks")).where("blocks > 1")
    tasks = words.agg(F.coalesce(F.sum(length), F.lit(0))).first()[0] * 4 // letters_together + 1
    visits = (
        dealt.join(large, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("own", F.col("block") == F.pmod(F.xxhash64("word"), "blocks"))
        .withColumn("task", F.pmod(F.xxhash64("part", "block"), F.lit(tasks)))
    )
    prepare_workers(words.sparkSession)
    found = visits.select("task", "word", "n", "length", "backwards", "block", "own").groupBy("task").applyInArrow(
        best_near, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_forms(occurrences: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that occurs often enough.

    ``occurrences`` has a row for each occurrence of a ``word``.  Two words are
    near if one inserted, deleted or replaced letter makes them equal.  A word's
    form is its most frequent near word, if that occurs at least twice as often;
    its root is where forms lead in the end, or the word itself.  Counts double at
    every step, so that chains are short.  Null words are no words."""
    tables = WorkTables(occurrences.sparkSession)
    words = tables.put("words", occurrences.where(F.length("word") >= shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("near_n") >= 2 * F.col("n")
    formed = tables.put("formed", near.select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")))
    roots = tables.put("roots", formed.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while roots.where("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.put("roots", roots.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
