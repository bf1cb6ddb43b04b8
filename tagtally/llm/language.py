"""Language identification with interpolated Kneser-Ney character models.

One trigram model per language, learned from a bounded sample of labelled
rows; trigrams are counted in Spark.  A packed trigram is its own hash: the
models live in sorted arrays of 64-bit keys, one row of log probabilities per
key and one column per language, and a text gets the language with the lowest
cross-entropy per character.  A text is rejected when it has no letter or when
that entropy is closer to scrambled texts than to texts as they are; both are
measured on labelled texts that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.words import map_batches
from tagtally.sources.tables import WorkTables, read_table

SAMPLE = 3_000   # about so many labelled texts a language are learned from
CHECKED = 5      # one in so many of them sets the rejection limit instead
TOGETHER = 64     # texts scored at a time, which bounds a task's memory
UNKNOWN = "und"
CHAR = np.uint64(21)
MASK = np.uint64((1 << 21) - 1)


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams of lower-cased texts and the number in each text.

    A run of characters that are no letters counts as one space; each text
    starts with one and ends with one.  A text without letters has none."""
    lower = [f" {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0, *map(len, lower)])
    letter = letters[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends[:-1]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    x = np.where(letter, chars, 32)[keep].astype(np.uint64)
    grams = (x[:-2] << CHAR << CHAR) | (x[1:-1] << CHAR) | x[2:] if len(x) > 2 else np.zeros(0, np.uint64)
    sizes = np.maximum(np.diff(kept) - 2, 0)
    inside = np.ones(len(x), bool)
    inside[kept[1:] - 1] = False
    inside[np.maximum(kept[1:] - 2, kept[:-1])] = False
    return grams[inside[:len(grams)]], sizes


def shortened(grams: np.ndarray, length: int) -> np.ndarray:
    """n-grams of ``length`` characters without their first one."""
    return grams & ((np.uint64(1) << CHAR * np.uint64(length - 1)) - np.uint64(1))


@dataclass
class LanguageModels:
    """Log probabilities by packed n-gram; see :func:`fit`."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]    # by length 1 to 3: sorted keys, their log probabilities
    backoffs: list[tuple[np.ndarray, np.ndarray]]  # by context length 1 and 2: sorted keys, log weights
    unseen: float
    usual: dict[str, tuple[float, float]] = field(default_factory=dict)  # entropy of real and of scrambled texts

    def backed_off(self, grams: np.ndarray, length: int) -> np.ndarray:
        """Log probabilities of n-grams that were not seen at this length."""
        if length == 1:
            return np.full((len(grams), len(self.languages)), self.unseen, np.float32)
        keys, weights = self.backoffs[length - 2]
        at = np.minimum(np.searchsorted(keys, grams >> CHAR), len(keys) - 1)
        known = keys[at] == grams >> CHAR
        return self.log_probs(shortened(grams, length), length - 1) + np.where(known[:, None], weights[at], np.float32(0))

    def log_probs(self, grams: np.ndarray, length: int = 3) -> np.ndarray:
        """(n, languages): log probability of the last character after those before it."""
        keys, values = self.tables[length - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        result = values[at]
        missing = np.flatnonzero(keys[at] != grams)
        if len(missing):
            result[missing] = self.backed_off(grams[missing], length)
        return result

    def entropies(self, texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy a character of each text under each language, and the trigram counts."""
        grams, sizes = trigrams(texts, letters)
        totals = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(sizes)
        if len(some):
            starts = np.cumsum(sizes) - sizes
            totals[some] = np.add.reduceat(self.log_probs(grams), starts[some], axis=0, dtype=np.float64)
        return -totals / np.maximum(sizes, 1)[:, None], sizes


def kneser_ney(grams: np.ndarray, counts: np.ndarray, unseen: float) -> tuple[list[dict], list[dict]]:
    """Interpolated probabilities by n-gram length, and backoff weights by context length."""
    levels = [(grams, counts.astype(float))]
    for length in (2, 1):  # lower orders count the different characters seen before
        keys, n = np.unique(shortened(levels[0][0], length + 1), return_counts=True)
        levels.insert(0, (keys, n.astype(float)))
    tables, backoffs = [], []
    for length, (keys, n) in enumerate(levels, 1):
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, where = np.unique(keys >> CHAR, return_inverse=True)
        total, kinds = np.bincount(where, n), np.bincount(where)
        weight = discount * kinds / total
        if length == 1:
            lower = np.full(len(keys), np.exp(unseen))
        else:
            short, probs = tables[-1]
            lower = probs[np.searchsorted(short, shortened(keys, length))]
        tables.append((keys, (n - discount) / total[where] + weight[where] * lower))
        backoffs.append((contexts, np.log(weight)))
    return tables, backoffs[1:]


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModels:
    """Learn from the rows with a text and a ``lang``.

    Equal texts of a language count once.  Each language is sampled by a hash of
    its texts to about ``sample`` of them, which bounds what reaches the driver;
    smaller languages are used whole, and learned from even if they have a
    single text.  A language with fewer than ``CHECKED`` texts has none to spare
    for a rejection limit, so it rejects nothing.  Without labelled rows the
    result has no languages."""
    spark = docs.sparkSession
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    different = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r.lang: r.n for r in different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], [], [], -20.0)
    part = spark.createDataFrame([(k, min(1.0, sample / n)) for k, n in sizes.items()], "lang string, part double")
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(8))))
    work = WorkTables(spark)
    chosen = work.put("labelled", labelled.join(F.broadcast(part), "lang").where(draw < F.col("part") * 1_000_000).select("text", "lang").distinct()
                      .withColumn("place", place))
    checked = F.col("place") % CHECKED == 0

    def count(batches):
        letters = letter_table()
        for batch in batches:
            texts, langs = (batch.column(i).to_pylist() for i in (0, 1))
            for lang in sorted(set(langs)):
                found, n = np.unique(trigrams([t for t, x in zip(texts, langs) if x == lang], letters)[0], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                                      ["lang", "gram", "n"])

    counted = (
        map_batches(chosen.where(~checked).select("text", "lang"), count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    unseen = -14.0  # about one in a million, the size of the Unicode range
    own = []
    for lang in languages:
        rows = counted[counted["lang"] == lang].sort_values("gram")
        grams = rows["gram"].to_numpy().astype(np.int64).view(np.uint64)
        own.append(kneser_ney(grams, rows["n"].to_numpy(), unseen) if len(grams) else None)
    models = LanguageModels(languages, [], [], unseen)
    for length in (1, 2, 3):
        if length > 1:
            keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(m[1][length - 2][0] for m in own if m)]))
            weights = np.zeros((len(keys), len(languages)), np.float32)
            for i, m in enumerate(own):
                if m:
                    weights[np.searchsorted(keys, m[1][length - 2][0]), i] = m[1][length - 2][1]
            models.backoffs.append((keys, weights))
        keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(m[0][length - 1][0] for m in own if m)]))
        values = models.backed_off(keys, length)  # what one language lacks
        for i, m in enumerate(own):
            if m:
                values[np.searchsorted(keys, m[0][length - 1][0]), i] = np.log(m[0][length - 1][1])
        models.tables.append((keys, values))

    held_back = chosen.where(checked).select("text", "lang")
    scrambled = held_back.withColumn("text", F.array_join(F.shuffle(F.split("text", ""), 7), ""))
    usual, strange = (
        {r.lang: r.entropy for r in identify(x, models, "lang").where("n > 0").groupBy("lang").agg(
            F.avg("entropy").alias("entropy")).collect()}
        for x in (held_back, scrambled))
    models.usual = {lang: (usual[lang], strange[lang]) for lang in usual}
    work.drop("labelled")
    return models


def judge(texts: list[str | None], models: LanguageModels, letters: np.ndarray) -> dict[str, np.ndarray]:
    """Language number (last: none), score, entropy, trigrams and acceptance of each text."""
    rows, none = len(texts), len(models.languages)
    best, score, lowest, n = np.full(rows, none), np.zeros(rows), np.zeros(rows), np.zeros(rows, np.int64)
    if none:
        entropies, n = models.entropies([t or "" for t in texts], letters)
        lowest = entropies.min(axis=1)
        best = np.where(n > 0, entropies.argmin(axis=1), none)
        score = np.where(n > 0, 1 / np.exp(-20 * (entropies - lowest[:, None])).sum(axis=1), 0.0)
    usual, strange = np.array([*(models.usual.get(x, (0.0, np.inf)) for x in models.languages), (0.0, 0.0)]).T
    # halfway to scrambled text; short texts get more room, as their average is less certain
    limit = ((usual + strange) / 2)[best] + (strange - usual)[best] / np.sqrt(np.maximum(n, 1))
    return {"best": best, "score": score, "entropy": lowest, "n": n.astype(np.int64), "accepted": (n > 0) & (lowest <= limit)}


def identify(docs: DataFrame, models: LanguageModels, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score, entropy, n, accepted) for every row of ``docs``.

    ``score`` is the share of the best language when twenty characters are
    weighed against the others.  A null text or one without letters gets
    ``und``, score 0 and is not accepted; on equal entropies the first
    language in alphabetical order wins."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def apply(batches):
        own, letters = shared.value, letter_table()
        names = pa.array([*own.languages, UNKNOWN])
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                found = judge(part.column(1).to_pylist(), own, letters)
                yield pa.record_batch(
                    [part.column(0), names.take(pa.array(found.pop("best"))), *map(pa.array, found.values())],
                    [key, "lang_pred", *found])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, "text"), apply,
                       f"{key} {kind}, lang_pred string, score double, entropy double, n long, accepted boolean")


def accepted_rows(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages, unchanged.

    Null texts and those without letters go.  If no language was learned, nothing
    can be told apart and all rows stay."""
    if not models.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def apply(batches):
        letters = letter_table()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first in range(0, batch.num_rows, TOGETHER):
                found = judge(texts.slice(first, TOGETHER).to_pylist(), shared.value, letters)
                yield batch.slice(first, TOGETHER).filter(pa.array(found["accepted"]))

    return map_batches(docs, apply, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    The third whose ids have a CRC-32 of remainder 1 is held out, so that
    accuracy can be measured on it."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
