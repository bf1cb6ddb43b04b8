"""Licence phrases and notices in documents, found by diagonal voting.

Every rolling word pair of a text is joined to the places it has in short
template texts.  A hit votes for the diagonal (text position minus template
position); a phrase stands where one diagonal holds all its pairs.  Longer
notices may be edited: their neighbouring diagonals are merged into spans and
a span counts when it covers most of the template.  Only hits are shuffled,
never the words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.words import lower_ascii, words
from tagtally.sources.tables import read_table

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence, with the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Variants with labels of their own, and opening sentences of common licences (at most 63 words).
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under the bsd license": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl",
}
NEAR = 4       # diagonals this close belong to one edited copy
COVERED = 0.8  # least share of a notice's word pairs
END = -1       # template number of the marker that closes every text


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, template, at, bit, pairs, label, exact): the word pairs of every template."""
    rows = []
    for n, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        parts = text.split()
        if not 2 <= len(parts) <= 63:
            raise ValueError(f"a template has 2 to 63 words: {text!r}")
        rows += [(a, b, n, i, 1 << i, len(parts) - 1, label, n < len(phrases))
                 for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    rows.append(("", "", END, 0, 1, 1, "", False))
    return spark.createDataFrame(
        rows, "a string, b string, template int, at int, bit long, pairs int, label string, exact boolean",
    ).select(F.xxhash64("a", "b").alias("pair"), "template", "at", "bit", "pairs", "label", "exact")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, n_words, spans) with spans of (start, words, label, exact, share).

    Every document gets a row; a null or empty text has no words and no
    spans.  Rows that share a doc_id are reported as one document.  Word
    pairs are compared by 64-bit hash against the few template pairs."""
    found = words(lower_ascii(F.col("text")), BETWEEN)
    pairs = F.transform("w", lambda x, i: F.xxhash64(x, F.get("w", i + 1)))
    rolling = (
        docs.select("doc_id", found.alias("w"))
        # the marker of the text's end stands after the last word and so carries their number
        .select("doc_id", F.posexplode(F.concat(pairs, F.array(F.xxhash64(F.lit(""), F.lit(""))))).alias("pos", "pair"))
    )
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    diagonals = (
        rolling.join(templates, "pair")
        .groupBy("doc_id", "template", "pairs", "label", "exact", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.bit_or("bit").alias("mask"),
             F.min("pos").alias("lo"), F.max("pos").alias("hi"))
        .withColumn("votes", F.bit_count("mask"))
        .where(F.when(F.col("exact"), F.col("votes") == F.col("pairs")).otherwise(
            (F.col("votes") >= 2) | (F.col("template") == END)))
    )
    order = Window.partitionBy("doc_id", "template").orderBy("lo", "diagonal")
    apart = (
        F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEAR)
        | (F.lag("diagonal").over(order) - F.col("diagonal") > NEAR)
        | (F.col("lo") - F.lag("hi").over(order) > NEAR)
    )
    spans = (
        diagonals.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
        .groupBy("doc_id", "template", "pairs", "label", "exact", "copy")
        .agg(F.bit_count(F.bit_or("mask")).alias("votes"), F.min("lo").alias("start"), F.max("hi").alias("last"))
        .withColumn("share", F.col("votes") / F.col("pairs"))
        .where((F.col("share") >= COVERED) | (F.col("template") == END))
    )
    is_end = F.col("template") == END
    span = F.struct(F.col("start").cast("long").alias("start"), (F.col("last") - F.col("start") + 2).alias("words"),
                    "label", "exact", "share")
    return spans.groupBy("doc_id").agg(
        F.sum(F.when(is_end, F.col("last"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(~is_end, span))).alias("spans"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and phrase places of every document."""
    exact = F.filter("spans", lambda s: s["exact"])
    joined = lambda s: F.array_join(F.array_sort(F.array_distinct(F.transform(s, lambda x: x["label"]))), ",")
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["start"])).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
