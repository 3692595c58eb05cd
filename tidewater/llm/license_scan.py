"""Licence scan by diagonal voting.

Every run of K words in a document is joined, by hash, to the places where
the licence templates have the same run.  Matches of one copied passage
share an offset between document and template: a diagonal.  Votes are
counted per diagonal, neighbouring diagonals are merged (words added or
lost move the offset), and each span is verified word by word: the runs that
match say which words of the template it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.sources.tables import read_table

K = 4
# Offsets that lie this close belong to one span.  Spans are also formed with offsets up to a share of the template's
# length apart, for passages with several words inserted; the better span counts.
GAP = 3
GAP_SHARE = 0.2
# Templates of more words are joined by shuffle.
MAX_BROADCAST_WORDS = 500_000

# Phrases that name a licence, by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Standard notices, as their authors ask to reproduce them.
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions:",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at",
    "gpl": _GNU.format("program", "", 3),
    "agpl": _GNU.format("program", "Affero ", 3),
    "lgpl": (_GNU.format("library", "Lesser ", "2.1"), _GNU.format("program", "Lesser ", 3)),
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
           "distributed with this file, You can obtain one at",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
           "which is available at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met:",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
            "liable for any damages arising from the use of this software.",
    "boost": "Distributed under the Boost Software License, Version 1.0.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
                 "use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    "cc0": "waived all copyright and related or neighboring rights to",
}
# Terms that a Creative Commons licence adds to attribution.
CREATIVE_COMMONS = {"": "", "-sa": "-ShareAlike", "-nc": "-NonCommercial", "-nd": "-NoDerivatives",
                    "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
TEMPLATES |= {f"cc-by{short}": (f"Licensed under CC BY{short.upper()} 4.0",
                                f"licensed under a Creative Commons Attribution{terms} 4.0 International License",
                                f"licensed under the Creative Commons Attribution{terms} 4.0 International License")
              for short, terms in CREATIVE_COMMONS.items()}

BASE_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
p AS (SELECT doc_id, i - 1 AS place, CASE WHEN w[i] = 'mit' AND w[i + 1] = 'license' THEN 'mit'
        WHEN w[i] = 'apache' AND w[i + 1] = 'license' THEN 'apache'
        WHEN w[i] = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl' END AS label
      FROM (SELECT doc_id, w, unnest(range(1, len(w))) AS i FROM d))
SELECT doc_id, len(w)::BIGINT AS n_words, count(label) AS n_base, min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM d LEFT JOIN p USING (doc_id) GROUP BY doc_id, w"""

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_OTHERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z in lower case."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), _LETTERS.upper() + _OTHERS,
                        _LETTERS + " " * len(_OTHERS))
    return F.array_remove(F.split(plain, " ", -1), "")


def _runs(column: str) -> Column:
    """Hash of every run of K words, in order."""
    at = lambda i, k: F.get(F.col(column), i + k)
    return F.when(F.size(column) >= K, F.transform(F.sequence(F.lit(0), F.size(column) - K),
                                                   lambda i: F.xxhash64(*(at(i, k) for k in range(K)))))


def _phrase_places(column: str, phrases: dict[str, str]) -> Column:
    """(place, label) wherever the words of a phrase stand consecutively."""

    def label(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            stands = F.lit(True)
            for k, word in enumerate(phrase.split()):
                stands = stands & F.coalesce(F.get(F.col(column), i + k) == word, F.lit(False))
            found = F.when(stands, F.lit(name)).otherwise(found)
        return found

    lasts = [phrase.split()[-1] for phrase in phrases]
    places = F.transform(F.sequence(F.lit(0), F.size(column)), lambda i: F.struct(i.alias("place"), label(i).alias("label")))
    return F.when(F.arrays_overlap(F.col(column), F.array(*map(F.lit, lasts))),
                  F.filter(places, lambda p: p["label"].isNotNull()))


def template_runs(spark: SparkSession, templates: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """(template, label, size, at, run) of every run of K words of the
    templates; size is the template's number of words."""
    texts = [(label, text) for label, some in templates.items() for text in ((some,) if isinstance(some, str) else some)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "template int, label string, text string")
    runs = table.withColumn("body", words(F.col("text"))).select(
        "template", "label", F.size("body").alias("size"), F.posexplode(_runs("body")).alias("at", "run"))
    return F.broadcast(runs) if sum(len(text.split()) for _, text in texts) <= MAX_BROADCAST_WORDS else runs


def find_passages(docs: DataFrame, templates: dict[str, str | tuple[str, ...]], min_similarity: float = 0.8) -> DataFrame:
    """Passages of `docs` that copy a template.

    docs: ``key`` (any type, unique per distinct text) and ``words``.
    templates: one text or several for each label.
    Returns ``key``, ``label``, ``start`` and ``end`` (words, end exclusive)
    and ``similarity``: the share of words that lie in a matching run, of the
    template or of the passage, whichever is longer.
    Of several templates at one place the most similar counts.  A template
    shorter than K words is never found.
    """
    # Only runs that a template has pass the join, so what follows is small.
    votes = (docs.select("key", F.posexplode(_runs("words")).alias("place", "run"))
             .join(template_runs(docs.sparkSession, templates), "run")
             .groupBy("key", "template", "label", "size", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("matched"), F.min("place").alias("start"), F.max("place").alias("end")))
    gaps = F.array_distinct(F.array(F.lit(GAP), F.greatest(F.lit(GAP), (F.col("size") * GAP_SHARE).cast("int"))))
    order = Window.partitionBy("key", "template", "gap").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("gap"), F.lit(True)).cast("int")
    spans = (votes.withColumn("gap", F.explode(gaps)).withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(order))
             .groupBy("key", "template", "label", "size", "gap", "span")
             .agg(F.flatten(F.collect_list("matched")).alias("matched"), F.min("start").alias("start"),
                  (F.max("end") + K).alias("end")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("matched", lambda at: F.sequence(at, at + K - 1)))))
    close = (spans.withColumn("similarity", covered / F.greatest("size", F.col("end") - F.col("start")))
             .where(F.col("similarity") >= min_similarity))
    # Similar templates match at one place: passages whose middle halves overlap, of which the best counts.
    middle = F.struct((F.col("start") + (F.col("end") - F.col("start")) / 4).alias("from"),
                      (F.col("end") - (F.col("end") - F.col("start")) / 4).alias("to"))
    order = Window.partitionBy("key").orderBy("middle")
    before = F.max("middle.to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("middle.from") >= before, F.lit(True)).cast("int")
    best = F.max_by(F.struct("label", "start", "end", "similarity"), F.struct("similarity", "size", "label"))
    return (close.withColumn("middle", middle).withColumn("apart", apart).withColumn("spot", F.sum("apart").over(order))
            .groupBy("key", "spot").agg(best.alias("best")).select("key", "best.*"))


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """Licences that documents name or reproduce.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Returns per
    row ``doc_id``, ``n_words``, ``n_base`` (places with a phrase),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels``, ``labels`` (phrases and templates), both distinct,
    sorted and comma-joined, and ``score``: 1 where a phrase stands, else the
    best similarity of a template, else 0.

    Defined cases: a null or empty text has no words, no labels and null
    places.  Repeated rows come back as often as they occur.
    """
    cut = docs.select("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"),
                      words(F.col("text")).alias("words"))
    passages = find_passages(cut.select("key", "words"), TEMPLATES if templates is None else templates)
    by_doc = passages.groupBy("key").agg(F.collect_set("label").alias("copied"), F.max("similarity").alias("similarity"))
    named = cut.select("doc_id", "key", F.size("words").cast("long").alias("n_words"), F.coalesce(
        _phrase_places("words", PHRASES if phrases is None else phrases),
        F.expr("CAST(array() AS array<struct<place: int, label: string>>)")).alias("places"))
    labels = lambda column: F.array_join(F.array_sort(column), ",")
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    none = F.expr("CAST(array() AS array<string>)")
    same = (F.col("n.key.doc_id").eqNullSafe(F.col("c.key.doc_id"))) & (F.col("n.key.text") == F.col("c.key.text"))
    return named.alias("n").join(by_doc.alias("c"), same, "left").select(
        "n.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["place"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["place"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.array_union(base, F.coalesce("copied", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("similarity", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document of the documents table."""
    return find_licenses(read_table(spark, data_dir, "documents"))
