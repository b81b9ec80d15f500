"""Find licence notices: exact phrases, and runs of words that contain most of a known notice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License"
#: Usual notices and grant sentences of public licences: the labels they give, and the phrase that names the licence.
#: The phrase tells a licence from those with longer names, such as GPL from LGPL or BY from BY-NC.
NOTICES = (
    ("apache-notice", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("apache-notice", "you may not use this file except in compliance with the License", "license"),
    ("mit-notice", "Released under the MIT License", "mit license"),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                   "and associated documentation files", ""),
    ("gpl-notice", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl-notice", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                    "GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("agpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU Affero General Public License as published by the Free Software Foundation", "affero general public license"),
    ("cc-by-nc-notice", "Licensed under CC BY-NC 4.0", "by nc 4"),
    ("cc-by-notice", CREATIVE_COMMONS.format("Attribution"), "attribution 4"),
    ("cc-by-sa-notice", CREATIVE_COMMONS.format("Attribution-ShareAlike"), "attribution sharealike 4"),
    ("cc-by-nd-notice", CREATIVE_COMMONS.format("Attribution-NoDerivatives"), "attribution noderivatives 4"),
    ("cc-by-nc-notice", CREATIVE_COMMONS.format("Attribution-NonCommercial"), "attribution noncommercial 4"),
    ("cc-by-nc-sa-notice", CREATIVE_COMMONS.format("Attribution-NonCommercial-ShareAlike"), "attribution noncommercial sharealike 4"),
    ("cc-by-nc-nd-notice", CREATIVE_COMMONS.format("Attribution-NonCommercial-NoDerivatives"), "attribution noncommercial noderivatives 4"),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                   "provided that the following conditions are met", ""),
    ("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
)

#: Part of a notice's distinct words that a run of words must hold.
CONTAINMENT = 0.8
#: Words from the start of one run to the next.
STEP = 8


def _words(text):
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _texts(values: list[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _notice_texts(docs: DataFrame, known: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One pass over the texts: row_id, doc_id, n_words, places, words of notices in the whole text (held),
    and all words in order of those texts that hold enough of some notice anywhere, else null."""
    named = F.coalesce(F.lower("text").contains("license"), F.lit(False))
    read = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", named.alias("named"),
                       _words(F.coalesce("text", F.lit(""))).alias("words"))
    cut = read.select("row_id", "doc_id", "words", F.size("words").cast("long").alias("n_words"),
                      F.when(F.col("named"), F.col("words")).otherwise(_texts([])).alias("named_words"),
                      F.array_intersect(_texts(vocabulary), "words").alias("held"))
    wanted = [F.struct(F.split(F.lit(" ".join(n["notice_words"])), " ").alias("words"), F.lit(n["needed"]).alias("needed"))
              for n in known.select("notice_words", "needed").collect()]
    enough = F.exists(F.array(*wanted), lambda n: F.size(F.array_intersect(n["words"], F.col("held"))) >= n["needed"]) if wanted else F.lit(False)
    return staged(cut.select("row_id", "doc_id", "n_words", _phrase_places("named_words").alias("places"), "held",
                             F.when(enough, F.col("words")).alias("words")), "texts")


def _notice_matches(texts: DataFrame, known: DataFrame, vocabulary: list[str], threshold: float) -> DataFrame:
    """Exact containment join of runs of words in ``texts`` with notices: row_id, label, score.

    Runs start every STEP words and are long enough (span) to hold the notice wherever it starts, with
    room for other words between its own. All words of notices are ordered by how many documents
    of the whole corpus hold them, rarest first. A match then shares a word within both prefixes,
    the run is long enough, and enough words are left after the shared one; pairs that pass
    are verified once.
    """
    counts = dict(texts.select(F.explode("held").alias("word")).groupBy("word").count().collect())
    # The order of the first array is the order of an intersection.
    ranked = _texts(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))
    known = (known.withColumn("notice_words", F.array_intersect(ranked, "notice_words"))
             .withColumn("span", (F.ceil(F.col("length") / max(threshold, 0.5) / STEP) * STEP + STEP - 1).cast("int")))
    heads = known.select("*", F.posexplode(F.slice("notice_words", 1, F.col("size") - F.col("needed") + 1))
                         .alias("notice_at", "word"))
    least = {r["span"]: r["needed"] for r in known.groupBy("span").agg(F.min("needed").alias("needed")).collect()}
    # Runs without any word of a notice's prefix cannot match, which leaves few.
    rare = _texts([r[0] for r in heads.select("word").distinct().sort("word").collect()])
    spans = F.explode(F.array(*[F.struct(F.lit(k).alias("span"), F.lit(n).alias("least")) for k, n in sorted(least.items())]))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(STEP))
    runs = (texts.where("words is not null").select("row_id", "words", spans.alias("s")).select("row_id", "words", "s.*")
            .select("row_id", "span", "least", F.explode(F.filter(
                F.transform(starts, lambda at: F.slice("words", at, F.col("span"))),
                lambda run: F.arrays_overlap(run, rare))).alias("run"))
            .select("row_id", "span", "least", F.concat(F.lit(" "), F.array_join("run", " "), F.lit(" ")).alias("run"),
                    F.array_intersect(ranked, "run").alias("words"))
            .where(F.size("words") >= F.col("least")))
    tails = runs.select("row_id", "span", "run", "words", F.posexplode(F.slice("words", 1, F.size("words") - F.col("least") + 1))
                        .alias("at", "word"))
    # What can still be shared from this word on, itself included.
    rest = F.least(F.size("words") - F.col("at"), F.col("size") - F.col("notice_at"))
    pairs = (tails.join(heads, ["span", "word"])
             .where((F.col("at") <= F.size("words") - F.col("needed")) & (rest + F.least("at", "notice_at") >= F.col("needed")))
             .select("row_id", "label", "run", "words", "notice_words", "names", "size", "needed").distinct())
    shared = F.size(F.array_intersect("notice_words", "words"))
    return (pairs.where((shared >= F.col("needed")) & F.col("run").contains(F.concat("names", F.lit(" "))))
            .select("row_id", "label", (shared / F.col("size")).alias("score")))


def _places(words: str, parts: list[str], label: str):
    """Each place in the list ``words`` where ``parts`` stand one after the other, as (word, label).

    The words are laid beside those that follow them, so they are read once.
    """
    size = F.greatest(F.size(words), F.lit(1))
    beside = F.arrays_zip(F.sequence(F.lit(0), size - 1).alias("at"),
                          *[F.slice(words, k + 1, size).alias(f"w{k}") for k in range(len(parts))])

    def stands(row):
        found = row["w0"] == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(row[f"w{k}"] == part, F.lit(False))
        return found

    return F.transform(F.filter(beside, stands), lambda row: F.struct(row["at"].alias("word"), F.lit(label).alias("label")))


def _phrase_places(words: str):
    return F.concat(*[_places(words, phrase.split(), label) for phrase, label in PHRASES])


def scan_licenses(docs: DataFrame, notices: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Licences that each document names or quotes.

    ``notices`` (label, text and, if wanted, names) is a list of notices whose vocabulary fits in one
    row. A notice matches where a run of words a little longer than itself holds at least ``threshold`` of its
    distinct words and the phrase ``names``, in any case and over any line breaks.

    Returns per input row doc_id, n_words, n_base (phrases found), first_word and last_word
    (their smallest and largest start, else null), base_labels, labels (with those of
    matching notices) and score: 1 for a phrase, else the largest share of a matching
    notice that one run holds, else 0. A null text counts as empty. Other columns are
    ignored. Notices of one word or none are left out.
    """
    names = F.coalesce(F.col("names"), F.lit("")) if "names" in notices.columns else F.lit("")
    known = (notices.select("label", F.size(_words(F.col("text"))).alias("length"),
                            F.rtrim(F.concat(F.lit(" "), F.array_join(_words(names), " "))).alias("names"),
                            F.array_distinct(_words(F.col("text"))).alias("notice_words"))
             .where((F.size("notice_words") > 1) & F.col("label").isNotNull())
             .withColumn("size", F.size("notice_words"))
             .withColumn("needed", F.greatest(F.lit(1), F.ceil(F.col("size") * threshold - 1e-9).cast("int"))))
    vocabulary = [r[0] for r in known.select(F.explode("notice_words").alias("word")).distinct().sort("word").collect()]
    texts = _notice_texts(docs, known, vocabulary)
    base, none = F.array_distinct("places.label"), _texts([])
    if vocabulary:
        found = _notice_matches(texts, known, vocabulary, threshold).groupBy("row_id").agg(
            F.collect_set("label").alias("quoted"), F.max("score").alias("best"))
        rows = texts.join(found, "row_id", "left")
    else:
        rows = texts.select("*", none.alias("quoted"), F.lit(0.0).alias("best"))
    return rows.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("quoted", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def usual_notices(spark: SparkSession) -> DataFrame:
    """NOTICES as a table (label, text, names)."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(names).alias("names"))
        for label, text, names in NOTICES])))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents, by the usual phrases and notices."""
    return scan_licenses(documents(spark, data_dir), usual_notices(spark))
