"""License notices in texts, by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words, so long that every notice lies whole in
one. A block matches a template when it holds a given share of the template's distinct
words. Words are put in one order for the whole corpus, rare ones first. A block that
matches must then share one of the first few words of the template (prefix), have words
enough (length), and have enough of them left from the shared word on (position); only
blocks that pass all three are compared word by word. Everything is an expression or a
join of Spark's own. Shuffled are word counts, matches and one short row for each text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A template. Of the templates in one family, only the one that fits a block best counts there."""

    family: str
    label: str
    text: str


# Phrases that name a license by themselves, and its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Notices as the licenses' own publishers word them, and common short forms.
NOTICES = (
    Notice("apache", "apache", "Licensed under the Apache License, Version 2.0"),
    Notice("apache", "apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("bsd", "bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("cc", "cc-by", "Licensed under CC BY 4.0"),
    Notice("cc", "cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc", "cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Notice("cc", "cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    Notice("cc", "cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    Notice("cc", "cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Notice("cc", "cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Notice("gnu", "agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    Notice("gnu", "gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Notice("gnu", "gpl", "This work is licensed under the GNU General Public License, version 3"),
    Notice("gnu", "lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Notice("isc", "isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mit", "mit", "Released under the MIT License"),
    Notice("mit", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("mpl", "mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("unlicense", "unlicense", "This is free and unencumbered software released into the public domain"),
)

# What lies between words: ASCII other than letters and digits. A-Z are small letters by then.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_PLACES = "array<struct<at: int, label: string>>"


def word_list(text: Column) -> Column:
    """The words of a text in order, A-Z as a-z; a null text has none."""
    # The Kelvin sign is the one character outside ASCII whose small form is an ASCII letter.
    small = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u2126")))
    return F.array_remove(F.split(small, BETWEEN_WORDS), "")


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Where the words of ``phrase`` stand in a row: number of the first, from 0, and the label."""
    parts = phrase.split()

    def begins(word: Column, at: Column) -> Column:
        here = word == parts[0]
        for n, part in enumerate(parts[1:], 1):
            here = here & F.coalesce(F.get(words, at + n) == part, F.lit(False))
        return F.when(here, F.struct(at.alias("at"), F.lit(label).alias("label")))

    places = F.filter(F.transform(words, begins), lambda place: place.isNotNull())
    return F.when(F.array_contains(words, parts[0]), places).otherwise(F.array().cast(_PLACES))


def _templates(spark: SparkSession, notices: Sequence[Notice], percent: int) -> DataFrame:
    """One row for each notice: ``width`` (words of half a block), its distinct ``words`` and how many must be found."""
    table = spark.createDataFrame([(n, *x) for n, x in enumerate(notices)], "template int, family string, label string, text string")
    words = table.withColumn("every", word_list(F.col("text"))).filter("size(every) > 0").withColumn("words", F.array_distinct("every"))
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size("every")))).cast("int")
    return words.select("template", "family", "label", width.alias("width"), "words", F.ceil(F.size("words") * percent / 100).cast("int").alias("need"))


class _Class(NamedTuple):
    """Templates of about the same length: their words, rare ones first, the rare ones to look for, and the fewest to find."""

    width: int
    words: list[str]
    rare: list[str]
    need: int


def _matches(texts: DataFrame, notices: Sequence[Notice], percent: int) -> DataFrame:
    """Labels found in each text, by its ``id`` and ``mark``, and the highest share of a notice in one block."""
    spark = texts.sparkSession
    templates = [r.asDict() for r in _templates(spark, notices, percent).collect()]  # a row for each notice given
    known = sorted({w for t in templates for w in t["words"]})
    # Texts that each word of the templates occurs in, over the whole corpus.
    counts = texts.select(F.explode(F.array_intersect("words", F.lit(known))).alias("word")).groupBy("word").count()
    seen = {r.word: r["count"] for r in counts.collect()}  # a row for each word of the notices at most
    classes, entries = [], []
    for width in sorted({t["width"] for t in templates}):
        members = [t for t in templates if t["width"] == width]
        order = sorted({w for t in members for w in t["words"]}, key=lambda w: (seen.get(w, 0), w))
        rare = set()
        for t in members:
            own = sorted(t["words"], key=order.index)
            first = own[: len(own) - t["need"] + 1]
            rare.update(first)
            entries += [(width, word, place, own, t["need"], t["family"], t["label"]) for place, word in enumerate(first)]
        classes.append(_Class(width, order, sorted(rare), min(t["need"] for t in members)))
    prefixes = spark.createDataFrame(entries, "width int, word string, place int, template array<string>, need int, family string, label string")

    def blocks(c: _Class) -> Column:
        """Every block of a text: where it starts, and the templates' words in it, rare ones first."""
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - c.width - 1), F.lit(c.width))
        cut = F.transform(starts, lambda s: F.struct(
            F.lit(c.width).alias("width"), s.alias("start"),
            F.array_intersect(F.lit(c.words), F.slice("words", s + 1, 2 * c.width)).alias("found"), F.lit(c.need).alias("least"),
        ))
        return F.when(F.arrays_overlap("words", F.lit(c.rare)), F.filter(cut, lambda b: F.size(b.found) >= c.need))

    cut = texts.select("id", "mark", F.explode(F.array(*map(blocks, classes))).alias("of")).select("id", "mark", F.inline("of"))
    first = cut.select("*", F.posexplode(F.slice("found", F.lit(1), F.size("found") - F.col("least") + 1)).alias("at", "word"))
    left = F.least(F.size("found") - F.col("at"), F.size("template") - F.col("place"))
    met = first.join(prefixes, ["width", "word"]).filter((F.size("found") >= F.col("need")) & (left >= F.col("need")))
    common = F.size(F.array_intersect("found", "template"))
    fit = F.struct((common / F.size("template")).alias("share"), common.alias("common"), "label")
    best = met.filter(common >= F.col("need")).groupBy("id", "mark", "width", "start", "family").agg(F.max(fit).alias("best"))
    return best.groupBy("id", "mark").agg(F.collect_set("best.label").alias("found"), F.max("best.share").alias("score"))


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES, percent: int = 90) -> DataFrame:
    """Licenses named or granted in each text.

    Words are runs of letters and digits, A-Z as a-z. ``phrases`` are found where their
    words stand in a row. ``notices`` are found where a block of words holds at least
    ``percent`` per cent of a notice's distinct words; line breaks, punctuation and a few
    changed words don't matter.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (an array of
    ``at``, the number of a phrase's first word, and ``label``), ``notices`` (labels found by
    the join, sorted), and ``score`` (highest share of a notice in one block; 0 if none is
    found). Null and empty texts have no words and no licenses. Repeated rows and rows
    without doc_id are scanned like any other; other columns are ignored.
    """
    id_, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    texts = docs.select(id_.alias("id"), F.xxhash64(text).alias("mark"), word_list(F.col("text")).alias("words"))
    places = [_phrase_places(F.col("words"), phrase, label) for phrase, label in phrases]
    base = texts.select("id", "mark", F.size("words").cast("long").alias("n_words"), F.array_sort(F.concat(F.array().cast(_PLACES), *places)).alias("phrases"))
    if not notices:
        return base.select(F.col("id").alias("doc_id"), "n_words", "phrases", F.array().cast("array<string>").alias("notices"), F.lit(0.0).alias("score"))
    found = _matches(texts, notices, percent).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), "found", "score")
    # The mark tells apart texts that share an id or have none.
    rows = base.join(found, base.id.eqNullSafe(found._id) & (base.mark == found._mark), "left")
    return rows.select(
        F.col("id").alias("doc_id"), "n_words", "phrases",
        F.array_sort(F.coalesce("found", F.array().cast("array<string>"))).alias("notices"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document, with the places of the phrases that name one."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.array_distinct("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.at").cast("long").alias("first_word"), F.array_max("phrases.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "notices")), ",").alias("labels"), "score",
    )
