"""Recognise licence texts and notices by a positional index of their rare words.

Each licence template is posted under the word of its mandatory phrase that is rarest
in the corpus (highest IDF), with the place of that word. Only those words of a document
are looked up. A posting says where the template would begin; it counts if every word of
the mandatory phrase stands at its place there. As no phrase can be there without its
rarest word, none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rowsmith.llm.text import ascii_lower
from rowsmith.sources.tables import read_table

# Runs of ASCII letters and digits and of all characters beyond ASCII, in lower-cased text.
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD = f"[^{BETWEEN}]+"
PLACES = "array<struct<template:int,start:int,score:double>>"


@dataclass(frozen=True)
class Template:
    """Words of a licence. ``phrase`` is the part that must be there; by default all of it."""

    label: str
    words: str
    phrase: str = ""

    @property
    def mandatory(self) -> range:
        """Places of the mandatory phrase among the words."""
        words, phrase = self.words.split(), (self.phrase or self.words).split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        return range(at, at + len(phrase))


NAMES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
TEMPLATES = NAMES + (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("apache", "licensed under the apache license version 2 0", "licensed under the apache license"),
    Template("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("public-domain", "free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The lower-cased words of ``text``; none for null."""
    # Splitting takes half the time of extracting each word; a text may begin or end with a separator.
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), f"[{BETWEEN}]+"), "")


def inverse_frequencies(docs: DataFrame, words: set[str]) -> dict[str, float]:
    """IDF over all documents of those ``words`` that occur in any."""
    wanted = F.array(*map(F.lit, sorted(words)))
    held = docs.select(F.explode(F.array_append(F.array_intersect(words_of(F.col("text")), wanted), "")).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    n = counts.pop("", 0)  # every document has the empty word once
    return {w: math.log(1 + n / c) for w, c in counts.items()}


def rare_word_index(templates: Sequence[Template], idf: dict[str, float]) -> list[tuple]:
    """Postings (word, template, place, first, phrase, words, shares), one for each template that can occur.

    ``place`` is that of the rarest word; the mandatory ``phrase`` begins at place ``first``.
    ``shares`` are the parts that the ``words`` have in the sum of their IDFs.
    """
    postings = []
    for n, t in enumerate(templates):
        words, must = t.words.split(), t.mandatory
        if all(words[i] in idf for i in must):
            weights = [idf.get(w, 0.0) for w in words]
            rarest = max(must, key=weights.__getitem__)
            postings.append((words[rarest], n, rarest, must.start, words[must.start : must.stop], words, [w / sum(weights) for w in weights]))
    return postings


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """The columns of ``docs`` (doc_id, text, ...) but its text, with ``n_words`` and ``places``.

    ``places`` holds (template, start, score) for every place where a template's
    mandatory phrase stands: its number in ``templates``, the word (from 0) where the
    template begins, and the IDF-weighted share of its words that are there. It is
    empty for a document without any; null text has no words. A template may begin
    before the document does, if its phrase comes later. Columns of ``docs`` named
    ``n_words`` or ``places`` are replaced.
    """
    idf = inverse_frequencies(docs, {w for t in templates for w in t.words.split()})
    postings = rare_word_index(templates, idf)
    found = docs.withColumn("_words", words_of(F.col("text"))).withColumn("n_words", F.size("_words").cast("long"))
    if not postings:
        return found.withColumn("places", F.array().cast(PLACES)).drop("_words", "text")
    index = F.array(*[F.struct(*[F.lit(v).alias(name) for name, v in zip(("word", "template", "place", "first", "phrase", "words", "shares"), p)]) for p in postings])
    rare = sorted({p[0] for p in postings})

    def stands(words: Column, start: Column) -> Column:
        """For each of ``words``, whether the document has it at its place from ``start`` on."""
        return F.transform(words, lambda w, i: F.get("_words", start + i).eqNullSafe(w))

    def score(posting: Column, start: Column) -> Column:
        shares = F.zip_with(stands(posting["words"], start), posting["shares"], lambda there, share: F.when(there, share).otherwise(0.0))
        return F.least(F.lit(1.0), F.aggregate(shares, F.lit(0.0), lambda a, x: a + x))

    def begun(hit: Column) -> Column:
        """The templates that stand around a rare word of the document."""
        start = lambda p: hit["pos"] - p["place"]
        there = F.filter(index, lambda p: (p["word"] == hit["word"]) & F.forall(stands(p["phrase"], start(p) + p["first"]), lambda x: x))
        return F.transform(there, lambda p: F.struct(p["template"].alias("template"), start(p).alias("start"), score(p, start(p)).alias("score")))

    hits = F.filter(F.transform("_words", lambda w, i: F.struct(i.alias("pos"), w.alias("word"))), lambda x: x["word"].isin(rare))
    return found.withColumn("places", F.array_sort(F.flatten(F.transform(hits, begun))).cast(PLACES)).drop("_words", "text")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its licences, and where the three commonest ones are named."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = F.array(*[F.lit(t.label) for t in TEMPLATES])

    def joined(chosen):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(chosen, lambda p: F.get(labels, p["template"])))), ",")

    named = F.filter("places", lambda p: p["template"] < len(NAMES))
    starts = F.transform(named, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
