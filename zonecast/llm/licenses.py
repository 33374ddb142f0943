"""License notices in documents: fixed phrases, and an exact set-similarity join of text blocks with notice templates.

A block is a run of words, across line breaks, a little longer than a template
(by 1 / ``CONTAINMENT``).  It holds the template when it has at least
``CONTAINMENT`` of the template's distinct words.  Words are ordered by how
many documents have them, rarest first: a block that holds a template has one
of its rarest words (prefix filter), so only blocks around those are compared.
Notices of different licenses may differ in a single word, so a block also has
to name the license that its label stands for (``MARKS``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINMENT = 0.8

#: Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Words of common notices and the license each stands for.
TEMPLATES = {
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it under the terms of the gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "released under the bsd license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

#: What tells a license from others with nearly the same notice: consecutive words, as a pattern, that its block must have.
MARKS = {
    "gpl": "gnu (general public|gpl)",
    "lgpl": "(lesser|library) general public",
    "agpl": "affero general public",
    "apache": "apache",
    "mit": "mit|associated documentation",
    "bsd": "bsd|source and binary",
    "mpl": "mozilla public",
    "cc-by": "(attribution|by)( [0-9]+)*( international| unported| generic)? (licen[sc]e|[0-9]+)",
    "cc-by-nc": "(attribution|by) (noncommercial|non commercial|nc)( [0-9]+)*( international| unported| generic)? (licen[sc]e|[0-9]+)",
    "cc-by-sa": "(attribution|by) (sharealike|share alike|sa)",
}

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), one space apart; null gives the empty string."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NOT_WORD, " "))


def _count(text: Column, part: str) -> Column:
    return F.when(text.contains(part), ((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("long")).otherwise(F.lit(0).cast("long"))


def phrase_places(documents: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Adds to rows of ``id`` and ``text``: ``n_words``, ``n_base`` (places of phrases), their smallest and largest first word, and ``base_labels``."""
    spaced = F.when(F.col("words") == "", "").otherwise(F.concat(F.lit(" "), F.replace(F.col("words"), F.lit(" "), F.lit("  ")), F.lit(" ")))
    words_in = lambda text: ((F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / 2).cast("long")
    text, marks = F.col("spaced"), {f" {phrase.replace(' ', '  ')} ": phrase for phrase in phrases}
    first = [F.when(text.contains(mark), words_in(F.substring_index(text, mark, 1))) for mark in marks]
    last = [F.when(text.contains(mark), F.col("n_words") - words_in(F.substring_index(text, mark, -1)) - len(phrase.split())) for mark, phrase in marks.items()]
    counts = [_count(text, mark) for mark in marks]
    labels = [F.when(text.contains(mark), phrases[phrase]) for mark, phrase in marks.items()]
    counted = documents.select("id", plain_words(F.col("text")).alias("words")).select("id", spaced.alias("spaced")).withColumn("n_words", words_in(text))
    return counted.select(
        "id",
        "n_words",
        sum(counts[1:], counts[0]).alias("n_base"),
        F.array_min(F.array(*first)).alias("first_word"),
        F.array_max(F.array(*last)).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
    )


def template_blocks(documents: DataFrame, templates: dict[str, str], containment: float = CONTAINMENT, marks: dict[str, str] = MARKS) -> DataFrame:
    """Templates held by blocks of ``documents`` (``id``, ``text``): ``id``, ``place`` of a rare word in the block, ``label`` and ``containment``.

    A label without an entry in ``marks`` needs the template's words only.
    """
    vocabulary = sorted({word for template in templates for word in template.split()})
    texts = documents.select("id", F.split(plain_words(F.col("text")), " ").alias("words"))

    def literal(words: list[str]) -> Column:
        return F.array(*map(F.lit, words))

    shared = texts.select(F.explode(F.array_intersect(literal(vocabulary), F.col("words"))).alias("word"))
    frequency = {row.word: row.n for row in shared.groupBy("word").agg(F.count("*").alias("n")).collect()}

    prefixes, rare, reach = [], set(), 0
    for template, label in templates.items():
        own = sorted(set(template.split()), key=lambda word: (frequency.get(word, 0), word))
        need = -(-len(own) * round(containment * 1000) // 1000)
        width = -(-len(template.split()) * 1000 // round(containment * 1000))
        reach = max(reach, width)
        for word in own[: len(own) - need + 1]:
            rare.add(word)
            prefixes.append(F.struct(F.lit(word).alias("word"), F.lit(need).alias("need"), F.lit(len(own)).alias("size"), F.lit(width).alias("width"), F.lit(label).alias("label"), F.lit(f" ({marks.get(label, '')}) " if label in marks else "").alias("mark"), literal(own).alias("template")))
    index = documents.sparkSession.range(1).select(F.inline(F.array(*prefixes)))

    places = F.filter(F.transform("words", lambda word, i: F.when(word.isin(sorted(rare)), i)), lambda i: i.isNotNull())

    def around(i: Column) -> Column:
        low = F.greatest(i - reach + 1, F.lit(0))
        return F.struct(i.alias("place"), F.get("words", i).alias("word"), F.slice("words", low + 1, i + reach - low).alias("near"))

    pairs = texts.select("id", F.inline(F.transform(places, around))).join(F.broadcast(index), "word").where(F.size(F.array_intersect("template", "near")) >= F.col("need"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("width") + 1, F.lit(1)))

    def held_words(start: Column) -> Column:
        block = F.slice("near", start, F.col("width"))
        return F.when(F.rlike(F.concat(F.lit(" "), F.array_join(block, " "), F.lit(" ")), F.col("mark")), F.size(F.array_intersect("template", block)))

    held = pairs.withColumn("overlap", F.array_max(F.transform(starts, held_words))).where("overlap >= need")
    return held.select("id", "place", "label", (F.col("overlap") / F.col("size")).alias("containment"))


def license_scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row per document row: words, places of license phrases, ``base_labels``, all ``labels`` and a ``score``.

    The score is the largest share of a notice found in a block, and 1 where a
    phrase names a license.  Null and empty texts have no words and no label.
    Rows with the same id share the labels of their notices.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    notices = template_blocks(source, templates).groupBy("id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    scanned = phrase_places(source, phrases).join(notices, "id", "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    score = F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0)))
    return scanned.select("id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", labels).alias("labels"), score.alias("score"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
