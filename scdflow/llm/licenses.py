"""Licence scan: where documents quote or name a software licence.

All runs of two consecutive words of every text are joined to the same runs in
the licence templates.  A quotation puts its matches on one diagonal (place in
the text minus place in the template), an inserted or missing word moves the
rest to a neighbouring diagonal.  Matches are counted by diagonal, neighbouring
diagonals are merged into spans, and a span counts if it covers enough of its
template.  Short phrases must match completely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.sources.tables import read_table

#: Phrases that name a licence, with the label each stands for.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Opening or granting sentences of common licences, and the labels their quotations get.
NOTICES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "GNU General Public License, version 3",
    "gpl-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "cc-notice": "Licensed under CC BY",
}
#: Share of a notice's word pairs that a span must have, and how far apart its diagonals may lie.
COVERAGE = 0.7
BAND = 4

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, _NOT_WORDS), lambda w: w != "")


def _pairs(text_words: str) -> Column:
    """``(place, pair)`` rows for all runs of two words of an array column."""
    w = F.col(text_words)
    return F.posexplode(F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(template, label, exact, n_pairs, place, pair)``: a few hundred rows, however large the documents table is."""
    rows = [(i, text, label, exact) for i, (text, label, exact) in enumerate(
        [(p, label, True) for p, label in phrases.items()] + [(n, label, False) for label, n in notices.items()])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    templates = templates.withColumn("words", words(F.col("text"))).withColumn("n_pairs", F.size("words") - 1)
    return templates.select("template", "label", "exact", "n_pairs", _pairs("words").alias("template_place", "pair"))


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """``(text_key, label, exact, first_word, last_word, coverage)``: one row for each verified span of each distinct text.

    Places are word numbers from 0.  ``text_key`` is ``xxhash64(text)``; copies
    of a text are matched once for each input partition and counted once.
    """
    templates = template_pairs(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select(F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words")).filter(F.size("words") > 1)
    matches = texts.select("text_key", _pairs("words").alias("place", "pair")).join(F.broadcast(templates), "pair")
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    template = ["text_key", "template", "label", "exact", "n_pairs"]
    votes = matches.groupBy(*template, diagonal).agg(
        F.collect_set("template_place").alias("pairs"), F.min("place").alias("first"), F.max("place").alias("last"))

    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > BAND)
    spans = votes.withColumn("span", F.sum(apart.cast("int")).over(along)).groupBy(*template, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("pairs")))).alias("covered"),
        F.min("first").alias("first_word"), (F.max("last") + 1).alias("last_word"))
    coverage = F.col("covered") / F.col("n_pairs")
    return spans.withColumn("coverage", coverage).filter(F.when(F.col("exact"), coverage == 1).otherwise(coverage >= COVERAGE)).select(
        "text_key", "label", "exact", "first_word", "last_word", "coverage")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes, one row for each row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places
    where a licence is named; ``labels`` adds the quoted notices and ``score`` is the
    best coverage of any span.  A text without a match, or null, has counts and
    score 0, empty labels and null places.
    """
    named = F.col("exact")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = license_spans(docs).groupBy("text_key").agg(
        F.count_if(named).alias("n_base"), F.min(F.when(named, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(named, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"))
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"), F.xxhash64("text").alias("text_key"))
    return sizes.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
