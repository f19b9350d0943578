"""Licence scan: find licence phrases and notices in texts by voting on diagonals.

Every run of three words of a text is joined, by its hash, to the places where
the same three words stand in a template. A match at word p of the text and
word q of the template votes for the diagonal p - q: a notice that stands in
the text as it is has all its votes on one diagonal, and one with words added
or left out has them on neighbouring diagonals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.words import windows, word_hashes, words

GRAM_WORDS = 3
#: Phrases that count where their words stand consecutively, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening or typical sentences of well-known licence notices, which may stand with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def _template_grams(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per place of a three-word run in a template, and an empty run that every document has."""
    rows = [(i, label, text, exact) for i, (text, label, exact) in enumerate(
        [("", None, True)] + [(t, label, True) for t, label in phrases.items()]
        + [(t, label, False) for t, label in notices.items()])]
    templates = spark.createDataFrame(rows, "template int, label string, phrase string, exact boolean") \
        .withColumn("hashes", word_hashes(words(F.col("phrase"))))
    grams = F.when(F.size("hashes") == 0, F.array(F.col("hashes"))).otherwise(windows(F.col("hashes"), GRAM_WORDS))
    return templates.select("template", "label", "exact", (F.size("hashes") - (GRAM_WORDS - 1)).alias("places"),
                            F.posexplode(grams).alias("place", "template_gram")) \
        .withColumn("gram_hash", F.xxhash64("template_gram"))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  min_share: float = 0.6, max_gap: int = 3) -> DataFrame:
    """Licence labels of every document, and where the exact phrases stand.

    ``phrases`` count only word for word, ``notices`` from ``min_share`` of
    their three-word runs on, found on diagonals that lie at most ``max_gap``
    apart. Templates have three words at least. The result has one row per
    input row: the id, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the smallest and largest word position
    where a phrase begins, null if none), ``base_labels`` and ``labels``
    (sorted arrays), and ``score`` (the largest share of a template that was
    found). A null or empty text has no words and no labels. Repeated rows
    each get their row; other columns of the input are not looked at.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    templates = F.broadcast(_template_grams(documents.sparkSession, phrases, notices))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.xxhash64("text").alias("text_hash"), word_hashes(words(F.col("text"))).alias("hashes"))
    # the empty run matches the empty template: a document without any hit stays, and repeated rows are counted
    grams = texts.select("id", "text_hash", F.size("hashes").alias("n_words"), F.posexplode(
        F.concat(F.array(F.slice("hashes", 1, 0)), windows(F.col("hashes"), GRAM_WORDS))).alias("position", "gram"))
    votes = grams.withColumn("gram_hash", F.xxhash64("gram")).join(templates, "gram_hash") \
        .where(F.col("gram") == F.col("template_gram"))
    document = ["id", "text_hash", "n_words"]
    diagonals = votes.groupBy(*document, "template", "label", "exact", "places",
                              (F.col("position") - 1 - F.col("place")).alias("diagonal")) \
        .agg(F.collect_set("place").alias("found"), F.count("*").alias("votes"))
    by_diagonal = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_gap, F.lit(False))
    merged = diagonals.withColumn("cluster", F.when(F.col("exact"), F.col("diagonal")).otherwise(
        F.sum(apart.cast("bigint")).over(by_diagonal))) \
        .groupBy(*document, "template", "label", "exact", "places", "cluster") \
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
             F.min("diagonal").alias("start"), F.max("votes").alias("votes"))
    share = F.when(F.col("template") > 0, F.col("found") / F.col("places"))
    phrase = F.col("exact") & (share == 1)
    return merged.groupBy(*document).agg(
        F.max(F.when(F.col("template") == 0, F.col("votes"))).alias("copies"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("bigint").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(phrase | (~F.col("exact") & (share >= min_share)), F.col("label"))))
        .alias("labels"),
        F.coalesce(F.max(share), F.lit(0.0)).alias("score"),
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select(F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"), "n_base", "first_word",
                "last_word", "base_labels", "labels", "score")
