"""Licence statements found by diagonal voting.

Every run of three words of a text is joined with the positions at which the
same words stand in a licence template. A match votes for a diagonal: its place
in the text less its place in the template. A copy of a template gathers its
votes on one diagonal; words put in or left out move the rest to a neighbouring
one, so neighbouring diagonals count together. A span is accepted if enough of
the template's runs lie in it and it isn't much longer than the template.

Short phrases must stand word for word. Only DataFrame functions are used, and
the templates are a short constant table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.text import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"
#: Share of a template's runs that a span must hold, and its greatest length in template lengths.
LEAST_SHARE, MOST_STRETCH = 0.6, 1.5

#: Phrases that name a licence when their words stand consecutively.
BASE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Further phrases, and the openings of common licence texts.
TEMPLATES = [
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by-sa", "cc by sa"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
]
#: Templates of at most this many words must match word for word.
PHRASE_WORDS = 5


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), 1)


def _runs(df: DataFrame, *keep: str) -> DataFrame:
    """One row per run of three words, and one with three empty words for each input row."""
    w = F.col("words")
    rest = lambda i: F.slice(w, i + 1, F.greatest(F.size(w) - i, F.lit(0)))
    empty = F.array(F.lit(""))
    runs = F.arrays_zip(F.concat(empty, w).alias("a"), F.concat(empty, rest(1)).alias("b"), F.concat(empty, rest(2)).alias("c"))
    return (df.select(*keep, F.posexplode(runs).alias("at", "run"))
            .select(*keep, (F.col("at") - 1).alias("at"), "run.a", "run.b", "run.c")
            .where("c is not null").withColumn("key", F.xxhash64("a", "b", "c")))


def template_runs(spark: SparkSession) -> DataFrame:
    """Where each run of three words stands in the templates; template -1 is the empty run."""
    rows = [(i, label, i < len(BASE_PHRASES), text) for i, (label, text) in enumerate(BASE_PHRASES + TEMPLATES)]
    table = spark.createDataFrame(rows, "template int, label string, base boolean, text string").withColumn("words", words(F.col("text")))
    runs = _runs(table.withColumn("length", F.size("words")), "template", "label", "base", "length").where("at >= 0")
    none = spark.sql("select -1 template, '' label, false base, 0 length, -1 at, '' a, '' b, '' c").withColumn("key", F.xxhash64("a", "b", "c"))
    return runs.unionByName(none)


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence spans of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (smallest and greatest start of them, else null), base_labels,
    labels (all labels found; both distinct, sorted, comma-joined) and score (the
    greatest share of a template found, 0 without any). Null and empty texts have
    no words and no labels. Rows with the same doc_id count as one document.
    """
    found = docs.select(F.col("doc_id").cast("long"), words(F.col("text")).alias("words")).withColumn("n_words", F.size("words").cast("long"))
    # The templates are a constant of a few hundred rows, whatever the input.
    known = F.broadcast(template_runs(docs.sparkSession).withColumnRenamed("at", "place"))
    votes = (_runs(found, "doc_id", "n_words").join(known, ["key", "a", "b", "c"])
             .select("doc_id", "n_words", "template", "label", "base", "length", "at", "place", (F.col("at") - F.col("place")).alias("diagonal"))
             .repartition("doc_id"))
    slack = F.when(F.col("length") <= PHRASE_WORDS, 0).otherwise(F.floor(F.col("length") / 8))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal", "at")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > slack).cast("int"), F.lit(1))
    spans = (votes.withColumn("new", new).withColumn("span", F.sum("new").over(order))
             .groupBy("doc_id", "template", "label", "base", "length", "span")
             .agg(F.max("n_words").alias("n_words"), F.min("at").alias("start"), F.max("at").alias("last"),
                  F.size(F.collect_set("place")).alias("held")))
    runs = F.col("length") - 2
    share = F.when(F.col("template") < 0, 0.0).otherwise(F.col("held") / runs)
    exact = F.col("length") <= PHRASE_WORDS
    accepted = (F.col("template") >= 0) & F.when(exact, F.col("held") == runs).otherwise(
        (share >= LEAST_SHARE) & (F.col("last") + 3 - F.col("start") <= MOST_STRETCH * F.col("length")))
    base = accepted & F.col("base")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(accepted).alias("labels"),
        F.coalesce(F.max(F.when(accepted, share)), F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(read_table(spark, data_dir, "documents"))
