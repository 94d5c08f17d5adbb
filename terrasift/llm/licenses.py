"""License scans: an exact set-similarity join of text blocks with notice templates, in SQL functions only.

Tokens are ordered by how many documents hold them, rarest first. A block that holds
at least `CONTAINED` percent of a template's tokens must hold one of its first few, so
only blocks with such a token are candidates; the number of tokens a block shares with
any template, and the places of the first shared token, rule out most of these before
the sets are compared. Short notices differ in a word or two, so a match must also hold
the words that name its license, close together and in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.llm.tables import beside, stored
from terrasift.session import read_table

CONTAINED = 80
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Wording of common notices, by label, and what names the license in the `spaced` text of a match.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", r" apache( \S+){0,4} v?2 "),
    ("mit", "Released under the MIT License", r" (under|the) mit | mit license "),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     " copy of this software "),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     " source and binary "),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3", r" (gnu|the|under) general public license( \S+){0,4} v?3 "),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
     " (gnu|the) general public license "),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", r" mozilla( \S+){0,4} v?2 "),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License", " creative commons "),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", r" cc( \S+)? nc "),
    ("unlicense", "This is free and unencumbered software released into the public domain", " unencumbered "),
]


def spaced(text: Column) -> Column:
    """The words of a text in lower case with one space around each; a lone space if there are none."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN, " ")), F.lit(" "))


def words(text: Column) -> Column:
    """The words of a `spaced` text."""
    return F.filter(F.split(F.trim(text), " "), lambda word: word != "")


def template_tokens(documents: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """(label, named, tokens, needed, place, token): the templates' tokens in the order of their frequency
    over all `documents` (column `words`), with those prefix tokens of which a match has at least one."""
    spark = documents.sparkSession
    templates = (spark.createDataFrame(TEMPLATES, "label string, notice string, named string")
                 .select("label", "notice", "named", F.array_distinct(words(spaced(F.col("notice")))).alias("tokens")))
    vocabulary = sorted({row.token for row in templates.select(F.explode("tokens").alias("token")).collect()})
    held = documents.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("token"))
    counts = held.groupBy("token").count()
    ranked = (templates.select("label", "notice", "named", F.explode("tokens").alias("token")).join(counts, "token", "left")
              .groupBy("label", "notice", "named")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))).alias("ranked"))
              .select("label", "named", F.col("ranked.token").alias("tokens")))
    needed = F.ceil(F.size("tokens") * F.lit(contained) / 100).cast("int")
    return (ranked.withColumn("needed", needed)
            .select("*", F.posexplode(F.slice("tokens", F.lit(1), F.size("tokens") - F.col("needed") + 1)).alias("place", "token")))


def licenses(documents: DataFrame, text: str = "text", contained: int = CONTAINED) -> DataFrame:
    """(text_key, label, containment): the notices in each distinct text of `documents`.

    A block is a line, with lines that break off inside a sentence joined to the next.
    text_key is `text_key(text)`. NULL and empty texts hold no notice.
    """
    spoken = documents.select(F.col(text).alias("text"), words(spaced(F.col(text))).alias("words"))
    index = stored(template_tokens(spoken, contained), "templates")
    firsts = [row.token for row in index.select("token").distinct().collect()]
    rare = F.array(*map(F.lit, firsts))
    likely = spoken.where(F.arrays_overlap("words", rare)).select("text")
    unwrapped = F.regexp_replace("text", r"(?<![.!?:;\n])\n(?!\n)", " ")
    blocks = likely.select(text_key(F.col("text")).alias("text_key"), F.explode(F.split(unwrapped, "\n")).alias("block"))
    blocks = blocks.select("text_key", spaced(F.col("block")).alias("block"))
    blocks = blocks.withColumn("held", F.array_distinct(words(F.col("block"))))
    probes = blocks.where(F.arrays_overlap("held", rare)).withColumn("token", F.explode(F.array_intersect("held", rare)))
    pairs = probes.join(F.broadcast(index), "token").where("size(held) >= needed AND size(tokens) - place >= needed")
    share = F.size(F.array_intersect("held", "tokens")) / F.size("tokens")
    return (pairs.where(F.size(F.array_intersect("held", "tokens")) >= F.col("needed"))
            .where(F.rlike("block", "named"))
            .groupBy("text_key", "label").agg(F.max(share).alias("containment")))


def text_key(text: Column) -> Column:
    """A 128-bit key of a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def phrase_places(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, `places` (where a phrase's words stand, counted in words from 0) and `base_labels`."""
    return beside(documents, text, _placed)


def _placed(texts: DataFrame) -> DataFrame:
    found = texts.withColumn("_spaced", spaced(F.col("text")))
    found = found.withColumn("n_words", F.greatest(F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "), F.lit(""))) - 1,
                                                   F.lit(0)).cast("bigint"))
    found = found.withColumn("n_words", F.when(F.trim("_spaced") == "", F.lit(0).cast("bigint")).otherwise(F.col("n_words")))
    present = [F.contains("_spaced", F.lit(f" {phrase} ")) for phrase in PHRASES]
    some = present[0]
    for condition in present[1:]:
        some = some | condition
    found = found.withColumn("_words", F.when(some, F.split(F.trim("_spaced"), " ")).otherwise(F.array().cast("array<string>")))
    starts = " OR ".join("(" + " AND ".join(f"get(_words, i + {k}) = '{word}'" for k, word in enumerate(phrase.split())) + ")"
                         for phrase in PHRASES)
    places = F.expr(f"filter(transform(_words, (w, i) -> if({starts}, cast(i AS bigint), NULL)), i -> i IS NOT NULL)")
    labels = F.array_compact(F.array(*[F.when(condition, F.lit(label)) for condition, label in zip(present, PHRASES.values())]))
    return found.withColumn("places", places).withColumn("base_labels", labels).drop("_spaced", "_words")


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = licenses(documents).groupBy("text_key").agg(F.collect_set("label").alias("found"), F.max("containment").alias("share"))
    base = phrase_places(documents).withColumn("text_key", text_key(F.col("text"))).drop("text")
    both = F.sort_array(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return base.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
