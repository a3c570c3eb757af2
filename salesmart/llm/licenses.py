"""Finds licence statements in texts, with Spark's own functions only.

A notice is known by a few of its words: the ones that fewest documents hold. An index has
their places in each notice. Where such words stand in a document as far apart as in the
notice, the notice's start would fall on the same word for all of them. Most of its rare
words have to agree on that, and its key phrase has to stand in the document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.llm.shared import stored


@dataclass(frozen=True)
class Notice:
    """A statement that puts a text under a licence; ``key`` has to stand in the text."""

    label: str
    key: str
    text: str


#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The usual statements of common licences, in lower case and without marks.
NOTICES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software and associated documentation files the software to deal in the software "
           "without restriction"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("apache", "apache license",
           "you may not use this file except in compliance with the license you may obtain a copy "
           "of the license at http www apache org licenses license 2 0"),
    Notice("gpl", "gnu general public license",
           "licensed under the gnu general public license version 3"),
    Notice("gpl", "gnu general public license",
           "you can redistribute it and or modify it under the terms of the gnu general public "
           "license as published by the free software foundation"),
    Notice("lgpl", "lesser general public license",
           "you can redistribute it and or modify it under the terms of the gnu lesser general "
           "public license as published by the free software foundation"),
    Notice("agpl", "affero general public license",
           "you can redistribute it and or modify it under the terms of the gnu affero general "
           "public license as published by the free software foundation"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or "
           "without fee is hereby granted"),
    Notice("mpl", "mozilla public license",
           "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "released into the public domain",
           "this is free and unencumbered software released into the public domain"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-nc", "attribution noncommercial",
           "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-sa", "attribution sharealike",
           "licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("cc0", "cc0", "released under cc0 1 0 universal"),
)

#: Rare words of each notice in the index, and the share of their weight that has to agree.
RARE_WORDS = 6
LEAST_SHARE = 0.6

#: What stands between words once A-Z are lower-cased.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: str = "text") -> Column:
    """The words of a text, A-Z lower-cased, with a space before and behind each.

    A null text or one without words gives an empty string."""
    # The Kelvin sign's lower case is a plain k; another letter keeps it apart.
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")))
    words = F.trim(F.regexp_replace(lower, _BETWEEN, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))).cast("long")


def phrase_places(words: str, phrase: str) -> Column:
    """(n, first, last): how often a phrase stands in ``plain_words``, and the numbers of the
    words where it first and last starts."""
    own = f" {phrase} "
    before = F.substring_index(words, own, 1)
    behind = F.substring_index(words, own, -1)
    last = _spaces(F.col(words)) - 1 - _spaces(behind) - len(phrase.split())
    return F.when(F.contains(F.col(words), F.lit(own)), F.struct(
        F.regexp_count(words, F.lit(f"(?={own})")).cast("long").alias("n"),
        _spaces(before).alias("first"), last.alias("last")))


def scanned(docs: DataFrame, notices: tuple[Notice, ...], phrases: dict[str, str]) -> DataFrame:
    """One pass over the texts: phrases, key phrases, and the words that notices use.

    ``held`` has those words once; ``places`` all their places, but only where a key phrase
    stands, as no notice counts without one."""
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    keys = sorted({n.key for n in notices})
    known = F.filter(F.array(*map(F.lit, keys)), lambda k: F.contains(
        F.col("words"), F.concat(F.lit(" "), k, F.lit(" "))))
    split = F.split(F.trim("words"), " ")
    places = F.filter(F.transform(split, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda p: p["word"].isin(vocabulary))
    return (docs.select("doc_id", plain_words().alias("words"))
            .withColumn("keys", known)
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "keys",
                    F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).alias("n_words"),
                    F.array(*[phrase_places("words", p) for p in phrases]).alias("phrases"),
                    F.array_intersect(split, F.array(*map(F.lit, vocabulary))).alias("held"),
                    F.when(F.size("keys") > 0, places).alias("places")))


def rare_word_index(spark: SparkSession, notices: tuple[Notice, ...], scan: DataFrame) -> DataFrame:
    """(word, notice, label, key, place, weight) of the rarest words of each notice.

    A word's weight is its inverse document frequency over all documents. The table has at
    most ``RARE_WORDS`` words for each notice, whatever the number of documents."""
    words = F.array(*[F.struct(
        F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(n.key).alias("key"),
        F.lit(w).alias("word"), F.lit(p).alias("place"))
        for i, n in enumerate(notices) for p, w in enumerate(n.text.split())])
    held = scan.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
    weight = F.log((scan.count() + 1) / (F.coalesce("docs", F.lit(0)) + 0.5))
    rarest = W.partitionBy("notice").orderBy(F.desc("weight"), "word")
    return (spark.range(1).select(F.inline(words)).join(held, "word", "left")
            .withColumn("weight", weight).withColumn("rank", F.dense_rank().over(rarest))
            .where(F.col("rank") <= RARE_WORDS)
            .select("word", "notice", "label", "key", "place", "weight"))


def notices_found(scan: DataFrame, index: DataFrame) -> DataFrame:
    """(row, labels, share): licences whose notices stand in a document, and the largest share
    of a notice's rare words found in their places."""
    total = index.groupBy("notice").agg(F.sum("weight").alias("whole"))
    at = scan.where(F.size("places") > 0).select("row", "keys", F.explode("places").alias("p")).select(
        "row", "keys", "p.word", "p.at")
    agreeing = (at.join(F.broadcast(index), "word").where(F.array_contains("keys", F.col("key")))
                .groupBy("row", "notice", "label", (F.col("at") - F.col("place")).alias("start"))
                .agg(F.sum("weight").alias("weight")))
    return (agreeing.join(F.broadcast(total), "notice")
            .withColumn("share", F.col("weight") / F.col("whole"))
            .where(F.col("share") >= LEAST_SHARE)
            .groupBy("row").agg(F.collect_set("label").alias("labels"), F.max("share").alias("share")))


def license_report(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES,
                   phrases: dict[str, str] | None = None) -> DataFrame:
    """One row for each document: its licences and where phrases that name one stand.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. ``n_base`` counts the
    places of all phrases, ``first_word`` and ``last_word`` are the smallest and largest number
    of a word where one starts. ``base_labels`` are the phrases' licences, ``labels`` also those
    of notices. ``score`` is 1 where a phrase stands, else the best notice's share of rare words
    in place, 0 without one. Null and empty texts have no words. Repeated rows are judged each on
    its own, and an empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    scan = stored(scanned(docs, notices, phrases), "licences")
    found = notices_found(scan, stored(rare_word_index(docs.sparkSession, notices, scan), "rare-words"))
    places = F.array_compact("phrases")
    base = F.array_compact(F.array(*[F.when(F.col("phrases")[i].isNotNull(), label)
                                     for i, label in enumerate(phrases.values())]))

    def text(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan.join(found, "row", "left").select(
        "doc_id", "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["last"])).alias("last_word"),
        text(base).alias("base_labels"),
        text(F.concat(base, F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
