"""License texts and phrases in documents, found by diagonal voting.

All runs of three words of a document are joined to the places where license
templates have the same run. Each match votes for an offset between document
and template; a copied text gathers its votes on one offset, and a word put
in or left out moves them to a neighbouring one. Neighbouring offsets are
merged. A span counts if enough places of its template were matched, and
matched in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrospark.llm.common import let, row_key

RUN = 3
#: Offsets up to this many words apart belong to one copy of a template.
NEIGHBOURS = 4
#: Share of a template's runs that a copy must match.
COVERAGE = 0.75
#: Latest matches that the next one can follow; more than any passage has.
RECENT = 64
#: Everything between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Short statements, found where their words stand one after another.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Opening passages of public license texts, found even with some words changed.
PASSAGES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction including "
           "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
           "copies of the software",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the "
                "license at http www apache org licenses license 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def _runs(text: Column) -> Column:
    """Hash of each run of three words, in order; fewer words give none."""
    words = F.array_remove(F.split(F.lower(text), BETWEEN), "")
    return let(words, lambda w: F.when(F.size(w) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(RUN))))))


def _templates(spark: SparkSession) -> DataFrame:
    """Places of word runs in all templates: one row per run."""
    texts = [(label, text, exact) for kind, exact in ((PHRASES, True), (PASSAGES, False)) for label, text in kind.items()]
    rows = ", ".join(f"('{label}', '{text}', {str(exact).lower()})" for label, text, exact in texts)
    return (spark.sql(f"SELECT * FROM VALUES {rows} AS t(label, template, exact)")
            .select("label", "exact", F.size(_runs(F.col("template"))).alias("runs"),
                    F.posexplode(_runs(F.col("template"))).alias("place", "run")))


def _in_order(matches: Column) -> Column:
    """Longest part of a template that a span has in order: ``n`` runs from ``start`` on.

    ``matches`` has the place ``at`` of each run in the document and its
    ``place`` in the template, sorted. A run follows one that is earlier in
    both, unless more words than ``NEIGHBOURS`` were put in or left out.
    """
    end = "struct<n:int,start:long,at:long,place:long>"

    def follow(done: Column, run: Column) -> Column:
        before = F.array_max(F.filter(done.recent, lambda e: (e.at < run.at) & (e.place < run.place) & (
            F.abs(run.at - run.place - e.at + e.place) <= NEIGHBOURS)))
        reached = let(before, lambda e: F.struct(
            (F.coalesce(e.n, F.lit(0)) + 1).alias("n"), F.coalesce(e.start, F.greatest(run.at - run.place, F.lit(0))).alias("start"),
            run.at.alias("at"), run.place.alias("place")).cast(end))
        return let(reached, lambda e: F.struct(
            F.greatest(done.best, e).alias("best"),
            F.concat(F.slice(done.recent, F.greatest(F.size(done.recent) - RECENT + 2, F.lit(1)), RECENT), F.array(e)).alias("recent")))
    none = F.struct(F.lit(None).cast(end).alias("best"), F.array().cast(f"array<{end}>").alias("recent"))
    return F.aggregate(matches, none, follow, lambda done: done.best)


def license_spans(docs: DataFrame) -> DataFrame:
    """Spans of documents that copy a license template.

    ``docs`` has ``text`` and a ``key`` of its rows. Returns ``key``,
    ``label``, ``exact`` (a phrase, all words in order), ``start`` (place of
    the first word) and ``coverage`` (share of the template matched).
    """
    votes = (docs.select("key", F.posexplode(_runs(F.col("text"))).alias("at", "run"))
             .join(F.broadcast(_templates(docs.sparkSession)), "run")
             .groupBy("key", "label", "exact", "runs", (F.col("at") - F.col("place")).alias("offset"))
             .agg(F.collect_set(F.col("place").cast("long")).alias("places")))
    phrases = votes.where("exact AND size(places) = runs").select(
        "key", "label", "exact", F.col("offset").cast("long").alias("start"), F.lit(1.0).alias("coverage"))
    ordered = Window.partitionBy("key", "label").orderBy("offset")
    far = F.coalesce(F.col("offset") - F.lag("offset").over(ordered) > NEIGHBOURS, F.lit(True))
    copies = (votes.where("NOT exact").withColumn("far", far.cast("int"))
              .withColumn("copy", F.sum("far").over(ordered))
              .groupBy("key", "label", "exact", "runs", "copy")
              .agg(F.flatten(F.collect_list(F.transform("places", lambda place: F.struct(
                  (F.col("offset") + place).alias("at"), place.alias("place"))))).alias("matches"))
              .where(F.size(F.array_distinct("matches.place")) >= COVERAGE * F.col("runs"))
              .withColumn("span", _in_order(F.array_sort("matches")))
              .select("key", "label", "exact", "span.start", (F.col("span.n") / F.col("runs")).alias("coverage"))
              .where(F.col("coverage") >= COVERAGE))
    return phrases.union(copies)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each document names or copies.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places
    of phrases), ``first_word`` and ``last_word`` (first and last of those
    places, else null), ``base_labels`` (of phrases), ``labels`` (of copied
    passages too) and ``score`` (largest share of a template matched, else
    0). A null or empty text has no words and no labels.
    """
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    # Rows of equal key give the same spans, so a span counts once.
    found = license_spans(docs.select("key", "text")).dropDuplicates().groupBy("key").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    word = F.lit(BETWEEN.replace("[", "[^"))
    return (docs.select("doc_id", "key", F.coalesce(F.regexp_count("text", word), F.lit(0)).cast("long").alias("n_words"))
            .join(found, "key", "left").drop("key")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
