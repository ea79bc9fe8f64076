"""Benchmark passages in training documents, found by winnowing.

Of every stretch of consecutive word runs, winnowing keeps the one with the
smallest hash as a fingerprint. Two texts that share a long enough passage
keep the same fingerprint of it, so a join on fingerprints misses none; each
hit is then extended over the words around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import row_key, shuffled, stage
from hydrospark.llm.words import NOT_ALPHANUMERIC, gram_hashes, word_hashes

KEY = "key struct<of_row: long, of_text: int>"


def winnow(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of fingerprints; shared spans of ``span`` words share one."""
    size = (span + 1) // 2
    grams, width = gram_hashes(words, size), span - size + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)
    places = np.unique(lowest + np.arange(len(lowest)))
    return places, grams[places] ^ np.uint64(span)


def _fingerprints(spans: list[int]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                words = word_hashes(text, NOT_ALPHANUMERIC)
                places, prints = zip(*(winnow(words, span) for span in spans)) if spans else ([[]], [[]])
                rows.append((len(words), np.concatenate(places), np.concatenate(prints).astype(np.uint64).view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_words", "places", "prints"])
            out["key"] = batch.key
            yield out
    return run


def _item_fingerprints(span: int) -> Callable:
    """Words and fingerprints of test items; a short item is one span."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch.item_id, batch.text):
                words = word_hashes(text, NOT_ALPHANUMERIC)
                if len(words):
                    places, prints = winnow(words, min(span, len(words)))
                    rows.append((item_id, words.view(np.int64), places, prints.view(np.int64)))
            yield pd.DataFrame(rows, columns=["item_id", "words", "places", "prints"])
    return run


def extended(words: np.ndarray, item: np.ndarray, start: int, span: int) -> np.ndarray:
    """Places in ``words`` where they equal ``item`` laid at ``start`` for a whole span."""
    low, high = max(0, start), min(len(words), start + len(item))
    equal = words[low:high] == item[low - start:high - start]
    edges = np.flatnonzero(np.diff(equal.view(np.int8), prepend=0, append=0))
    runs = [np.arange(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= min(span, len(item))]
    return low + np.concatenate(runs) if runs else np.empty(0, np.int64)


def _confirmed(span: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, hits in zip(batch.text, batch.hits):
                words = word_hashes(text, NOT_ALPHANUMERIC)
                hit, items = np.zeros(len(words), bool), set()
                for found in hits:
                    places = extended(words, np.asarray(found["words"]).view(np.uint64), found["start"], span)
                    hit[places] = True
                    if len(places):
                        items.add(str(found["item_id"]))
                rows.append((int(hit.sum()), sorted(items)))
            out = pd.DataFrame(rows, columns=["n_hit", "items"])
            out["key"] = batch.key
            yield out
    return run


def benchmark_overlap(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters and
    digits, with A-Z lower-cased. A passage is any ``span`` consecutive words
    of an item, or the whole item if it has fewer. Returns one row per row
    of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside passages),
    ``items`` (sorted distinct ids as text) and ``contaminated``.

    A null or empty text has no words; without words there is no passage.
    An item without an id counts as ``None``.
    """
    return keyed_overlap(docs, items, span).drop("key")


def keyed_overlap(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """``benchmark_overlap`` with the ``row_key`` of each row as ``key``."""
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id"))]
    tests = stage(items.select("item_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        _item_fingerprints(span),
        f"item_id {kinds[1]}, words array<long>, places array<int>, prints array<long>"), "items")
    # At most one length per possible short item, so the list is short.
    spans = [r[0] for r in tests.select(F.least(F.size("words"), F.lit(span))).distinct().collect()]

    texts = docs.select("key", F.col("text").cast("binary").alias("text"))
    known = tests.select("item_id", "words", F.inline(F.arrays_zip("places", "prints")).alias("item_place", "print"))
    # The first fingerprint of each document stays without a hit too, and brings its number of words.
    hit = F.when(F.col("item_place").isNotNull(), F.struct("item_id", (F.col("place") - F.col("item_place")).alias("start"), "words"))
    found = stage(
        texts.mapInPandas(_fingerprints(spans), f"n_words long, places array<int>, prints array<long>, {KEY}")
        .select("key", "n_words", F.posexplode_outer(F.arrays_zip("places", "prints")).alias("nth", "at"))
        .select("key", "n_words", "nth", F.col("at.places").alias("place"), F.col("at.prints").alias("print"))
        .join(known, "print", "left").where("item_place IS NOT NULL OR coalesce(nth, 0) = 0")
        .groupBy("key").agg(F.first("n_words").alias("n_words"), F.collect_set(hit).alias("hits")), "hits")
    hits = found.where(F.size("hits") > 0).select("key", "hits")
    # Rows of equal key have equal texts, so each gives the same result.
    confirmed = (texts.join(shuffled(hits), "key").mapInPandas(_confirmed(span), f"n_hit long, items array<string>, {KEY}")
                 .dropDuplicates(["key"]))
    return (docs.select("doc_id", "key").join(found.select("key", "n_words"), "key").join(confirmed, "key", "left")
            .select("doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
