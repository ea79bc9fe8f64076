"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct runs of a few words. MinHash samples of
the set are cut into bands; documents that share a band are candidates. The
samples are also folded into an odd sketch: each toggles one bit, so the
number of differing bits of two sketches tells high similarities precisely.
Sketches sort out the candidates, and full sets confirm what is left.

Equal sets are compared once. Buckets and groups of any size are dealt over
blocks that tasks compare pair by pair inside numpy, so no task holds a whole
large group and no pair becomes a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import row_key, shuffled, stage
from hydrospark.llm.components import component_roots
from hydrospark.llm.words import WHITE_SPACE, gram_hashes, mixed, word_hashes

BANDS, ROWS = 32, 5
SKETCH_BITS = 1024
#: Largest number of sketches, and of set members, that a block holds on average.
BLOCK_SKETCHES, BLOCK_MEMBERS = 4096, 1 << 20

_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NUMBERS = np.arange(BANDS * ROWS, dtype=np.uint64)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; a shorter text is one run."""
    words = word_hashes(text, WHITE_SPACE)
    return np.unique(gram_hashes(words, min(size, max(1, len(words)))))


def _minhash(members: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(members), 4096):
        lowest = np.minimum(lowest, (members[at:at + 4096] * _FACTORS[:, None]).min(axis=1))
    return lowest


def _odd_sketch(samples: np.ndarray) -> bytes:
    bits = mixed(samples + _NUMBERS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def sketch_distance(similarity: float) -> int:
    """Differing bits that a pair of this similarity stays within.

    The number of differing samples is taken five standard deviations above
    its mean, so the sketches turn down about one true pair in a million.
    """
    n = BANDS * ROWS
    differing = min(n, n * (1 - similarity) + 5 * (n * similarity * (1 - similarity)) ** 0.5)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))) + 1


def _sketched(size: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                members = shingle_set(text, size)
                if not len(members):
                    rows.append((0, None, None, None))
                    continue
                samples = _minhash(members)
                bands = gram_hashes(samples, ROWS)[::ROWS] + _NUMBERS[:BANDS]
                rows.append((len(members), hashlib.blake2b(members.tobytes(), digest_size=16).digest(),
                             bands.view(np.int64), _odd_sketch(samples)))
            out = pd.DataFrame(rows, columns=["n_shingles", "signature", "bands", "sketch"])
            out["key"] = batch.key
            yield out
    return run


def _groups(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's linked group.

    ``near(i, others)`` tells which of ``others`` link with ``i``. A member
    is compared only with those that no group has reached yet.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            hit = near(queue.pop(), left)
            first[left[hit]] = start
            queue.extend(left[hit])
            left = left[~hit]
    return first


def _near_sketches(sketches: list[bytes], limit: int) -> Callable:
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    return lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= limit


def _near_sets(sets: list[np.ndarray], percent: int) -> Callable:
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), bool)
    held = [np.arange(len(sets)), codes]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        if 2 * len(others) < len(held[0]):
            held[:] = others, np.concatenate([sets[k] for k in others])
        marked[sets[i]] = True
        shared = np.add.reduceat(marked[held[1]].astype(np.int64), np.cumsum(sizes[held[0]]) - sizes[held[0]])
        marked[sets[i]] = False
        shared = shared[np.searchsorted(held[0], others)]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)
    return near


def _links_within(near: Callable) -> Callable:
    """Link the members of each row's list to the first of their group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, parents = [], []
            for members in batch.members:
                keys = [x["key"] for x in members]
                first = _groups(len(keys), near([x["content"] for x in members]))
                for at in np.flatnonzero(first != np.arange(len(keys))):
                    nodes.append(keys[at])
                    parents.append(keys[first[at]])
            if nodes:  # without rows, the columns would have no type to tell structs by
                yield pd.DataFrame({"node": nodes, "parent": parents})
    return run


def _linked(rows: DataFrame, by: str, near: Callable) -> DataFrame:
    """Links within each group ``by`` of rows (key, content, blocks).

    A group is dealt over its number of ``blocks``, and each pair of blocks
    is compared by itself.
    """
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    pairs = (rows.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy(by, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list(F.struct("key", "content")).alias("members"))
             .where(F.size("members") > 1).select("members"))
    kind = rows.schema["key"].dataType.simpleString()
    return pairs.mapInPandas(_links_within(near), f"node {kind}, parent {kind}")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicates`` with the ``key`` of each row.

    ``key`` holds what ``row_key`` gives, after the id: the smallest key of a
    group has its smallest id, and rows without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key()["of_row"].alias("of_row"),
                   row_key()["of_text"].alias("of_text")).alias("key")
    docs = docs.select(key, F.col("text").cast("binary").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    sketched = stage(docs.mapInPandas(
        _sketched(size),
        f"n_shingles long, signature binary, bands array<long>, sketch binary, key {kind}"), "sketches")

    named = sketched.where("signature IS NOT NULL").select("key", "signature")
    copies = named.groupBy("signature").agg(F.min("key").alias("first"))
    same = named.join(copies, "signature").where("key != first").select(
        F.col("key").alias("node"), F.col("first").alias("parent"))
    single = stage(sketched.join(copies, (sketched.signature == copies.signature)
                                 & (sketched.key == copies["first"]), "left_semi")
                   .dropDuplicates(["key"]), "distinct-sets")

    banded = single.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    candidates = (banded.join(shared, "band")
                  .join(single.select("key", F.col("sketch").alias("content")), "key")
                  .withColumn("blocks", F.ceil(F.col("n") / BLOCK_SKETCHES)))
    limit = sketch_distance(percent / 100)
    likely = component_roots(_linked(candidates, "band", lambda x: _near_sketches(x, limit)))

    groups = likely.union(likely.select("parent", "parent").distinct()).toDF("key", "likely")
    members = groups.join(single.select("key", "n_shingles"), "key")
    blocks = members.groupBy("likely").agg(F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS).alias("blocks"))
    # Rows of equal key have equal texts, so one of them is enough.
    sets = docs.join(shuffled(groups), "key").dropDuplicates(["key"]).mapInPandas(
        lambda batches: (pd.DataFrame({"key": b.key, "likely": b.likely,
                                       "content": [shingle_set(t, size).view(np.int64) for t in b.text]})
                         for b in batches), f"key {kind}, likely {kind}, content array<long>")
    confirmed = _linked(sets.join(blocks, "likely"), "likely", lambda x: _near_sets(x, percent))

    roots = component_roots(confirmed.union(same))
    return (sketched.select("key", "n_shingles")
            .join(roots.select(F.col("node").alias("key"), "parent"), "key", "left")
            .select("key", "key.doc_id", "n_shingles", F.coalesce("parent", "key")["doc_id"].alias("component_id"),
                    F.col("parent").isNull().alias("kept")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word runs are similar enough.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their sets share at least ``percent`` hundredths
    of their union. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` (set size), ``component_id`` (smallest id that links
    reach) and ``kept`` (whether the row is the one that stands for its group).

    Texts that are null, empty or only white space have an empty set and
    stand alone. Rows are linked by their texts, whether their ids are
    missing or shared; rows of equal id and text are one document. A group in
    which no row has an id has a null ``component_id``.
    """
    return near_copies(docs, size, percent).drop("key")
