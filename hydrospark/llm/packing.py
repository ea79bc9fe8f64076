"""Packing of tokenized documents into sequences of a fixed length.

The plan is made over the number of pieces of each length, never over the
pieces: best fit fills sequences from the longest length down, and a run of
equal sequences is planned in one step. Pieces then take the planned slots by
joining on their rank within their length.
"""

from __future__ import annotations

import base64
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import ranked, stage

#: Most word encodings that a worker keeps at once.
KEPT_WORDS = 600_000
#: How byte-level vocabularies of this family cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache(dict):
    """Token ids of text chunks as little-endian 32-bit bytes.

    ``path`` names a vocabulary as ranks: a line for each token with its
    bytes in base 64 and its id.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encoding.encode_ordinary(chunk)
        self[chunk] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text from those of its words.

        Byte-level vocabularies never join a space to the character before
        it, so a text can be cut before any space that follows a character
        other than white space.
        """
        if len(self) > KEPT_WORDS:
            self.clear()
        if re.search(r"\s ", text):
            chunks = re.split(r"(?<=\S)(?= )", text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + x for x in rest]]
        return b"".join(map(self.__getitem__, chunks))


@cache
def _words(path: str) -> WordCache:
    """One cache for all tasks of a worker."""
    return WordCache(path)


def _pieces(tokenizer: str, end_id: int, capacity: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _words(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                ids = words.encode(text) + end_id.to_bytes(4, "little")
                n, start = len(ids) // 4, 0
                for piece, end in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary as ranks. ``end_id`` ends
    each document. A null text is an empty one. All pieces of a document but
    the first have exactly ``capacity`` tokens. Returns per piece ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32`` (of 32-bit ids).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(_pieces(tokenizer, end_id, capacity),
                         f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over a histogram of lengths, longest first.

    Returns runs (length, first rank, end rank, first sequence, pieces per
    sequence, offset): pieces of that length with ranks in the run fill its
    sequences one after another.
    """
    runs, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free = capacity
                needed = -(-(end - rank) // (capacity // length))
                room[free].append((opened, needed))
                opened += needed
            first, n = room[free].pop()
            each = min(free // length, end - rank)
            used = min(n, (end - rank) // each)
            runs.append((length, rank, rank + used * each, first, each, capacity - free))
            rank += used * each
            if n > used:
                room[free].append((first + used, n - used))
            if free > each * length:
                room[free - each * length].append((first, used))
            if not room[free]:
                del room[free]
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has ``length`` (1 to ``capacity``), ``doc_id`` and ``piece``;
    all its columns are returned. An empty table stays empty.
    """
    # One count for each length up to the capacity, and a few runs for each.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_slots(counts, capacity),
        "length long, from_rank long, to_rank long, first long, each long, at long")
    nth = F.col("rank") - F.col("from_rank")
    return (ranked(pieces, "length", ["doc_id", "piece"], "rank")
            .join(F.broadcast(runs), "length")
            .where("rank >= from_rank AND rank < to_rank")
            .withColumn("sequence_id", F.col("first") + F.floor(nth / F.col("each")))
            .withColumn("offset", F.col("at") + nth % F.col("each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece."""
    return pack(stage(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
