"""Stretches of a text in which a few words repeat over and over.

For periods from Q to 2Q, with Q a power of two, the words are cut into blocks
of Q. Sums of squared differences between a block and the following words are
computed for all distances at once by a number-theoretic transform; a sum of
zero means that the block occurs there again. Blocks with a word that does not
come again in time are left out from the start. Blocks that follow each other
and repeat at one distance are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime with roots of unity of every power-of-two order up to 2**23, and a generator.
PRIME, GENERATOR = 998_244_353, 3
#: A run repeats its period so many times at least, and has so many words at least.
MIN_TIMES, MIN_WORDS = 4, 6
#: Words that are searched together, unless one text alone has more.
WORDS_AT_ONCE = 1 << 17
_P = np.uint64(PRIME)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` below twice the prime, brought below it; a difference below zero wraps and is not the lesser one."""
    return np.minimum(x, x - _P)


def _transform(rows: np.ndarray) -> np.ndarray:
    """Transform of each row, in bit-reversed order."""
    n, half = rows.shape[-1], rows.shape[-1] // 2
    while half:
        x = rows.reshape(-1, n // (2 * half), 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        rows = np.stack([_reduced(a + b), (a + _P - b) * _roots(half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(-1, n)


def _restore(rows: np.ndarray) -> np.ndarray:
    """Rows from their transforms."""
    n, half = rows.shape[-1], 1
    while half < n:
        x = rows.reshape(-1, n // (2 * half), 2, half)
        a, b = x[:, :, 0], x[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([_reduced(a + b), _reduced(a + _P - b)], axis=2)
        half *= 2
    return rows.reshape(-1, n) * np.uint64(pow(n, -1, PRIME)) % _P


def _next_same(words: np.ndarray) -> np.ndarray:
    """Distance from each word to the next equal one; beyond the end if there is none."""
    order = np.argsort(words, kind="stable")
    away = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    away[order[:-1][same]] = np.diff(order)[same]
    return away


def _recurrences(words: np.ndarray, size: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and the distances, from ``size`` to twice that, at which they occur again.

    Rarely a sum is a multiple of the prime and not zero, so what this finds
    still has to be checked; it misses nothing.
    """
    block = words.reshape(-1, size)[blocks]
    next_two = np.lib.stride_tricks.sliding_window_view(words, 2 * size)[(blocks + 1) * size]
    mirrored = np.zeros((len(blocks), 2 * size), np.uint64)
    mirrored[:, 0], mirrored[:, size + 1:] = block[:, 0], block[:, :0:-1]
    products = _restore(_transform(mirrored) * _transform(next_two) % _P)[:, :size]
    squares = np.cumsum(next_two * next_two % _P, axis=1)
    squares = squares[:, size - 1:2 * size - 1] - np.pad(squares, ((0, 0), (1, 0)))[:, :size]
    own = (block * block % _P).sum(axis=1, keepdims=True)
    found, distance = np.nonzero((own + squares + np.uint64(2) * (_P - products)) % _P == 0)
    return blocks[found], distance + size


def _extended(words: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``start`` whose words equal those ``distance`` further on."""
    def equal(a: int, step: int) -> int:
        length, size = 0, 64
        while True:
            lo, hi = (a + length, a + length + size) if step > 0 else (max(0, a - length - size), a - length)
            hi = min(hi, len(words) - distance)
            differ = np.flatnonzero((words[lo:hi] != words[lo + distance:hi + distance])[::step])
            if len(differ):
                return length + int(differ[0])
            if hi - lo < size:
                return length + max(0, hi - lo)
            length, size = length + size, 2 * size

    return start - equal(start, -1), start + equal(start, 1)


def find_runs(words: np.ndarray, longest: int | None = None, upto: dict[int, int] | None = None) -> list[tuple[int, int, int]]:
    """Runs of a sequence of small integers as (start, length, period), by start and period.

    ``longest`` bounds the length of a run; ``upto`` tells for block sizes
    how many words from the start can hold a run.
    """
    longest = len(words) if longest is None else longest
    runs: list[tuple[int, int, int]] = []
    away = _next_same(words)
    for size in (1 << k for k in range((longest // MIN_TIMES).bit_length())):
        here = len(words) if upto is None else upto[size]
        # Words of their own fill up the last windows, so nothing matches there.
        n_blocks = -(-here // size)
        fill = np.arange((n_blocks + 2) * size - here, dtype=np.uint64) + np.uint64(len(words) + words.max(initial=0) + 1)
        padded = np.concatenate([words[:here].astype(np.uint64), fill])
        # In a run, each word of a block comes again within the next two blocks.
        blocks = np.flatnonzero(np.maximum.reduceat(away[:here], np.arange(0, here, size)) < 2 * size)
        step = max(1, WORDS_AT_ONCE // size)
        found = [_recurrences(padded, size, blocks[i:i + step]) for i in range(0, len(blocks), step)]
        if not found:
            continue
        block, distance = map(np.concatenate, zip(*found))
        # Within a run of a shorter period, longer distances only repeat that run.
        ends = np.zeros(here + 1, np.int64)
        for start, length, _ in runs:
            if start < here:
                ends[start] = max(ends[start], start + length)
        new = np.maximum.accumulate(ends)[block * size] < (block + 1) * size + distance
        order = np.lexsort((block[new], distance[new]))
        block, distance = block[new][order], distance[new][order]
        # Four periods hold two whole blocks in a row that both repeat.
        follows = (np.diff(block) == 1) & (np.diff(distance) == 0)
        first = np.flatnonzero(np.append(follows, False))
        done = (0, 0)
        for b, d in zip((block[first] * size).tolist(), distance[first].tolist()):
            if done[0] == d and b < done[1]:
                continue
            start, end = _extended(words, b, d)
            done = d, end
            if end + d - start >= max(MIN_WORDS, MIN_TIMES * d):
                runs.append((start, end + d - start, d))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _text_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, all searched as one sequence with a word of its own after each text."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    codes = pd.factorize(np.array([w for i in order for w in texts[i]] or [b""], object))[0][:lengths.sum()]
    ends = np.cumsum(lengths)
    words = np.insert(codes, ends, len(codes) + np.arange(len(texts)))
    starts = ends - lengths + np.arange(len(texts))
    # Longest first: texts that are too short for a period stand behind the others.
    sizes = [1 << k for k in range(int(lengths[0]).bit_length())]
    upto = {size: int((lengths + 1)[lengths >= MIN_TIMES * size].sum()) for size in sizes}
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(words, int(lengths[0]), upto):
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[order[text]].append((start - int(starts[text]), length, period))
    return out


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with each run cut to its first period, words joined by single spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [w for w, k in zip(words, kept.tolist()) if k]).decode()


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        start, texts, size = 0, [], 0
        for row, text in enumerate(batch.text, 1):
            texts.append(text.encode().split())  # bytes are split at ASCII white space only
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE or row == len(batch):
                runs = _text_runs(texts)
                yield pd.DataFrame({
                    "doc_id": batch.doc_id.iloc[start:row].array, "n_words": [len(t) for t in texts],
                    "runs": [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs],
                    "collapsed": [_collapsed(t, found) for t, found in zip(texts, runs)]})
                start, texts, size = row, [], 0


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every text and cut each to its first period.

    Words stand between ASCII white space. A run is a longest stretch of words
    with smallest period ``period`` that repeats it four times or more and has
    at least six words. Returns ``doc_id``, ``n_words``, ``runs`` (array of
    ``start``, ``length``, ``period`` in words, by start and period) and the
    ``collapsed`` text for every row, repeated rows included. Null, empty and
    blank texts have no words, no runs and an empty collapsed text. Other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(_search, f"doc_id {kind}, n_words long, "
                                  "runs array<struct<start: long, length: long, period: long>>, collapsed string"))
