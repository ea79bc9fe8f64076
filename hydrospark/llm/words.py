"""Words of a text as 64-bit hashes, found with numpy over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Bytes between words: white space only, or every ASCII byte but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes | None, between: np.ndarray) -> np.ndarray:
    """One hash per word, in order, with A-Z lower-cased; null has no words."""
    raw = _LOWER[np.frombuffer(text or b"", np.uint8)]
    edges = np.flatnonzero(np.diff((~between[raw]).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _STEP))
    coded = _CODES[raw[~between[raw]]] * powers[place]
    return mixed(np.add.reduceat(coded, np.cumsum(lengths) - lengths))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, np.uint64(size))
    for k in range(size):
        total = total * _STEP + words[k:k + n]
    return mixed(total)
