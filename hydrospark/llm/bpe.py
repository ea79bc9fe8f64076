"""Byte-level BPE by proposal and check.

The longest known token at each place of a word is a quick proposal of its
tokens, and mostly the right one. Merging gives exactly these tokens if and
only if no two neighbours would have merged across their border, so one
vectorised pass over all neighbours tells the words that need real merging.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that a worker cuts into words at once.
TEXT_AT_ONCE = 1_000_000
#: Word encodings that a worker collects before it drops those not used since as many were new.
KEPT_WORDS = 300_000
#: Above this number of bytes, a word is merged alone.
LONG_WORD = 64
#: Signs that make a word of their own after letters.
SIGNS = tuple(".,;:!?)")
#: Rows that are decoded together.
ROWS_AT_ONCE = 500
_NEVER = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Bytes that print stand for themselves, the others follow from 256 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a ``tokenizers`` file with a byte-level BPE model."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        self._cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        size = 1 + max(self.ids.values())
        self.rank = np.full(size, -1)  # place of the merge that makes a token; -1 for single bytes
        self.left, self.right = np.zeros((2, size), np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            made = self.ids[a + b]
            self.rank[made], self.left[made], self.right[made] = rank, self.ids[a], self.ids[b]
            self.merges[self.ids[a], self.ids[b]] = rank, made
        pairs = np.array([a << 32 | b for a, b in self.merges])
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._pair_ranks, self._pair_made = np.array(list(self.merges.values()))[order].T

        self._symbols = {b: c for c, b in byte_symbols().items()}
        self._tokens = ahocorasick.Automaton()
        made = np.flatnonzero(self.rank >= 0)
        lost = set(made[self.would_merge(self.left[made], self.right[made], self.rank[made])].tolist())
        for token, i in self.ids.items():  # a token that merging never makes is never proposed
            if i not in lost:
                self._tokens.add_word(token, i)
        self._tokens.make_automaton()
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the merge of each pair and the token it makes."""
        pair = left << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[place] == pair, self._pair_ranks[place], _NEVER), self._pair_made[place]

    def would_merge(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would join two neighbouring tokens across their border.

        Goes back through the merges that made both tokens, latest first. At
        every moment the pieces at the border must have no merge that comes
        before the next ones of their own tokens. ``until`` looks only at
        merges before that place.
        """
        found = np.zeros(len(left), bool)
        at = np.arange(len(left))
        left_next = np.full(len(left), _NEVER) if until is None else until
        right_next = left_next - 1  # of equal merges, the leftmost comes first
        while len(at):
            merge, _ = self._merge_of(left, right)
            joined = (merge < left_next) & (merge <= right_next)
            found[at[joined]] = True
            made_left, made_right = self.rank[left], self.rank[right]
            go = ~joined & (np.maximum(made_left, made_right) >= 0)
            undo_left = made_left > made_right
            left_next = np.where(undo_left, made_left, left_next)[go]
            right_next = np.where(undo_left, right_next, made_right)[go]
            left, right = (np.where(undo_left, self.right[left], left)[go],
                           np.where(undo_left, right, self.left[right])[go])
            at = at[go]
        return found

    def merged(self, words: list[str]) -> list[list[int]]:
        """Tokens of words by merging: the lowest merge first, leftmost first, one a word in each pass."""
        ids = np.array([self.ids[c] for c in "".join(words)])
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        out: list[list[int]] = [[]] * len(words)
        merge, made = self._merge_of(ids, np.append(ids[1:], 0))
        merge[np.append(word[1:] != word[:-1], True)] = _NEVER
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            least = np.minimum.reduceat(merge, starts)
            done = least == _NEVER
            tokens = ids[np.repeat(done, sizes)].tolist()
            end = 0
            for k, size in zip(word[starts[done]].tolist(), sizes[done].tolist()):
                out[k] = tokens[end:end + size]
                end += size
            places = np.flatnonzero((merge == np.repeat(least, sizes)) & (merge != _NEVER))
            places = places[np.diff(word[places], prepend=-1) > 0]
            ids[places] = made[places]
            kept = ~np.repeat(done, sizes)
            kept[places + 1] = False
            now = (np.cumsum(kept) - 1)[places]
            ids, word, merge, made = ids[kept], word[kept], merge[kept], made[kept]
            # Only the pairs of the new tokens have changed.
            merge[now] = _NEVER
            left = np.concatenate([now[now > 0] - 1, now[now < len(ids) - 1]])
            left = left[word[left] == word[left + 1]]
            merge[left], made[left] = self._merge_of(ids[left], ids[left + 1])
        return out

    def merged_long(self, word: str) -> list[int]:
        """As ``merged`` for one word, with a queue of its pairs: a pass over it for each merge would take too long."""
        ids = [self.ids[c] for c in word]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        todo: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (pair := (ids[i], ids[j])) in self.merges:
                heapq.heappush(todo, (self.merges[pair][0], i, *pair))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while todo:
            _, i, a, b = heapq.heappop(todo)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has merged with another since
            ids[i], ids[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words that are written in the symbols of bytes."""
        if not words:
            return []
        ends = np.cumsum([len(w) + 1 for w in words])
        found = np.fromiter(chain.from_iterable(self._tokens.iter_long(" ".join(words))), np.int64).reshape(-1, 2)
        word, ids = np.searchsorted(ends, found[:, 0], "right"), found[:, 1]
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, places = np.unique(ids[inside] << 32 | ids[inside + 1], return_inverse=True)
        wrong = self.would_merge(pairs >> 32, pairs & 0xFFFFFFFF)[places]
        bounds = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        tokens = ids.tolist()
        out = [tokens[a:b] for a, b in zip(bounds, bounds[1:])]
        failed = np.unique(word[inside[wrong]]).tolist()
        short = [k for k in failed if len(words[k]) <= LONG_WORD]
        for k, tokens in zip(short, self.merged([words[k] for k in short]) if short else ()):
            out[k] = tokens
        for k in failed:
            if len(words[k]) > LONG_WORD:
                out[k] = self.merged_long(words[k])
        return out

    def _words_of(self, chunk: str) -> list[str]:
        """Words of a chunk in the symbols of their bytes; most chunks are letters with or without a sign at the end."""
        letters, sign = (chunk[:-1], chunk[-1]) if chunk[-1:] in SIGNS else (chunk, "")
        if letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self._symbols)
            return [letters.replace(" ", self._symbols[32]), *sign]
        return [word for word, _ in self._cut(chunk)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts.

        No word of such a vocabulary joins a space to the character before it
        unless that is white space too, so texts are first cut before the
        other spaces, and each different chunk is encoded once.
        """
        chunks = [re.split(r"(?<=\S)(?= )", t) if re.search(r"\s ", t) else _spaced(t) for t in texts]
        if len(self._words) > KEPT_WORDS:
            self._words, self._older = {}, self._words
        new = set().union(*chunks) - self._words.keys()
        self._words.update((chunk, self._older[chunk]) for chunk in new & self._older.keys())
        new = list(new - self._older.keys())
        parts = [self._words_of(chunk) for chunk in new]
        known = list(set().union(*parts))
        ids = {w: array("i", i).tobytes() for w, i in zip(known, self.encode_words(known))}
        self._words.update((chunk, b"".join([ids[w] for w in words])) for chunk, words in zip(new, parts))
        return [np.frombuffer(b"".join(map(self._words.__getitem__, c)), np.int32) for c in chunks]


def _spaced(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = byte_symbols()
    tokens = {i: bytes(symbols[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def decode(ids: Iterable[int], tokens: list[bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids)).decode("utf-8", "replace")


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for all tasks of a worker."""
    return Vocabulary(path)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of at most ``TEXT_AT_ONCE`` characters, or one longer text."""
    start = size = 0
    for end, text in enumerate(texts):
        if end > start and size + len(text) > TEXT_AT_ONCE:
            yield texts[start:end]
            start, size = end, 0
        size += len(text)
    yield texts[start:]


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary of ``tokenizers``.
    The ids are those that this library gives without special tokens; the
    strings of special tokens inside a text are ordinary text. A null or empty
    text has no ids. Returns ``doc_id`` and ``ids`` for every row, repeated
    rows included; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary(tokenizer)
        for batch in batches:
            start = 0
            for texts in _slices(batch.text.tolist()):
                rows = batch.doc_id.iloc[start:start + len(texts)]
                start += len(texts)
                yield pd.DataFrame({"doc_id": rows.array, "ids": pd.Series(known.encode(texts), dtype=object)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(run, f"doc_id {kind}, ids array<int>"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``ids`` by ``text``, decoded from them; null ids give an empty text. Other columns are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else (), tokens) for ids in part["ids"]]
                yield part.drop_columns(["ids"]).append_column("text", pa.array(texts, pa.string()))

    kept = encoded.drop("text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "ids"]
    return kept.mapInArrow(run, ", ".join([*fields, "text string"]))
