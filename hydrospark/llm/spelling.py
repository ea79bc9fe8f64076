"""Words that differ by one letter, and the usual form of each.

Words lie in a trie whose levels count the letters of one group each. One
inserted, deleted or replaced letter changes these counts by at most one letter
too many in one group and one too few in another, so a search goes down the
trie with a budget of one of each and compares only the words it arrives at.
One edit leaves the first or the last half of a word as it was, so Spark deals
out the trie in cells of words that share a half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import shuffled, stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letter groups: code points by their remainder. Higher counts than MOST pass for MOST, which only lets more words through.
GROUPS, MOST, BITS = 8, 14, 4
#: Words of the trie that one task holds, about.
WORDS_AT_ONCE = 50_000
#: Visits that go down the trie together.
VISITS_AT_ONCE = 1_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Runs of Latin letters in ``text`` with A-Z in lower case, as ``word``, and how often each occurs, ``n``."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def _halves(length: Column, skipped: int) -> Column:
    """The cells of words of some length that share a half with ``word``, which has ``skipped`` letters more."""
    half = F.floor(length / 2).cast("int")
    first, last = F.left("word", half), F.substring("word", half + 1 + skipped, F.length("word"))
    return F.array(*(F.struct(F.xxhash64(length, F.lit(is_last), part).alias("cell"), F.lit(is_last).alias("is_last"))
                     for is_last, part in ((False, first), (True, last))))


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row per word with the number of its letters in each group."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS)
    return np.minimum(counts.reshape(-1, GROUPS), MOST)


def _among(sorted_codes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return sorted_codes[place] == codes


def _arrivals(leaves: np.ndarray, cells: np.ndarray, visits: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of a trie for many words at once.

    ``leaves`` are the sorted codes of the stored words: their cell, then ``BITS``
    a level. ``visits`` are the counts looked for in each of ``cells``. Stored words may
    have one letter too few in a group, and also one too many in another
    unless the visiting word is ``longer``. Yields rows of ``visits`` with the
    codes of the leaves that they arrive at.
    """
    nodes = [np.unique(leaves >> BITS * (GROUPS - level - 1)) for level in range(GROUPS)]
    todo = []
    for more, rows in ((0, np.flatnonzero(longer)), (1, np.flatnonzero(~longer))):
        todo += [(0, part, cells[part], more, 1) for part in np.array_split(rows, 1 + len(rows) // VISITS_AT_ONCE)]
    while todo:
        level, rows, above, more, fewer = todo.pop()
        if level == GROUPS:
            yield rows, above
            continue
        for change in (0, *[1] * more, *[-1] * fewer):
            count = visits[rows, level] + change
            codes = (above << BITS) + count
            there = (count >= 0) & _among(nodes[level], codes)
            if there.any():
                todo.append((level + 1, rows[there], codes[there], more - (change > 0), fewer - (change < 0)))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    half = len(a) // 2
    if len(b) - len(a) > 1 or a == b or (a[:half] != b[:half] and a[half:] != b[len(b) - len(a) + half:]):
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of visiting and stored words of the same cell that are one edit apart."""
    stored = rows[~rows.visits]
    cells = np.unique(stored.cell)
    visits = rows[rows.visits & rows.cell.isin(cells)]
    pairs = []
    if len(visits):
        levels = BITS * np.arange(GROUPS)[::-1]
        code = (np.searchsorted(cells, stored.cell) << BITS * GROUPS) + (_letter_counts(stored.word.tolist()) << levels).sum(axis=1)
        order = np.argsort(code)
        code, words, ns = code[order], stored.word.to_numpy()[order], stored.n.to_numpy()[order]
        columns = [visits[name].to_numpy() for name in ("word", "n", "longer", "is_last")]
        for found, leaf in _arrivals(code, np.searchsorted(cells, visits.cell), _letter_counts(visits.word.tolist()), columns[2]):
            first = np.searchsorted(code, leaf)
            sizes = np.searchsorted(code, leaf, "right") - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found = np.repeat(found, sizes)
            for a, a_n, longer, is_last, b, b_n in zip(*(c[found] for c in columns), words[at], ns[at]):
                # Words that share both halves meet twice, and count where they share the first.
                if one_edit_apart(a, b) and not (is_last and a[:len(b) // 2] == b[:len(b) // 2]):
                    pairs.append((a, b, b_n))
                    if longer:
                        pairs.append((b, a, a_n))
    return pd.DataFrame(pairs, columns=["word", "near", "near_n"])


def near_words(words: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """All pairs of different words one edit apart, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and their ``n``. Words are searched for among
    those of their own length and those one letter shorter. Small cells
    share a task; one with more than ``words_at_once`` words is dealt out in
    parts, as are the searches in it, and each part meets all of the others.
    """
    tasks = 1 + 2 * words.count() // words_at_once
    length = F.length("word")
    stored = words.select("word", "n", F.lit(False).alias("visits"), F.lit(False).alias("longer"), F.inline(_halves(length, 0)))
    shorter = words.select("word", "n", F.lit(True).alias("visits"), F.lit(True).alias("longer"), F.inline(_halves(length - 1, 1)))
    rows = stored.union(stored.withColumn("visits", F.lit(True))).union(shorter)
    large = (stored.groupBy("cell").agg(F.ceil(F.count("*") / words_at_once).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(large, "cell", "left").select(
        *rows.columns, F.pmod(F.xxhash64("word"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cell = F.when(F.col("visits"), F.xxhash64("cell", F.col("other").cast("long"), "own")).otherwise(
        F.xxhash64("cell", "own", F.col("other").cast("long")))
    return (dealt.withColumn("cell", cell).groupBy(F.pmod("cell", F.lit(tasks)))
            .applyInPandas(_search, "word string, near string, near_n long"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group words with their more usual spellings.

    ``words`` has distinct ``word`` and their ``n``. The ``form`` of a word is
    the most frequent word one edit away, the first in code-point order on
    ties, if it is at least ``times`` as frequent; ``root`` is where forms lead
    in the end. Returns every word with ``n``, ``form``, ``form_n`` (both null
    without a form), ``root`` (the word itself without one) and ``n_near``, the
    number of words one edit away. An empty table stays empty; other columns
    are ignored.
    """
    words = stage(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    formed = stage(words.join(shuffled(found), "word", "left").select(
        "word", "n", F.when(usual, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")

    # Each step takes a word twice as far along its forms; as those grow more frequent each time, few are needed.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(shuffled(onward), "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.select("word", "root")
    return (formed.join(shuffled(roots), "word", "left")
            .select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near"))
