"""Quality rules for documents, run as a cascade that stops at the first failure.

A sample shows how long each rule takes and how many documents it turns
down. Rules run in order of documents turned down per second, so most bad
documents never reach the costly ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrospark.llm.common import let, stage

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Length of the word windows in which repeats are counted.
WINDOW = 8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.length(_without(text, WHITE_SPACE)).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long")


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def n_repeated_words(text: Column) -> Column:
    """Words inside windows of eight words that the text has more than once.

    Windows are compared by their hash; sorting the hashes brings repeats
    together, so the work stays near linear in the length of the text.
    """
    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(windows)
        twice = let(ordered, lambda x: F.array_distinct(F.filter(
            x, lambda value, i: (i > 0) & (value == F.get(x, i - 1)))))
        places = let(F.map_from_arrays(twice, twice), lambda known: F.filter(
            F.transform(windows, lambda value, i: F.when(F.map_contains_key(known, value), i)), lambda i: i.isNotNull()))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, step: total + step))

    def count(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                              lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
        return F.when(F.size(words) > WINDOW, let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(0))).otherwise(0)
    return let(_words(text), count)


@dataclass(frozen=True)
class Rule:
    """A named test; ``fails`` gives true for a text that is turned down."""

    name: str
    fails: Callable[[Column], Column]


def _share(part: Column, whole: Column, most: float) -> Column:
    return part > whole * most


#: Letters of scripts that put no space between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _odd_word_length(text: Column) -> Column:
    """Whether words are shorter than two characters or longer than 15 on average; the latter not in unspaced scripts."""
    mean = F.try_divide(word_chars(text), n_words(text))
    spaced = 2 * F.regexp_count(text, F.lit(UNSPACED)) < word_chars(text)
    return let(mean, lambda m: F.coalesce((m < 2) | ((m > 15) & spaced), F.lit(True)))


#: What clean prose keeps to in any language.
RULES = (
    Rule("too_few_words", lambda t: n_words(t) < 20),
    Rule("repeated_words", lambda t: let(t, lambda x: 100 * n_repeated_words(x) > 30 * n_words(x))),
    Rule("symbols", lambda t: _share(n_symbols(t), word_chars(t), 0.1)),
    Rule("word_length", lambda t: let(t, _odd_word_length)),
    Rule("duplicate_lines", lambda t: _share(n_duplicate_lines(t), F.size(F.split(t, "\n")), 0.3)),
    Rule("capitals", lambda t: _share(F.regexp_count(t, F.lit(r"\p{Lu}")), word_chars(t), 0.5)),
)


def _seconds(texts: DataFrame, value: Column, runs: int = 3) -> tuple[float, int]:
    """Least time of a few passes over the texts after one to warm up, and how many of ``value`` are true."""
    times = []
    for _ in range(runs + 1):
        began = time.monotonic()
        true = texts.agg(F.count_if(value)).first()[0]
        times.append(time.monotonic() - began)
    return min(times[1:]), true


def ordered_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 1000) -> list[Rule]:
    """Rules by documents turned down per second, measured on a sample.

    ``sample`` bounds the rows that are tried, at any corpus size; they are
    taken from one text in 16, chosen by hash, so few rows move. What a pass
    takes without any rule doesn't count. The order changes how long a cascade
    takes, never which documents pass.
    """
    few = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(16)) == 0)
    tried = stage(few.limit(sample), "rule-sample")
    empty, _ = _seconds(tried, F.col("text").isNull())
    gains = {}
    for rule in rules:
        seconds, failed = _seconds(tried, rule.fails(F.col("text")))
        gains[rule.name] = failed / max(seconds - empty, 0.001)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def first_failure(text: Column, rules: list[Rule]) -> Column:
    """Name of the first rule that turns a text down, else null.

    Conditions are tried in order, and later ones are not computed once one
    holds.
    """
    return reduce(lambda rest, rule: F.when(rule.fails(text), rule.name).otherwise(rest), reversed(rules), F.lit(None))


def judged_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of each document and the rule that turns it down.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``kept`` and
    ``failed_rule``, the first of ``rules`` in their given order that it fails
    (null if it passes), whatever order the cascade takes. A null text is an empty one, with all counts
    0; it has too few words.
    """
    order = ordered_rules(docs, rules)
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", n_words(text).alias("n_words"), word_chars(text).alias("word_chars"),
        n_symbols(text).alias("n_symbols"), n_duplicate_lines(text).alias("n_dup_lines"),
        n_repeated_words(text).cast("long").alias("n_repeat_words"), first_failure(text, order).isNull().alias("kept"), text.alias("text"),
    ).withColumn("failed_rule", F.when(~F.col("kept"), first_failure(F.col("text"), list(rules)))).drop("text")
