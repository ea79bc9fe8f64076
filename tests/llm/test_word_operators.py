"""Token ids, periodic runs and spelling variants against plain versions."""

import os
import random
from collections import Counter

import pytest

from hydrospark.llm.bpe import Vocabulary, decode, decode_ids, encode_texts, token_bytes
from hydrospark.llm.repeats import find_runs, repeated_runs
from hydrospark.llm.spelling import near_words, one_edit_apart, spelling_variants, word_counts
from tests.llm.conftest import ODD

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")


def reference_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return tokenizer


@needs_vocabulary
def test_token_ids_are_those_of_the_tokenizer():
    pick = random.Random(5)
    parts = ["a", "ab", "the", "ing", " ", "  ", "\n", "\t ", "'s", "'", "é", "漢", "🙂", "12", "!?", "\x85", "<|endoftext|>"]
    texts = ["".join(pick.choice(parts + [chr(pick.randrange(1, 0xD7FF))]) for _ in range(pick.randrange(40))) for _ in range(2000)]
    texts += ["a" * 5000, "ab" * 3000, "x" * 64, "x" * 65, " " * 300]
    known, tokenizer = Vocabulary(f"{FOLDER}/byte_bpe_50k.json"), reference_tokenizer()
    ids = [i.tolist() for i in known.encode(texts)]
    assert ids == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    tokens = token_bytes(f"{FOLDER}/byte_bpe_50k.json")
    assert [decode(i, tokens) for i in ids] == texts
    broken = [[pick.randrange(50257) for _ in range(4)] for _ in range(2000)]
    assert [decode(i, tokens) for i in broken] == [tokenizer.decode(i, skip_special_tokens=False) for i in broken]


@needs_vocabulary
def test_odd_rows_keep_their_texts(odd_docs, no_docs):
    path = f"{FOLDER}/byte_bpe_50k.json"
    rows = decode_ids(encode_texts(odd_docs, path), path).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((doc_id, text or "") for doc_id, text in ODD)
    assert decode_ids(encode_texts(no_docs, path), path).count() == 0


def plain_runs(words):
    """Every distance at every place; the shortest period of a stretch comes first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(pick):
    out = []
    for _ in range(pick.randrange(1, 5)):
        some = [pick.randrange(pick.choice([1, 2, 3, 30])) for _ in range(pick.randrange(1, 12))]
        out += (some * 9)[:pick.randrange(9 * len(some))]
    return out


def test_runs_equal_a_plain_search():
    import numpy as np
    pick = random.Random(3)
    for _ in range(800):
        words = repetitive(pick)
        assert find_runs(np.array(words, int)) == plain_runs(words)


def test_runs_of_texts(spark, odd_docs, no_docs):
    pick = random.Random(4)
    texts = [" \t".join(map(str, repetitive(pick))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeated_runs(docs).collect():
        words = texts[row.doc_id].split()
        assert [tuple(run) for run in row.runs] == plain_runs(words) and row.n_words == len(words)
        cut = {i for start, length, period in row.runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in cut)
    odd = {(r.doc_id, r.n_words): r for r in repeated_runs(odd_docs).collect()}
    assert odd[9, 3000].collapsed == "a" and tuple(odd[9, 3000].runs[0]) == (0, 3000, 1)
    assert all(odd[i, 0].runs == [] and odd[i, 0].collapsed == "" for i in (1, 2, 3, None))
    assert repeated_runs(no_docs).count() == 0


def edits(word, letters):
    ends = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in ends if b} | {a + c + b for a, b in ends for c in letters}
            | {a + c + b[1:] for a, b in ends if b for c in letters}) - {word}


def test_near_words_equal_all_edits(spark):
    pick = random.Random(6)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(1, 9))) for _ in range(600)} | {"a" * 40, "a" * 41}
    table = spark.createDataFrame([(w, 1 + len(w)) for w in words], "word string, n long")
    expected = Counter((w, near) for w in words for near in edits(w, "abé") & words)
    assert all(one_edit_apart(a, b) for a, b in expected)
    for at_once in (50_000, 7):  # all cells whole, or large ones in parts
        assert Counter((r.word, r.near) for r in near_words(table, at_once).collect()) == expected


def test_forms_lead_to_the_most_usual_spelling(spark):
    counts = {"abcdef": 1000, "abcdex": 100, "abcdxx": 10, "hollow": 50, "follow": 50, "ollow": 5, "table": 9, "cable": 9}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    found = {r.word: (r.form, r.form_n, r.root, r.n_near) for r in spelling_variants(table).collect()}
    assert found == {
        "abcdef": (None, None, "abcdef", 1), "abcdex": ("abcdef", 1000, "abcdef", 2), "abcdxx": ("abcdex", 100, "abcdef", 1),
        "hollow": (None, None, "hollow", 2), "follow": (None, None, "follow", 2), "ollow": ("follow", 50, "follow", 2),
        "table": (None, None, "table", 1), "cable": (None, None, "cable", 1)}
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Über-ÜBER über2UBER"), (2, None), (None, "über"), (3, "")], "doc_id long, text string")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Über": 2, "über": 2, "uber": 1}
