"""Scans, rules, personal data and near copies against plain Python."""

import re
from collections import Counter

import pytest

from hydrospark.llm.decontaminate import benchmark_overlap
from hydrospark.llm.licenses import scan_licenses
from hydrospark.llm.neardup import near_duplicates
from hydrospark.llm.personal_data import find_personal_data, redact_personal_data
from hydrospark.llm.quality_model import quality_scores
from hydrospark.llm.quality_rules import RULES, first_failure, judged_documents
from hydrospark.sources.tables import read_table
from tests.llm.conftest import ODD, words

SPACED = r"[^\x20\x09-\x0D]+"


def _docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, words(30, 9)), (2, "Two words"), (3, None), (4, "")], "item_id long, text string")


@pytest.mark.parametrize("name", ["licenses", "near copies", "rules", "benchmark", "personal data", "redaction", "quality"])
def test_every_row_comes_back(spark, odd_docs, no_docs, items, name):
    labels = spark.createDataFrame([(1, 0), (5, 1), (6, 1), (9, 0), (77, None)], "doc_id long, quality int")
    apply = {
        "licenses": scan_licenses, "near copies": near_duplicates, "rules": judged_documents,
        "benchmark": lambda docs: benchmark_overlap(docs, items), "personal data": find_personal_data,
        "redaction": redact_personal_data, "quality": lambda docs: quality_scores(docs, labels),
    }[name]
    ids = sorted((r.doc_id for r in apply(odd_docs).collect()), key=str)
    assert ids == sorted((doc_id for doc_id, _ in ODD), key=str)
    assert apply(no_docs).count() == 0


def test_license_places_and_changed_passage(spark):
    text = ("Permission is hereby granted, free of charge, to any person who obtains a copy of this software and associated "
            "documentation files, to deal in the software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software")
    rows = scan_licenses(_docs(spark, "Used UNDER the MIT-License. CC BY-NC 4.0; cc by nc", text, "the mit license")).collect()
    found = {r.doc_id: r for r in rows}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 1, 10, "cc-by-nc,mit")
    assert found[1].n_base == 0 and found[1].labels == "mit" and 0.75 <= found[1].score < 1
    assert found[2].labels == "" and found[2].score == 0


def test_repeated_words_are_no_license(spark):
    name = "GNU General Public License "
    passage = "Licensed under the GNU General Public License, version 3"
    parts = "version 3 public license version gnu general public the gnu general under the gnu licensed under the general public license "
    rows = scan_licenses(_docs(spark, name * 3, name * 400, parts * 3, passage, name * 3 + passage + " or later. " + name)).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {
        0: ("", 0), 1: ("", 0), 2: ("", 0), 3: ("gpl-3", 1), 4: ("gpl-3", 1)}


def test_near_copies_equal_brute_force(spark):
    base = words(200, 4).split()
    texts = [" ".join(base[:k] + ["new"] * (k % 7) + base[k:]) for k in range(0, 200, 9)]
    texts += [" ".join(base[:n]) for n in range(140, 200, 10)] + [words(n, n) for n in (3, 4, 50, 50)] + ["", "x y"]
    sets = []
    for text in texts:
        w = re.findall(SPACED, text)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    root[b] = min(root[a], root[b])
    rows = near_duplicates(_docs(spark, *texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        n: (len(sets[n]), root[n], root[n] == n) for n in range(len(texts))}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from hydrospark.llm import neardup
    monkeypatch.setattr(neardup, "BLOCK_SKETCHES", 3)
    monkeypatch.setattr(neardup, "BLOCK_MEMBERS", 400)
    texts = [words(100, 5) + f" end{n}" for n in range(30)]
    assert {r.component_id for r in near_duplicates(_docs(spark, *texts)).collect()} == {0}


def test_shared_passages_of_every_length(spark, items):
    passage = words(30, 9).split()
    texts = [" ".join(["start"] * pad + passage[at:at + n] + ["end"] * 20) for n in (9, 10, 11, 25) for at in (0, 5) for pad in (0, 7)]
    for row in benchmark_overlap(_docs(spark, *texts, "so TWO, words"), items).collect():
        shared = 2 if row.doc_id == len(texts) else (9, 10, 11, 25)[row.doc_id // 4]
        assert row.n_hit == (shared if shared != 9 else 0), row


def test_personal_data_is_found_and_replaced(spark):
    text = "Mail é.a+b@x-y.org, call +1 (555) 010-9999 or 10.0.0.255; not 10.0.0.256. Card 4111-1111 1111 1111 not 4111111111111112."
    row = find_personal_data(_docs(spark, text)).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    for found in row.seeds.split(","):
        kind, start, end = found.split(":")
        assert text[int(start):int(end)] in {".a+b@x-y.org", "10.0.0.255", "4111-1111 1111 1111", "+1 (555) 010-9999"}, kind
    assert redact_personal_data(_docs(spark, text)).first().text == (
        "Mail é<email>, call <phone> or <ip>; not 10.0.0.256. Card <card> not 4111111111111112.")


def test_secrets_are_found_next_to_their_names(spark):
    # Made-up secrets.
    text = 'Set Password=9855ae4fa4 and "api_key": "k-12ab34CD_x" but token: whatever, secret = short1.'
    row = find_personal_data(_docs(spark, text)).first()
    assert [text[int(a):int(b)] for _, a, b in (x.split(":") for x in row.spans.split(","))] == ["9855ae4fa4", "k-12ab34CD_x"]
    assert row.seeds == "" and row.n_secret == 2
    assert redact_personal_data(_docs(spark, text)).first().text == (
        'Set Password=<secret> and "api_key": "<secret>" but token: whatever, secret = short1.')


def test_repeated_rows_have_the_same_personal_data(spark):
    text = "a@b.co and c@d.co then e@f.co"  # made up for the test
    rows = find_personal_data(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert [r.seeds for r in rows] == ["email:0:6,email:11:17,email:23:29"] * 3


def test_wordings_find_numbers_that_patterns_miss(spark):
    known = [f"reach us: +1 555 010 {n}" for n in range(1000, 1040)]
    row = find_personal_data(_docs(spark, *known, "reach us: 555 010 7777", "made in 555 010 7777 parts")).collect()
    spans = {r.doc_id: r.spans for r in row}
    assert spans[40] == "phone:10:22" and spans[41] == ""


def test_wordings_find_identifiers_of_unseen_form(spark):
    # All identifiers are made up for the test.
    known = [f"Call or reach us: +1 555 010 {n}" for n in range(1000, 1040)]
    unseen = ["AB123456C", "jane at example dot org", "@jane_doe99", "jane_doe"]
    prose = ["by train or bus", "at any time", "24 hours a day", "9am-5pm daily", "tomorrow"]
    texts = [*known, *(f" é\n reach  us: ({value}), or write" for value in unseen), *(f"you reach us: {text}" for text in prose),
             *(f"made of {value}" for value in unseen)]
    spans = [r.spans for r in find_personal_data(_docs(spark, *texts)).orderBy("doc_id").collect()]
    for text, value, found in zip(texts[40:], unseen, spans[40:]):
        kind, start, end = found.split(":")
        assert text[int(start):int(end)] == value and kind == ("email" if " at " in value else "id")
    assert set(spans[44:]) == {""}


def test_wordings_that_prose_follows_add_nothing(spark):
    texts = [f"and the +1 555 010 {n}" for n in range(1000, 1010)] + [f"and the {w}" for w in words(400, 7).split()] + ["and the AB123456C"]
    assert find_personal_data(_docs(spark, *texts)).where("doc_id >= 10 AND spans != ''").isEmpty()


def test_rule_order_does_not_change_what_passes(spark, odd_docs):
    from pyspark.sql import functions as F
    verdicts = [odd_docs.select("doc_id", first_failure(F.coalesce("text", F.lit("")), list(order)).isNull().alias("passes"))
                for order in (RULES, RULES[::-1])]
    assert verdicts[0].exceptAll(verdicts[1]).isEmpty()


def plain_counts(text):
    """Counts of the quality rules by plain Python."""
    found = re.findall(SPACED, text)
    lines = [line for line in text.split("\n") if re.search(SPACED, line)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_ones_and_names_stay(spark, data_root):
    docs = read_table(spark, f"{data_root}/odd", "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    first, second = ({r.doc_id: r for r in judged_documents(docs).collect()} for _ in range(2))
    assert {i: r.failed_rule for i, r in first.items()} == {i: r.failed_rule for i, r in second.items()}
    for doc_id, text in texts.items():
        r = first[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), doc_id
        assert r.kept == (r.failed_rule is None)


def test_prose_without_spaces_passes(spark):
    # Made-up sentences of common words, each of another length.
    prose = " ".join("我们今天在城市里看见很多人和他们的朋友一起走路"[:k] + "。" for k in range(17, 23))
    text = " ".join(f"{prose}第{c}天" for c in "一二三四五六")
    assert judged_documents(_docs(spark, text)).first().failed_rule != "word_length"
