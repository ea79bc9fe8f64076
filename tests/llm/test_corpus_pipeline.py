"""Stages of the corpus pipeline on rows without an id of their own."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydrospark.llm.neardup import _links_within, near_duplicates
from tests.llm.conftest import words


@pytest.mark.parametrize("doc_id", [None, 7])
def test_stages_decide_for_each_row(spark, tmp_path, doc_id):
    passage, copied = words(30, 9), words(200, 2)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [words(100, 1), copied, copied + " changed", words(50, 3) + " " + passage, "", None]
    docs = spark.createDataFrame([(doc_id, text) for text in texts], "doc_id long, text string")
    unseen = corpus_pipeline.unseen_documents(spark, docs, str(tmp_path))
    assert {r.text for r in unseen.collect()} == {*texts} - {texts[3]}
    distinct = [r.text for r in corpus_pipeline.distinct_documents(spark, docs, str(tmp_path)).collect()]
    assert len(distinct) == 5 and len({copied, copied + " changed"} & {*distinct}) == 1


def test_good_rows_do_not_let_others_pass(spark, tmp_path):
    good, bad = [words(80 + n, n) for n in range(40)], ["# $ " * (20 + n) for n in range(40)]
    rows = [(n, text) for n, text in enumerate(good + bad)]
    spark.createDataFrame([(n, int(n < 40)) for n, _ in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, (None, words(90, 99)), (None, "# $ " * 33)], "doc_id long, text string")
    passed = corpus_pipeline.good_documents(spark, docs, str(tmp_path)).where(F.col("doc_id").isNull())
    assert [r.text for r in passed.collect()] == [words(90, 99)]


def test_group_has_the_smallest_id_that_is_given(spark):
    text = words(100, 4)
    docs = spark.createDataFrame([(None, text), (12, text + " end"), (9, text)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()} == {
        (None, 9, False), (12, 9, False), (9, 9, True)}


def test_batches_without_links_give_no_rows():
    members = [{"key": {"doc_id": n}, "content": b""} for n in range(3)]
    apart = _links_within(lambda contents: lambda i, others: np.zeros(len(others), bool))
    assert list(apart(iter([pd.DataFrame({"members": [members]}), pd.DataFrame({"members": []})]))) == []
