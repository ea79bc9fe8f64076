"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns they were given; the last returns the place of every piece
of every document in a training sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.common import row_key, shuffled, stage
from hydrospark.llm.decontaminate import keyed_overlap
from hydrospark.llm.neardup import near_copies
from hydrospark.llm.packing import packed_documents
from hydrospark.llm.personal_data import redact_personal_data
from hydrospark.llm.quality_model import keyed_scores
from hydrospark.llm.queries import tokenizer_path
from hydrospark.sources.tables import read_table

#: Documents below this chance of being good are turned down.
MIN_QUALITY = 0.5


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``row_key`` is among ``keys``, whether or not they have an id of their own."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("key"))
    return keyed.join(shuffled(keys.distinct()), "key", "left_semi").select("row.*")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    scores = keyed_scores(docs, read_table(spark, tables_dir, "labels"))
    return _only(docs, scores.where(F.col("score") >= MIN_QUALITY).select("key"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of those repeated."""
    kept = near_copies(docs).where("kept").select(F.struct("key.of_row", "key.of_text").alias("key"))
    return _only(docs, kept).dropDuplicates(["doc_id", "text"])


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = keyed_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return _only(docs, found.where("NOT contaminated").select("key"))


def private_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packed_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", private_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
