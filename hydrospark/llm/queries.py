"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.bpe import decode_ids, encode_texts
from hydrospark.llm.decontaminate import benchmark_overlap
from hydrospark.llm.html_text import extract_main_text, fit_content_model
from hydrospark.llm.labelled_pages import labelled_pages
from hydrospark.llm.licenses import scan_licenses
from hydrospark.llm.neardup import near_duplicates
from hydrospark.llm.packing import packed_documents
from hydrospark.llm.personal_data import find_personal_data
from hydrospark.llm.quality_model import quality_scores
from hydrospark.llm.quality_rules import judged_documents
from hydrospark.llm.sharding import shard_documents
from hydrospark.sources.tables import read_table


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or copies."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, by runs of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    judged = judged_documents(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept", "failed_rule")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def tokenizer_path() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return decode_ids(encoded, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024."""
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in eight shards of nearly equal bytes."""
    rows, _ = shard_documents(read_table(spark, tables_dir, "documents"), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("seeds", 256).alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return quality_scores(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    model = fit_content_model(labelled_pages(spark))
    return extract_main_text(read_table(spark, tables_dir, "pages"), model).withColumn("n_chars", F.length("text").cast("long"))
