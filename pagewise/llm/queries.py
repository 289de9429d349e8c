"""The corpus operators applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.llm import (
    decontamination,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    passages,
    privacy,
    quality,
    sharding,
    toxicity,
    vector_codes,
)
from pagewise.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near-duplicates, by four-word shingles at 0.8 similarity."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=80)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the personal data found in it: counts per kind, and all spans."""
    return privacy.personal_data_report(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its shard out of 16 of nearly equal bytes, and its place in the shard."""
    return sharding.shard_report(read_table(spark, data_dir, "documents"), shards=16)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its counts, its distance from ordinary text, and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its toxicity score, learned from the labelled ones outside the held-out part."""
    return toxicity.score_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how much of it is there."""
    found = decontamination.contaminated(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.drop("_doc")


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its position in an order that keeps the sources in their target weights."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
    return mixed.select("doc_id", "source", "mix_position")


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that stand on too many documents of the same source."""
    return line_dedup.drop_boilerplate_lines(read_table(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding as eight numbers of codebook entries, with what is lost by that."""
    return vector_codes.compressed_vectors(read_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with how much of it stands in earlier documents, in strings of 50 bytes or more."""
    return passages.repeats_report(read_table(spark, data_dir, "documents"), length=50)
