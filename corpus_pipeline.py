"""From raw documents to training shards, one operator per stage.

Each stage reads what the stage before it wrote as Parquet in the session's shared folder, so a failure
repeats one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.llm.common import numbered, staged
from pagewise.llm.decontamination import drop_contaminated
from pagewise.llm.mixing import mix_sources
from pagewise.llm.near_dedup import drop_near_duplicates
from pagewise.llm.sharding import shard_documents
from pagewise.llm.toxicity import drop_toxic
from pagewise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def in_mixing_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sorted so that every stretch holds the sources in their target weights."""
    return mix_sources(docs).orderBy("mix_position").drop("mix_position")


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard out of 16 of nearly equal bytes, and slot, their place in it.

    Tables don't keep the order of their rows, so the mixing order is worked out again here. Read by
    slot, every stretch of a shard holds the sources in about their target weights.
    """
    mixed = shard_documents(staged(mix_sources(docs), "mixed"), shards=16)
    return numbered(mixed, "shard", "mix_position", "slot", stretch=65_536).drop("mix_position")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", in_mixing_order),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
