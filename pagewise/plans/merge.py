"""The merged processed table: existing rows plus every readable landed record, best row per key.

``merged_spending`` is the input of most reports. It is one union, one normalize stage and one
keep-best shuffle (with map-side top-1), so it is cheap to recompute and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.sources.landing import readable_records
from pagewise.sources.tables import landed_records, processed_table
from pagewise.spec import SPENDING, DatasetSpec


def normalized_batch(records: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Typed long rows of every readable landed file."""
    return normalize(readable_records(records, spec), spec)


def merge_keep_best(current: DataFrame, batch: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Keep-best over the union of the current table and a normalized batch."""
    cols = spec.long_columns
    return keep_best(current.select(*cols).unionByName(batch.select(*cols)), spec=spec)


def merged_spending(spark: SparkSession, data_dir: str, spec: DatasetSpec = SPENDING) -> DataFrame:
    """The processed table after merging all readable landed records into it."""
    return merge_keep_best(
        processed_table(spark, data_dir, spec),
        normalized_batch(landed_records(spark, data_dir, spec), spec),
        spec,
    )
