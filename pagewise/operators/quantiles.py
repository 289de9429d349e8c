"""Exact per-group quantiles without gathering a group into one task.

Percentile aggregates buffer every value of a group, and a window over the group sorts the whole
group in one task; both break when one group (here: a year) holds a large share of the rows.
Instead, values are first counted per group in a fixed number of value buckets whose order follows
the value order (a logarithmic scale). The cumulative bucket counts locate the bucket and the rank
within it for each requested quantile. A second pass keeps only those buckets, counts their
distinct values and reads off the value at the rank. Every shuffle is a partial aggregation, and
the per-group bucket table has a hard size bound (about 10,000 buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import shared_dir

BUCKETS_PER_OCTAVE = 16
# Keeps every positive bucket above 0 (doubles reach down to 2^-1074).
BUCKET_OFFSET = 1100 * BUCKETS_PER_OCTAVE


def ordered_bucket(value: F.Column) -> F.Column:
    """A bucket number that never decreases as the value increases (finite values only)."""
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE) + BUCKET_OFFSET
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    percents: Sequence[int],
    names: Sequence[str],
) -> DataFrame:
    """Per group: n and, for each p in ``percents`` (whole percent), the value at 1-based
    position ceil(p/100 * n) of the ascending order. ``value`` must be finite and non-NULL."""
    shared_dir(df.sparkSession)
    # Read twice (bucket counts, then the chosen buckets): pin it so its inputs are computed once.
    base = df.select(F.col(group), F.col(value), ordered_bucket(F.col(value)).alias("_bucket")).checkpoint()
    counts = base.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(group)
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = counts.select(
        group,
        "_bucket",
        F.sum("_c").over(running).alias("_cum"),
        (F.sum("_c").over(running) - F.col("_c")).alias("_before"),
        F.sum("_c").over(by_group).alias("n"),
    )
    wanted = F.array(*[F.lit(p) for p in percents])
    targets = (
        counts.select("*", F.explode(wanted).alias("_p"))
        .withColumn("_k", F.expr("(_p * n + 99) div 100"))
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .select(group, "_bucket", "_p", "n", (F.col("_k") - F.col("_before")).alias("_rank"))
    )
    values = (
        base.join(targets.select(group, "_bucket").distinct(), [group, "_bucket"], "left_semi")
        .groupBy(group, "_bucket", value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    in_bucket = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    values = values.select(
        group,
        "_bucket",
        value,
        F.sum("_c").over(in_bucket).alias("_vcum"),
        (F.sum("_c").over(in_bucket) - F.col("_c")).alias("_vbefore"),
    )
    picked = targets.join(values, [group, "_bucket"]).where(
        (F.col("_vbefore") < F.col("_rank")) & (F.col("_rank") <= F.col("_vcum"))
    )
    return picked.groupBy(group).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("_p") == p, F.col(value))).alias(name) for p, name in zip(percents, names)],
    )
