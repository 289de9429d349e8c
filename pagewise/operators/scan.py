"""Running (prefix) aggregates in a global order without a single-partition window.

A window with ORDER BY and no PARTITION BY runs in one task. Here rows are range-partitioned on
the order columns into blocks; each block's total is computed, the totals of earlier blocks (one
row per block, so a hard size bound) are combined into a carry that is broadcast back, and the
running value inside a block is a window partitioned by block. The block assignment is pinned by
checkpointing to the session's shared checkpoint folder, so recomputation cannot move rows
between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import shared_dir

_AGG = {"sum": F.sum, "max": F.max}


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.greatest(carry, local)


def running(
    df: DataFrame,
    order: str,
    specs: Sequence[tuple[str, str, str]],
    next_col: str | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add inclusive running aggregates in ascending order of the unique column ``order``.

    ``specs`` are (value column, 'sum' or 'max', output column). With ``next_col`` the value of
    ``order`` on the following row (NULL on the last) is added under that name.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order).withColumn("_blk", F.spark_partition_id()).checkpoint()
    block_totals = ranged.groupBy("_blk").agg(
        F.min(order).alias("_first"),
        *[_AGG[how](value).alias(f"_tot_{i}") for i, (value, how, _) in enumerate(specs)],
    )
    ordered_blocks = Window.orderBy("_blk")
    before = ordered_blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry = block_totals.select(
        "_blk",
        F.lead("_first").over(ordered_blocks).alias("_next_first"),
        *[_AGG[how](f"_tot_{i}").over(before).alias(f"_carry_{i}") for i, (_, how, _) in enumerate(specs)],
    )
    in_block = Window.partitionBy("_blk").orderBy(order)
    within = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(F.broadcast(carry), "_blk")
    extra = []
    if next_col:
        extra.append(F.coalesce(F.lead(order).over(in_block), F.col("_next_first")).alias(next_col))
    return joined.select(
        *[F.col(c) for c in ranged.columns if c != "_blk"],
        *[
            _combine(how, F.col(f"_carry_{i}"), _AGG[how](value).over(within)).alias(name)
            for i, (value, how, name) in enumerate(specs)
        ],
        *extra,
    )
