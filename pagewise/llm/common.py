"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.session import run_dir

#: Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read again.

    This cuts the lineage so that a lost executor costs one read, and it tells the planner the real
    size of the table, so that a later join broadcasts it only while it is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def present(column: str | Column) -> Column:
    """A text key in which NULL is a value of its own ('' for NULL, '=x' for 'x')."""
    return F.coalesce(F.concat(F.lit("="), F.col(column) if isinstance(column, str) else column), F.lit(""))


def numbered(
    df: DataFrame, group: str, order: str, name: str, blocks: int = 1024, stretch: int | None = None
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    ``group`` must not be NULL. A group's rows are dealt by a hash of ``order`` to ``blocks`` blocks,
    numbered inside their block, and shifted by the sizes of the blocks before it. So no task holds
    a whole group, however large it is. Rows with equal ``order`` are numbered in any order.

    With ``stretch``, ``order`` is a whole number and each range of that length is a block, so the
    numbers of a group rise with ``order``.
    """
    dealt = F.floor(F.col(order) / stretch) if stretch else F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int")
    blocked = df.withColumn("_block", dealt)
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocked.groupBy(F.col(group).alias("_group"), "_block").agg(F.count(F.lit(1)).alias("_rows"))
    shifts = staged(
        sizes.select(
            "_group",
            F.col("_block").alias("_of"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        ),
        "block-sizes",
    )
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    joined = blocked.join(shifts, (F.col(group) == F.col("_group")) & (F.col("_block") == F.col("_of")))
    return joined.withColumn(name, F.col("_before") + inside - 1).drop("_block", "_group", "_of", "_before")
