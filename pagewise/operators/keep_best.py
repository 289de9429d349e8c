"""Keep the best row per key.

Within a key the row with the largest ranking value wins: NaN ranks above every number and NULL
below. Ties are broken by the remaining columns in layout order, larger first and NULL last, so
the winner does not depend on arrival or batch order and a merge replayed with the same input
changes nothing. NULL key values form one group.

The plan is ``row_number() = 1`` over a window, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle and a final one after it: every map task forwards at most
one row per key, so a key holding a large share of the rows does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.spec import SPENDING, DatasetSpec


def keep_best_order(rank_by: str, tie_break: Sequence[str]) -> list[Column]:
    """Sort order that puts the best row first."""
    return [F.col(rank_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]


def keep_best(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    rank_by: str | None = None,
    tie_break: Sequence[str] | None = None,
    spec: DatasetSpec = SPENDING,
) -> DataFrame:
    """One row per key: the row ranked first by ``keep_best_order``; columns unchanged."""
    keys = list(keys if keys is not None else spec.key)
    rank_by = rank_by or spec.rank_by
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != rank_by]
    window = Window.partitionBy(*keys).orderBy(*keep_best_order(rank_by, tie_break))
    return (
        df.withColumn("_best_rank", F.row_number().over(window))
        .where(F.col("_best_rank") == 1)
        .drop("_best_rank")
    )
