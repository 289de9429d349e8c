"""Dominance counts: for every point, how many points lie strictly above-left of it.

count(f) = #{g : x_g > x_f and y_g < y_f}. A self join on these inequalities would compare all
pairs. Instead points are range-partitioned into ``blocks`` slices by x and ``buckets`` slices by
y (equal values share a slice), and the count splits into three exact parts:

* points in a higher x-slice and a lower y-slice: read from a blocks x buckets count table (a hard
  size bound, so it is summed on the driver and broadcast back);
* points in a higher x-slice and the same y-slice: counted per y-slice with a Fenwick tree;
* points in the same x-slice: counted per x-slice with a Fenwick tree.

Each slice is a group of about n / slices points handled by one Arrow-batched pandas function.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import shared_dir

RESULT = "id string, n bigint"


def _above_left(key: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each i: #{j : key[j] > key[i] and y[j] < y[i]}, in O(m log m)."""
    m = len(key)
    out = np.zeros(m, dtype=np.int64)
    if m == 0:
        return out
    ranks = np.searchsorted(np.unique(key), key) + 1
    size = int(ranks.max())
    tree = np.zeros(size + 1, dtype=np.int64)
    order = np.lexsort((key, y))
    inserted = 0
    i = 0
    while i < m:
        j = i
        while j < m and y[order[j]] == y[order[i]]:
            j += 1
        for k in order[i:j]:
            r, s = int(ranks[k]), 0
            while r > 0:
                s += tree[r]
                r -= r & -r
            out[k] = inserted - s
        for k in order[i:j]:
            r = int(ranks[k])
            while r <= size:
                tree[r] += 1
                r += r & -r
        inserted += j - i
        i = j
    return out


def _count_by(key: str):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        n = _above_left(pdf[key].to_numpy(), pdf["y"].to_numpy())
        return pd.DataFrame({"id": pdf["id"].astype(str), "n": n})

    return count


def dominance_counts(points: DataFrame, blocks: int = 64, buckets: int = 64) -> DataFrame:
    """(id, overtaken) for points with columns id (string), x and y (longs)."""
    spark = points.sparkSession
    shared_dir(spark)
    sliced = (
        points.select("id", "x", "y")
        .repartitionByRange(blocks, "x")
        .withColumn("xb", F.spark_partition_id())
        .repartitionByRange(buckets, "y")
        .withColumn("yb", F.spark_partition_id())
        .checkpoint()
    )
    grid = np.zeros((blocks + 1, buckets + 1), dtype=np.int64)
    for r in sliced.groupBy("xb", "yb").count().collect():  # at most blocks x buckets rows
        grid[r.xb, r.yb] = r["count"]
    # higher[b, m] = points with x-slice > b and y-slice < m
    suffix_x = np.cumsum(grid[::-1], axis=0)[::-1]
    shifted = np.vstack([suffix_x[1:], np.zeros((1, buckets + 1), dtype=np.int64)])
    higher = np.hstack([np.zeros((blocks + 1, 1), dtype=np.int64), np.cumsum(shifted, axis=1)[:, :-1]])
    table = spark.createDataFrame(
        [(b, m, int(higher[b, m])) for b in range(blocks) for m in range(buckets)],
        "xb int, yb int, far bigint",
    )
    same_y = sliced.groupBy("yb").applyInPandas(_count_by("xb"), RESULT).withColumnRenamed("n", "n_same_y")
    same_x = sliced.groupBy("xb").applyInPandas(_count_by("x"), RESULT).withColumnRenamed("n", "n_same_x")
    return (
        sliced.join(F.broadcast(table), ["xb", "yb"])
        .join(same_y, "id")
        .join(same_x, "id")
        .select("id", (F.col("far") + F.col("n_same_y") + F.col("n_same_x")).alias("overtaken"))
    )
