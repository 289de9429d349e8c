"""Skewed inputs: one key, one token and one year hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagewise.operators.keep_best import keep_best
from pagewise.operators.quantiles import exact_quantiles
from pagewise.operators.wordcount import word_count
from pagewise.session import cluster_settings


def test_keep_best_with_a_hot_key(spark):
    n = 30000
    # Made-up rows: every third row shares one key; the others are unique keys.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("brand_name"),
        F.lit("g").alias("generic_name"),
        F.lit("m").alias("manufacturer_name"),
        F.lit("2020").alias("year"),
        (F.col("id") % 977).cast("float").alias("total_spending"),
        F.col("id").cast("int").alias("total_claims"),
    )
    kept = keep_best(df)
    assert kept.count() == 1 + (n - n // 3)
    hot = kept.where(F.col("brand_name") == "hot").first()
    expected = df.where(F.col("brand_name") == "hot").orderBy(F.desc("total_spending"), F.desc("total_claims")).first()
    assert (hot.total_spending, hot.total_claims) == (expected.total_spending, expected.total_claims)


def test_word_count_with_a_hot_token(spark):
    df = spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.lit("hot hot")).otherwise(F.col("id").cast("string")).alias("t"))
    counts = {r.word: r["count"] for r in word_count(df, "t").collect()}
    assert counts["hot"] == 6000 and len(counts) == 1 + 6000


def test_exact_quantiles_with_a_dominant_value(spark):
    df = spark.range(20000).select(
        F.lit("2020").alias("year"),
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double")).cast("float").alias("v"),
    )
    vals = sorted(r.v for r in df.collect())
    got = exact_quantiles(df, "year", "v", [50, 90, 99], ["p50", "p90", "p99"]).first()
    n = len(vals)
    assert got.n == n
    for p, v in ((50, got.p50), (90, got.p90), (99, got.p99)):
        assert v == vals[(p * n + 99) // 100 - 1]


def test_cluster_settings_scale_with_input():
    small, large = cluster_settings(10 * 2**30), cluster_settings(100 * 2**40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
