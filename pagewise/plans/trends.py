"""Reports on how spending develops: what drives it, how concentrated it is, and what switching could save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.plans.merge import merged_spending
from pagewise.plans.sql import with_merged
from pagewise.spec import OVERALL

PRODUCT = ("brand_name", "generic_name", "manufacturer_name")


def _finite(name: str):
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))


# --- spending_growth_drivers ------------------------------------------------------------------

def growth_drivers(sold: DataFrame) -> DataFrame:
    """Each generic's change in spending from year to year, split into price, volume, entry, exit and other.

    ``sold`` has one row per product and year: the product's names, year, total_spending and total_dosage_units. A row counts
    once for its own year and once as the year before the next, so products meet their past by one aggregation.
    """
    spending, units = F.col("total_spending").cast("double"), F.col("total_dosage_units").cast("double")
    sides = F.array(
        F.struct(F.col("year").cast("int").alias("y"), spending.alias("s1"), units.alias("u1"), F.lit(None).cast("double").alias("s0"), F.lit(None).cast("double").alias("u0")),
        F.struct((F.col("year").cast("int") + 1).alias("y"), F.lit(None).cast("double").alias("s1"), F.lit(None).cast("double").alias("u1"), spending.alias("s0"), units.alias("u0")),
    )
    both = sold.select(*PRODUCT, F.inline(sides)).groupBy(*PRODUCT, "y").agg(*[F.max(c).alias(c) for c in ("s0", "s1", "u0", "u1")])
    s0, s1, u0, u1 = (F.col(c) for c in ("s0", "s1", "u0", "u1"))
    kept = s0.isNotNull() & s1.isNotNull()
    split = kept & F.coalesce((u0 > 0) & (u1 > 0), F.lit(False))
    parts = {
        "price": F.when(split, (F.try_divide(s1, u1) - F.try_divide(s0, u0)) * (u0 + u1) / 2),
        "volume": F.when(split, (u1 - u0) * (F.try_divide(s0, u0) + F.try_divide(s1, u1)) / 2),
        "entry": F.when(s0.isNull(), s1),
        "exit": F.when(s1.isNull(), -s0),
        "other": F.when(kept & ~split, s1 - s0),
    }
    change = F.coalesce(s1, F.lit(0.0)) - F.coalesce(s0, F.lit(0.0))
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in {"change": change, **parts}.items()]
    return both.groupBy("generic_name", F.col("y").cast("string").alias("year")).agg(*sums)


def spending_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each generic's spending changed: prices, volumes, new products and products no longer sold."""
    sold = merged_spending(spark, data_dir).where(F.col("manufacturer_name") != OVERALL).where(_finite("total_spending"))
    return growth_drivers(sold).where(F.col("year").between("2019", "2022"))


SPENDING_GROWTH_DRIVERS_SQL = with_merged("""SELECT generic_name, y::VARCHAR AS year, sum(coalesce(s1, 0) - coalesce(s0, 0)) AS change,
  coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (s1 / u1 - s0 / u0) * (u0 + u1) / 2 END), 0) AS price,
  coalesce(sum(CASE WHEN u0 > 0 AND u1 > 0 THEN (u1 - u0) * (s0 / u0 + s1 / u1) / 2 END), 0) AS volume,
  coalesce(sum(CASE WHEN s0 IS NULL THEN s1 END), 0) AS entry, coalesce(sum(CASE WHEN s1 IS NULL THEN -s0 END), 0) AS exit,
  coalesce(sum(CASE WHEN coalesce(u0 > 0 AND u1 > 0, false) THEN NULL ELSE s1 - s0 END), 0) AS other
FROM (SELECT coalesce(b.generic_name, a.generic_name) AS generic_name, coalesce(b.y, a.y + 1) AS y, a.s AS s0, b.s AS s1, a.u AS u0, b.u AS u1
  FROM p a FULL JOIN p b ON b.y = a.y + 1 AND b.brand_name IS NOT DISTINCT FROM a.brand_name
    AND b.generic_name IS NOT DISTINCT FROM a.generic_name AND b.manufacturer_name = a.manufacturer_name)
WHERE y BETWEEN 2019 AND 2022 GROUP BY generic_name, y""").replace("\nSELECT generic_name, y::", """,
p AS (SELECT *, year::INT AS y, total_spending::DOUBLE AS s, total_dosage_units::DOUBLE AS u FROM merged
  WHERE manufacturer_name <> 'Overall' AND isfinite(total_spending))
SELECT generic_name, y::""", 1)


# --- spending_concentration_trend -------------------------------------------------------------

def top_share(rows: DataFrame, group: str, value: str, percent: int = 1) -> DataFrame:
    """Per group: rows, top_rows (``percent`` of them, rounded up), and the sums of ``value`` over all and over the top rows.

    Values must be positive. They are first counted in narrow ranges; only rows of the range in which the top ends
    are ranked, so no task sorts a whole group.
    """
    ranged = rows.select(group, F.col(value).cast("double").alias("v")).withColumn("range", F.floor(F.log2("v") * 256))
    down = Window.partitionBy(group).orderBy(F.col("range").desc())
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    counts = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")).select(
        group,
        "range",
        "n",
        F.sum("n").over(whole).alias("rows"),
        F.sum("s").over(whole).alias("total"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("s").over(above), F.lit(0.0)).alias("s_above"),
    ).withColumn("top_rows", F.ceil(F.col("rows") * percent / 100))
    edge = counts.where((F.col("n_above") < F.col("top_rows")) & (F.col("n_above") + F.col("n") >= F.col("top_rows")))
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(F.col("v").desc()))
    at_edge = ranged.join(edge, [group, "range"]).withColumn("place", place).where(F.col("place") <= F.col("top_rows") - F.col("n_above"))
    return at_edge.groupBy(group, "rows", "top_rows", "total").agg((F.first("s_above") + F.sum("v")).alias("top_total"))


def spending_concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of spending that the top 1% of drugs take."""
    drugs = merged_spending(spark, data_dir).where(F.col("manufacturer_name") == OVERALL)
    found = top_share(drugs.where(_finite("total_spending") & (F.col("total_spending") > 0)), "year", "total_spending")
    return found.select(
        "year",
        F.col("rows").alias("drugs"),
        F.col("top_rows").alias("top_drugs"),
        F.col("total").alias("spending"),
        F.col("top_total").alias("top_spending"),
        (F.col("top_total") / F.col("total")).alias("share"),
    )


SPENDING_CONCENTRATION_TREND_SQL = with_merged("""SELECT year, count(*) AS drugs, (count(*) + 99) // 100 AS top_drugs, sum(s) AS spending,
  sum(CASE WHEN place <= (n + 99) // 100 THEN s END) AS top_spending, sum(CASE WHEN place <= (n + 99) // 100 THEN s END) / sum(s) AS share
FROM (SELECT year, total_spending::DOUBLE AS s, count(*) OVER (PARTITION BY year) AS n,
    row_number() OVER (PARTITION BY year ORDER BY total_spending DESC) AS place
  FROM merged WHERE manufacturer_name = 'Overall' AND isfinite(total_spending) AND total_spending > 0) GROUP BY year""")


# --- savings_potential ------------------------------------------------------------------------

def savings_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generic and year, what all its dosage units would have cost at the cheapest product's price."""
    rows = merged_spending(spark, data_dir).where((F.col("manufacturer_name") != OVERALL) & F.col("generic_name").isNotNull())
    sold = rows.where(_finite("total_spending") & (F.col("total_spending") > 0) & (F.col("total_dosage_units") > 0))
    spending, units = F.col("total_spending").cast("double"), F.col("total_dosage_units").cast("double")
    found = sold.groupBy("generic_name", "year").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(spending).alias("spending"),
        F.min(spending / units).alias("lowest_price"),
        F.sum(units).alias("_units"),
    )
    return found.withColumn("lowest_spending", F.col("lowest_price") * F.col("_units")).drop("_units")


SAVINGS_POTENTIAL_SQL = with_merged("""SELECT generic_name, year, count(*) AS products, sum(total_spending::DOUBLE) AS spending,
  min(total_spending::DOUBLE / total_dosage_units) AS lowest_price,
  min(total_spending::DOUBLE / total_dosage_units) * sum(total_dosage_units::DOUBLE) AS lowest_spending
FROM merged WHERE generic_name IS NOT NULL AND manufacturer_name <> 'Overall' AND isfinite(total_spending)
  AND total_spending > 0 AND total_dosage_units > 0 GROUP BY generic_name, year""")
