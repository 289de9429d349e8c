"""Reports over the merged processed table: yearly totals, rankings, shares, growth, concentration.

Each report has a pure form over any merged table (``*_of``) and a job form over a data folder.
Rows with manufacturer_name 'Overall' are a drug's all-manufacturer totals; reports that count each
drug once use only those rows, reports about manufacturers use only the others.

Scale notes: group keys such as the year have very few values, so every per-year computation is a
partial (map-side) aggregation or a top-k window with a map-side limit; nothing gathers a whole
year into one task. Per-drug windows are bounded by the number of years per drug.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.operators.quantiles import exact_quantiles
from pagewise.plans.merge import merged_spending
from pagewise.plans.sql import with_merged
from pagewise.spec import OVERALL, SPENDING

DRUG = ["brand_name", "generic_name", "manufacturer_name"]


def finite(c: str) -> Column:
    """Non-NULL, not NaN and not infinite."""
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def usable(c: str) -> Column:
    """Non-NULL and not NaN (infinities count)."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _sum_usable(c: str) -> Column:
    return F.sum(F.when(usable(c), F.col(c).cast("double")))


def overall_rows(df: DataFrame) -> DataFrame:
    """Rows of a drug's all-manufacturer totals."""
    return df.where(F.col("manufacturer_name") == OVERALL)


def manufacturer_rows(df: DataFrame) -> DataFrame:
    """Rows of named manufacturers (not the all-manufacturer row, not a NULL name)."""
    return df.where(F.col("manufacturer_name").isNotNull() & (F.col("manufacturer_name") != OVERALL))


# --- spending_by_year -------------------------------------------------------------------------

def spending_by_year_of(merged: DataFrame) -> DataFrame:
    """Per year, over all-manufacturer rows: total spending, claims and drugs with spending."""
    return overall_rows(merged).groupBy("year").agg(
        _sum_usable("total_spending").alias("spending"),
        F.sum(F.col("total_claims").cast("bigint")).alias("claims"),
        F.count(F.when(usable("total_spending"), F.lit(1))).alias("drugs"),
    )


def spending_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spending, claims and drugs with spending per year, from all-manufacturer rows of the merged table."""
    return spending_by_year_of(merged_spending(spark, data_dir))


SPENDING_BY_YEAR_SQL = with_merged(
    """SELECT year,
  sum(CASE WHEN total_spending IS NOT NULL AND NOT isnan(total_spending) THEN CAST(total_spending AS DOUBLE) END) AS spending,
  sum(CAST(total_claims AS BIGINT)) AS claims,
  count(CASE WHEN total_spending IS NOT NULL AND NOT isnan(total_spending) THEN 1 END) AS drugs
FROM merged WHERE manufacturer_name = 'Overall' GROUP BY year"""
)


# --- top_drugs_by_year ------------------------------------------------------------------------

def top_drugs_by_year_of(merged: DataFrame, k: int = 10) -> DataFrame:
    """The k drugs with the highest spending per year (all-manufacturer rows)."""
    w = Window.partitionBy("year").orderBy(
        F.col("total_spending").desc(),
        F.col("brand_name").asc_nulls_last(),
        F.col("generic_name").asc_nulls_last(),
    )
    return (
        overall_rows(merged)
        .where(usable("total_spending"))
        .select("year", "brand_name", "generic_name", "total_spending", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "brand_name", "generic_name", "total_spending")
    )


def top_drugs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drugs with the highest spending in each year, ranked."""
    return top_drugs_by_year_of(merged_spending(spark, data_dir))


TOP_DRUGS_BY_YEAR_SQL = with_merged(
    """SELECT year, rank, brand_name, generic_name, total_spending FROM (
  SELECT year, brand_name, generic_name, total_spending,
    CAST(row_number() OVER (PARTITION BY year ORDER BY total_spending DESC,
      brand_name ASC NULLS LAST, generic_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM merged WHERE manufacturer_name = 'Overall' AND total_spending IS NOT NULL AND NOT isnan(total_spending)
) WHERE rank <= 10"""
)


# --- manufacturer_share -----------------------------------------------------------------------

def manufacturer_share_of(merged: DataFrame) -> DataFrame:
    """Each manufacturer's spending per year and its share of the year's manufacturer spending."""
    per = (
        manufacturer_rows(merged)
        .where(usable("total_spending"))
        .groupBy("manufacturer_name", "year")
        .agg(
            F.sum(F.col("total_spending").cast("double")).alias("spending"),
            F.count(F.lit(1)).alias("drugs"),
        )
    )
    totals = per.groupBy("year").agg(F.sum("spending").alias("_year_total"))
    return per.join(totals, "year").select(
        "manufacturer_name",
        "year",
        "spending",
        "drugs",
        F.when(F.col("_year_total") != 0, F.col("spending") / F.col("_year_total")).alias("share"),
    )


def manufacturer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manufacturer's yearly spending and its share of the year's manufacturer spending."""
    return manufacturer_share_of(merged_spending(spark, data_dir))


MANUFACTURER_SHARE_SQL = with_merged(
    """, per AS (
  SELECT manufacturer_name, year, sum(CAST(total_spending AS DOUBLE)) AS spending, count(*) AS drugs
  FROM merged WHERE manufacturer_name IS NOT NULL AND manufacturer_name <> 'Overall'
    AND total_spending IS NOT NULL AND NOT isnan(total_spending)
  GROUP BY manufacturer_name, year),
totals AS (SELECT year, sum(spending) AS t FROM per GROUP BY year)
SELECT manufacturer_name, per.year, spending, drugs, CASE WHEN t <> 0 THEN spending / t END AS share
FROM per JOIN totals USING (year)"""
).replace("\n, per AS", ", per AS")


# --- yoy_growth -------------------------------------------------------------------------------

def yoy_growth_of(merged: DataFrame) -> DataFrame:
    """Per drug-manufacturer and year 2019+, spending, the previous year's spending and the change."""
    w = Window.partitionBy(*DRUG).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_spend = F.lag("total_spending").over(w)
    year_num = F.col("year").try_cast("int")
    staged = merged.select(
        *DRUG,
        "year",
        F.col("total_spending").alias("spending"),
        F.when(prev_year.try_cast("int") == year_num - 1, prev_spend).alias("prior_spending"),
    ).where(F.col("year").isin("2019", "2020", "2021", "2022"))
    def positive(c: str) -> Column:
        return finite(c) & (F.col(c) > 0)

    return staged.withColumn(
        "change",
        F.when(
            positive("spending") & positive("prior_spending"),
            F.col("spending").cast("double") / F.col("prior_spending").cast("double") - 1,
        ),
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year spending change per drug-manufacturer for 2019 onwards."""
    return yoy_growth_of(merged_spending(spark, data_dir))


YOY_GROWTH_SQL = with_merged(
    """SELECT a.brand_name, a.generic_name, a.manufacturer_name, a.year,
  a.total_spending AS spending, b.total_spending AS prior_spending,
  CASE WHEN a.total_spending > 0 AND NOT isnan(a.total_spending) AND NOT isinf(a.total_spending)
        AND b.total_spending > 0 AND NOT isnan(b.total_spending) AND NOT isinf(b.total_spending)
       THEN CAST(a.total_spending AS DOUBLE) / CAST(b.total_spending AS DOUBLE) - 1 END AS change
FROM merged a LEFT JOIN merged b
  ON a.brand_name IS NOT DISTINCT FROM b.brand_name AND a.generic_name IS NOT DISTINCT FROM b.generic_name
 AND a.manufacturer_name IS NOT DISTINCT FROM b.manufacturer_name
 AND TRY_CAST(b.year AS INTEGER) = TRY_CAST(a.year AS INTEGER) - 1
WHERE a.year IN ('2019', '2020', '2021', '2022')"""
)


# --- generic_competition ----------------------------------------------------------------------

def generic_competition_of(merged: DataFrame) -> DataFrame:
    """Per generic name and year: selling manufacturers, spending and the HHI concentration."""
    per_mfr = (
        manufacturer_rows(merged)
        .where(finite("total_spending") & (F.col("total_spending") > 0))
        .groupBy("generic_name", "year", "manufacturer_name")
        .agg(F.sum(F.col("total_spending").cast("double")).alias("_s"))
    )
    return per_mfr.groupBy("generic_name", "year").agg(
        F.count(F.lit(1)).alias("manufacturers"),
        F.sum("_s").alias("spending"),
        (F.sum(F.col("_s") * F.col("_s")) / (F.sum("_s") * F.sum("_s")) * 10000).alias("hhi"),
    )


def generic_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling manufacturers, spending and HHI concentration per generic name and year."""
    return generic_competition_of(merged_spending(spark, data_dir))


GENERIC_COMPETITION_SQL = with_merged(
    """, per AS (
  SELECT generic_name, year, manufacturer_name, sum(CAST(total_spending AS DOUBLE)) AS s
  FROM merged WHERE manufacturer_name IS NOT NULL AND manufacturer_name <> 'Overall'
    AND total_spending > 0 AND NOT isnan(total_spending) AND NOT isinf(total_spending)
  GROUP BY generic_name, year, manufacturer_name)
SELECT generic_name, year, count(*) AS manufacturers, sum(s) AS spending,
  sum(s * s) / (sum(s) * sum(s)) * 10000 AS hhi
FROM per GROUP BY generic_name, year"""
).replace("\n, per AS", ", per AS")


# --- spending_rollup --------------------------------------------------------------------------

def spending_rollup_of(merged: DataFrame) -> DataFrame:
    """Spending of all-manufacturer rows per (generic, year), per year and overall, in one pass."""
    rolled = (
        overall_rows(merged)
        .rollup("year", "generic_name")
        .agg(
            F.grouping_id().alias("_g"),
            _sum_usable("total_spending").alias("spending"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, "generic_year").when(F.col("_g") == 1, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "generic_name", "year", "spending", "rows")


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per (generic, year), per year and overall from all-manufacturer rows."""
    return spending_rollup_of(merged_spending(spark, data_dir))


SPENDING_ROLLUP_SQL = with_merged(
    """SELECT CASE grouping(year, generic_name) WHEN 0 THEN 'generic_year' WHEN 1 THEN 'year' ELSE 'all' END AS level,
  generic_name, year,
  sum(CASE WHEN total_spending IS NOT NULL AND NOT isnan(total_spending) THEN CAST(total_spending AS DOUBLE) END) AS spending,
  count(*) AS rows
FROM merged WHERE manufacturer_name = 'Overall' GROUP BY ROLLUP (year, generic_name)"""
)


# --- spending_wide_report ---------------------------------------------------------------------

def spending_wide_report_of(merged: DataFrame) -> DataFrame:
    """One row per drug-manufacturer with a spending column per year and their total."""
    years = [
        F.max(F.when(F.col("year") == y, F.col("total_spending"))).alias(f"spending_{y}")
        for y in SPENDING.periods
    ]
    shown = merged.withColumn("_shown", F.when(F.col("year").isin(*SPENDING.periods), F.col("total_spending")))
    return shown.groupBy(*DRUG).agg(*years, _sum_usable("_shown").alias("total"))


def spending_wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drug-manufacturer with a spending column per year and the total."""
    return spending_wide_report_of(merged_spending(spark, data_dir))


SPENDING_WIDE_REPORT_SQL = with_merged(
    "SELECT brand_name, generic_name, manufacturer_name, "
    + ", ".join(
        f"max(CASE WHEN year = '{y}' THEN total_spending END) AS spending_{y}" for y in SPENDING.periods
    )
    + """, sum(CASE WHEN year BETWEEN '2018' AND '2022' AND total_spending IS NOT NULL AND NOT isnan(total_spending) THEN CAST(total_spending AS DOUBLE) END) AS total
FROM merged GROUP BY brand_name, generic_name, manufacturer_name"""
)


# --- outlier_rate_by_year ---------------------------------------------------------------------

def outlier_rate_by_year_of(merged: DataFrame) -> DataFrame:
    """Per year over manufacturer rows (NULL names included): flagged outliers and their rate."""
    rows = merged.where(F.col("manufacturer_name").isNull() | (F.col("manufacturer_name") != OVERALL))
    return (
        rows.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("outlier_flag").alias("known"),
            F.count(F.when(F.col("outlier_flag"), F.lit(1))).alias("flagged"),
        )
        .withColumn(
            "rate",
            F.when(F.col("known") > 0, F.col("flagged").cast("double") / F.col("known")),
        )
    )


def outlier_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: manufacturer rows, rows with a known outlier flag, flagged rows and the rate."""
    return outlier_rate_by_year_of(merged_spending(spark, data_dir))


OUTLIER_RATE_BY_YEAR_SQL = with_merged(
    """SELECT year, count(*) AS rows, count(outlier_flag) AS known,
  count(CASE WHEN outlier_flag THEN 1 END) AS flagged,
  CASE WHEN count(outlier_flag) > 0 THEN CAST(count(CASE WHEN outlier_flag THEN 1 END) AS DOUBLE) / count(outlier_flag) END AS rate
FROM merged WHERE manufacturer_name IS NULL OR manufacturer_name <> 'Overall' GROUP BY year"""
)


# --- market_presence --------------------------------------------------------------------------

def market_presence_of(merged: DataFrame) -> DataFrame:
    """First and last year with sales per drug-manufacturer and the years between without sales."""
    sales = merged.where(finite("total_spending") & (F.col("total_spending") != 0))
    y = F.col("year").try_cast("int")
    return (
        sales.groupBy(*DRUG)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).cast("int").alias("years_with_sales"),
            (F.max(y) - F.min(y) + 1 - F.count(F.lit(1))).cast("int").alias("gap_years"),
        )
    )


def market_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year with sales per drug-manufacturer and the gap years between."""
    return market_presence_of(merged_spending(spark, data_dir))


MARKET_PRESENCE_SQL = with_merged(
    """SELECT brand_name, generic_name, manufacturer_name, min(year) AS first_year, max(year) AS last_year,
  CAST(count(*) AS INTEGER) AS years_with_sales,
  CAST(max(TRY_CAST(year AS INTEGER)) - min(TRY_CAST(year AS INTEGER)) + 1 - count(*) AS INTEGER) AS gap_years
FROM merged WHERE total_spending IS NOT NULL AND NOT isnan(total_spending) AND NOT isinf(total_spending)
  AND total_spending <> 0
GROUP BY brand_name, generic_name, manufacturer_name"""
)


# --- manufacturer_portfolio -------------------------------------------------------------------

def manufacturer_portfolio_of(merged: DataFrame) -> DataFrame:
    """Per manufacturer: distinct drugs and generic names, lifetime spending, years with spending.

    Distinct counts treat NULL as a value, so they are computed as two-level aggregations
    (distinct keys first, then counts) rather than COUNT(DISTINCT), which skips NULLs.
    """
    rows = manufacturer_rows(merged)
    per_drug = rows.groupBy("manufacturer_name", "brand_name", "generic_name").agg(
        _sum_usable("total_spending").alias("_s")
    )
    drugs = per_drug.groupBy("manufacturer_name").agg(
        F.count(F.lit(1)).alias("drugs"),
        F.sum("_s").alias("spending"),
    )
    generics = (
        rows.select("manufacturer_name", "generic_name")
        .distinct()
        .groupBy("manufacturer_name")
        .agg(F.count(F.lit(1)).alias("generics"))
    )
    years = (
        rows.where(F.col("total_spending").isNotNull())
        .select("manufacturer_name", "year")
        .distinct()
        .groupBy("manufacturer_name")
        .agg(F.count(F.lit(1)).alias("years"))
    )
    return (
        drugs.join(generics, "manufacturer_name")
        .join(years, "manufacturer_name", "left")
        .select(
            "manufacturer_name",
            "drugs",
            "generics",
            "spending",
            F.coalesce(F.col("years"), F.lit(0)).alias("years"),
        )
    )


def manufacturer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer: drugs, generic names, lifetime spending and years with spending."""
    return manufacturer_portfolio_of(merged_spending(spark, data_dir))


MANUFACTURER_PORTFOLIO_SQL = with_merged(
    """, m AS (SELECT * FROM merged WHERE manufacturer_name IS NOT NULL AND manufacturer_name <> 'Overall')
SELECT manufacturer_name,
  count(DISTINCT (brand_name, generic_name)) AS drugs,
  count(DISTINCT ROW(generic_name)) AS generics,
  sum(CASE WHEN total_spending IS NOT NULL AND NOT isnan(total_spending) THEN CAST(total_spending AS DOUBLE) END) AS spending,
  count(DISTINCT CASE WHEN total_spending IS NOT NULL THEN year END) AS years
FROM m GROUP BY manufacturer_name"""
).replace("\n, m AS", ", m AS")


# --- median_spending_by_year / approx_spending_quantiles --------------------------------------

def _drug_level(merged: DataFrame) -> DataFrame:
    return overall_rows(merged).where(finite("total_spending")).select("year", "total_spending")


def median_spending_by_year_of(merged: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of drug-level spending per year (value at position ceil(p*n))."""
    q = exact_quantiles(_drug_level(merged), "year", "total_spending", [50, 90, 99], ["p50", "p90", "p99"])
    return q.select("year", "n", "p50", "p90", "p99")


def median_spending_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90 and p99 of drug-level spending per year."""
    return median_spending_by_year_of(merged_spending(spark, data_dir))


MEDIAN_SPENDING_BY_YEAR_SQL = with_merged(
    """, v AS (
  SELECT year, total_spending AS s, row_number() OVER (PARTITION BY year ORDER BY total_spending) AS pos,
    count(*) OVER (PARTITION BY year) AS n
  FROM merged WHERE manufacturer_name = 'Overall' AND total_spending IS NOT NULL
    AND NOT isnan(total_spending) AND NOT isinf(total_spending))
SELECT year, max(n) AS n,
  max(CASE WHEN pos = (50 * n + 99) // 100 THEN s END) AS p50,
  max(CASE WHEN pos = (90 * n + 99) // 100 THEN s END) AS p90,
  max(CASE WHEN pos = (99 * n + 99) // 100 THEN s END) AS p99
FROM v GROUP BY year"""
).replace("\n, v AS", ", v AS")


def approx_spending_quantiles_of(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: exact n and p50/p90/p99 from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("total_spending", [0.5, 0.9, 0.99], accuracy)
    return (
        _drug_level(merged)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p50, p90 and p99 of drug-level spending per year, with the exact count."""
    return approx_spending_quantiles_of(merged_spending(spark, data_dir))


# --- generic_price_index ----------------------------------------------------------------------

def generic_price_index_of(merged: DataFrame, base_year: str = "2018") -> DataFrame:
    """Weighted price per dosage unit per generic and year, indexed to the generic's base year."""
    rows = manufacturer_rows(merged).where(
        finite("total_spending") & (F.col("total_dosage_units") > 0)
    )
    per = rows.groupBy("generic_name", "year").agg(
        F.sum(F.col("total_spending").cast("double")).alias("spending"),
        F.sum(F.col("total_dosage_units").cast("double")).alias("units"),
    )
    per = per.withColumn("price", F.try_divide(F.col("spending"), F.col("units")))
    # One row per generic and year, so each window partition holds at most one row per year.
    base = F.max(F.when(F.col("year") == base_year, F.col("price"))).over(
        Window.partitionBy("generic_name")
    )
    return per.withColumn("index", F.try_divide(100 * F.col("price"), base))


def generic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted price per dosage unit per generic and year, indexed to the generic's 2018 price."""
    return generic_price_index_of(merged_spending(spark, data_dir))


GENERIC_PRICE_INDEX_SQL = with_merged(
    """, per AS (
  SELECT generic_name, year, sum(CAST(total_spending AS DOUBLE)) AS spending,
    sum(CAST(total_dosage_units AS DOUBLE)) AS units
  FROM merged WHERE manufacturer_name IS NOT NULL AND manufacturer_name <> 'Overall'
    AND total_spending IS NOT NULL AND NOT isnan(total_spending) AND NOT isinf(total_spending)
    AND total_dosage_units > 0
  GROUP BY generic_name, year)
SELECT a.generic_name, a.year, a.spending, a.units, a.spending / a.units AS price,
  100 * (a.spending / a.units) / (b.spending / b.units) AS index
FROM per a LEFT JOIN per b ON a.generic_name IS NOT DISTINCT FROM b.generic_name AND b.year = '2018'"""
).replace("\n, per AS", ", per AS")


# --- market_entries ---------------------------------------------------------------------------

def market_entries_of(merged: DataFrame) -> DataFrame:
    """Per generic name and year: manufacturers selling it, entering it and leaving it.

    A manufacturer sells a generic in a year when its rows for that generic and year (any brand)
    have positive finite spending. It enters in its first such year (unless that is the first
    period, where entry cannot be told from earlier sales) and leaves in the year after its last
    such year (if that is still a period of the data).
    """
    first, last = SPENDING.periods[0], SPENDING.periods[-1]
    sells = (
        manufacturer_rows(merged)
        .where(finite("total_spending") & (F.col("total_spending") > 0))
        .select("generic_name", "manufacturer_name", F.col("year").try_cast("int").alias("y"))
        .where(F.col("y").isNotNull())
        .distinct()
    )
    span = sells.groupBy("generic_name", "manufacturer_name").agg(F.min("y").alias("_first"), F.max("y").alias("_last"))
    active = sells.groupBy("generic_name", "y").agg(F.count(F.lit(1)).alias("active"))
    entered = span.where(F.col("_first") > int(first)).groupBy("generic_name", F.col("_first").alias("y")).agg(
        F.count(F.lit(1)).alias("entrants")
    )
    left = span.where(F.col("_last") < int(last)).groupBy("generic_name", (F.col("_last") + 1).alias("y")).agg(
        F.count(F.lit(1)).alias("exits")
    )
    on = ["generic_name", "y"]
    years = active.select(*on).unionByName(entered.select(*on)).unionByName(left.select(*on)).distinct()
    out = years
    for part, name in ((active, "active"), (entered, "entrants"), (left, "exits")):
        p = part.select(*[F.col(c).alias(f"_{name}_{c}") for c in on], name)
        out = out.join(p, [F.col(c).eqNullSafe(F.col(f"_{name}_{c}")) for c in on], "left").drop(
            *[f"_{name}_{c}" for c in on]
        )
    return out.select(
        "generic_name",
        F.col("y").cast("string").alias("year"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("entrants", F.lit(0)).cast("bigint").alias("entrants"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
    )


def market_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers selling, entering and leaving each generic name per year."""
    return market_entries_of(merged_spending(spark, data_dir))


MARKET_ENTRIES_SQL = with_merged(
    """, s AS (SELECT DISTINCT generic_name, manufacturer_name, TRY_CAST(year AS INTEGER) AS y FROM merged
  WHERE TRY_CAST(year AS INTEGER) IS NOT NULL AND manufacturer_name IS NOT NULL AND manufacturer_name <> 'Overall' AND total_spending > 0
    AND NOT isnan(total_spending) AND NOT isinf(total_spending)),
span AS (SELECT generic_name, manufacturer_name, min(y) AS f, max(y) AS l FROM s GROUP BY ALL),
a AS (SELECT generic_name, y, count(*) AS active FROM s GROUP BY ALL),
e AS (SELECT generic_name, f AS y, count(*) AS entrants FROM span WHERE f > 2018 GROUP BY ALL),
x AS (SELECT generic_name, l + 1 AS y, count(*) AS exits FROM span WHERE l < 2022 GROUP BY ALL),
k AS (SELECT generic_name, y FROM a UNION SELECT generic_name, y FROM e UNION SELECT generic_name, y FROM x)
SELECT k.generic_name, CAST(k.y AS VARCHAR) AS year, coalesce(a.active, 0) AS active,
  coalesce(e.entrants, 0) AS entrants, coalesce(x.exits, 0) AS exits
FROM k LEFT JOIN a ON a.generic_name IS NOT DISTINCT FROM k.generic_name AND a.y = k.y
LEFT JOIN e ON e.generic_name IS NOT DISTINCT FROM k.generic_name AND e.y = k.y
LEFT JOIN x ON x.generic_name IS NOT DISTINCT FROM k.generic_name AND x.y = k.y"""
).replace("\n, s AS", ", s AS")
