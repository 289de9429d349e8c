"""Jobs that look at the whole load: every landed version of a figure, and where the table and its source disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.plans.merge import merged_spending
from pagewise.plans.records import readable_listed_records
from pagewise.plans.source import SOURCE_ROWS_SQL, valid_records
from pagewise.plans.sql import keep_best_sql, merged_sql, normalize_sql
from pagewise.session import run_dir
from pagewise.sources.tables import landed_records, landing_listing, source_records_spread
from pagewise.spec import SPENDING


def _all(conditions) -> Column:
    return reduce(Column.__and__, conditions)


# --- spending_history -------------------------------------------------------------------------

def version_intervals(dated: DataFrame, keys: list[str], values: list[str], time: str) -> DataFrame:
    """Validity intervals from dated rows with at most one row per key and time.

    A row that equals the key's previous one in all ``values`` (NULL equals NULL, NaN equals NaN) starts no new version.
    valid_from is the time that started a version, valid_to that of the key's next one (NULL for the last).
    """
    in_time = Window.partitionBy(*keys).orderBy(time)
    same = _all(F.col(v).eqNullSafe(F.lag(v).over(in_time)) for v in values)
    first = F.lag(F.lit(True), 1, False).over(in_time)
    starts = dated.withColumn("_same", same & first).where(~F.col("_same"))
    return starts.select(*keys, *values, F.col(time).alias("valid_from"), F.lead(time).over(in_time).alias("valid_to"))


def spending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version of a drug's yearly figures, with the time from which and up to which it was valid.

    Unlike the processed table it keeps corrections to lower figures, and values that returned after a change.
    """
    listing = landing_listing(spark, data_dir)
    kept, _ = readable_listed_records(landed_records(spark, data_dir), listing)
    times = listing.select(F.col("path").alias(SPENDING.file_column), "modified_at")
    rows = normalize(kept, keep=(SPENDING.file_column,)).join(times, SPENDING.file_column)
    keys = list(SPENDING.key)
    dated = keep_best(rows.drop(SPENDING.file_column), [*keys, "modified_at"], tie_break=SPENDING.tie_break)
    values = [c for c in SPENDING.long_columns if c not in keys]
    found = version_intervals(dated, keys, values, "modified_at")
    return found.select(*SPENDING.long_columns, "valid_from", "valid_to")


def _history_sql() -> str:
    from pagewise.plans.records import READ_LANDED_RECORDS_SQL

    cols, keys = ", ".join(SPENDING.long_columns), ", ".join(SPENDING.key)
    best = ", ".join(f"{c} DESC NULLS LAST" for c in [SPENDING.rank_by, *SPENDING.tie_break])
    in_time = f"(PARTITION BY {keys} ORDER BY modified_at)"
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER {in_time}" for c in SPENDING.long_columns)
    rows = normalize_sql(f"({READ_LANDED_RECORDS_SQL})", keep=(SPENDING.file_column,))
    return f"""WITH r AS (SELECT n.*, l.modified_at FROM ({rows}) n JOIN landing_files l ON l.path = n.file_path),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys}, modified_at ORDER BY {best}) AS rn FROM r) WHERE rn = 1),
v AS (SELECT *, {same} AND row_number() OVER {in_time} > 1 AS same FROM d)
SELECT {cols}, modified_at AS valid_from, lead(modified_at) OVER {in_time} AS valid_to FROM v WHERE NOT same"""


SPENDING_HISTORY_SQL = _history_sql()


# --- source_reconciliation --------------------------------------------------------------------

#: Key buckets whose checksums are compared before any rows meet.
BUCKETS = 65_536


def source_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remote dataset as it is now, in the layout of the processed table and with one row per key."""
    return keep_best(normalize(valid_records(source_records_spread(spark, data_dir))))


def differing_keys(source: DataFrame, table: DataFrame, keys: list[str], value: str, buckets: int = BUCKETS) -> DataFrame:
    """Keys on which two tables with one row per key differ: status, source_value and table_value.

    Keys are dealt to buckets, and each side is reduced to one checksum per bucket. Only buckets whose checksums differ
    are joined row by row, so two sides that mostly agree cost two aggregations.
    NULL ranks below every number and NaN above; each equals itself.
    """
    # NaN and -0.0 are hashed in one form, and NULL apart from every value.
    shown = F.coalesce((F.col(value) + F.lit(0.0)).cast("string"), F.lit("-"))
    marked = F.concat_ws("\x1f", *[F.coalesce(F.concat(F.lit("="), k), F.lit("-")) for k in keys])

    def dealt(side: DataFrame, name: str) -> DataFrame:
        path = run_dir(side.sparkSession, f"reconciled-{name}")
        side.select(*keys, value, F.pmod(F.xxhash64(marked), F.lit(buckets)).alias("bucket")).write.parquet(path)
        return side.sparkSession.read.parquet(path)

    def sums(side: DataFrame, name: str) -> DataFrame:
        check = F.xxhash64(marked, shown)
        return side.groupBy("bucket").agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.bit_xor(check).alias(f"{name}_sum"))

    left, right = dealt(source, "source"), dealt(table, "table")
    compared = sums(left, "source").join(sums(right, "table"), "bucket", "full")
    equal = _all(F.col(f"source_{c}").eqNullSafe(F.col(f"table_{c}")) for c in ("rows", "sum"))
    open_buckets = compared.where(~equal).select("bucket")

    a = left.join(open_buckets, "bucket", "left_semi").select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col(value).alias("a"), F.lit(True).alias("in_source"))
    b = right.join(open_buckets, "bucket", "left_semi").select(*[F.col(k).alias(f"b_{k}") for k in keys], F.col(value).alias("b"), F.lit(True).alias("in_table"))
    both = a.join(b, _all(F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys), "full")
    status = (
        F.when(F.col("in_table").isNull(), "missing")
        .when(F.col("in_source").isNull(), "gone")
        .when(F.col("a").eqNullSafe(F.col("b")), None)
        .when(F.col("b").isNull() | (F.col("b") < F.col("a")), "too_low")
        .otherwise("too_high")
    )
    in_source = F.col("in_source").isNotNull()
    return both.select(
        *[F.when(in_source, F.col(f"a_{k}")).otherwise(F.col(f"b_{k}")).alias(k) for k in keys],
        status.alias("status"),
        F.col("a").alias("source_value"),
        F.col("b").alias("table_value"),
    ).where("status is not null")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on which the merged table and the remote dataset disagree about spending, and how."""
    found = differing_keys(source_figures(spark, data_dir), merged_spending(spark, data_dir), list(SPENDING.key), SPENDING.rank_by)
    return found.withColumnsRenamed({"source_value": "source_spending", "table_value": "table_spending"})


def _reconciliation_sql() -> str:
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM t.{k}" for k in SPENDING.key)
    keys = ", ".join(f"CASE WHEN s.here THEN s.{k} ELSE t.{k} END AS {k}" for k in SPENDING.key)
    a, b = "s.total_spending", "t.total_spending"
    return f"""WITH s AS (SELECT *, true AS here FROM ({keep_best_sql(normalize_sql(SOURCE_ROWS_SQL))})),
t AS (SELECT *, true AS here FROM ({merged_sql()}))
SELECT {keys}, CASE WHEN t.here IS NULL THEN 'missing' WHEN s.here IS NULL THEN 'gone'
  WHEN {b} IS NULL OR {b} < {a} THEN 'too_low' ELSE 'too_high' END AS status,
  {a} AS source_spending, {b} AS table_spending
FROM s FULL JOIN t ON {on} WHERE s.here IS NULL OR t.here IS NULL OR {a} IS DISTINCT FROM {b}"""


SOURCE_RECONCILIATION_SQL = _reconciliation_sql()
