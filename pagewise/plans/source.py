"""Jobs over the raw remote records: strict parsing into the fixed schema and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.json_record import parse_record
from pagewise.session import run_dir
from pagewise.sources.tables import source_records_spread as source_records
from pagewise.sources.versioned import write_quarantine
from pagewise.spec import SPENDING


def parsed_records(records: DataFrame) -> DataFrame:
    """Raw (row_offset, record) with the strict parse result as column ``parsed``."""
    parse = parse_record(SPENDING.wide_fields)
    return records.select("row_offset", "record", parse("record").alias("parsed"))


def parse_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON object records in the 46-field all-text layout; invalid ones are quarantined."""
    work = run_dir(spark, "parse_source_records")
    staged = f"{work}/parsed"
    parsed_records(source_records(spark, data_dir)).write.parquet(staged)
    parsed = spark.read.parquet(staged)
    write_quarantine(parsed.where(~F.col("parsed.valid")).select("row_offset", "record"), work, "invalid_records")
    return parsed.where(F.col("parsed.valid")).select(
        "row_offset", *[F.col(f"parsed.{f}").alias(f) for f in SPENDING.wide_fields]
    )


def valid_records(records: DataFrame) -> DataFrame:
    """The valid ones of raw (row_offset, record) in the all-text layout, without writing a quarantine."""
    parsed = parsed_records(records).where("parsed.valid")
    return parsed.select("row_offset", *[F.col(f"parsed.{f}").alias(f) for f in SPENDING.wide_fields])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of records per (field, issue): unexpected, missing or not-text fields, invalid JSON."""
    parsed = parsed_records(source_records(spark, data_dir)).select("parsed.*")
    issues = F.when(
        F.col("valid"),
        F.concat(
            F.transform("unexpected", lambda f: F.struct(f.alias("field"), F.lit("unexpected").alias("issue"))),
            F.transform("missing", lambda f: F.struct(f.alias("field"), F.lit("missing").alias("issue"))),
            F.transform("not_text", lambda f: F.struct(f.alias("field"), F.lit("not_text").alias("issue"))),
        ),
    ).otherwise(F.array(F.struct(F.lit("<invalid>").alias("field"), F.lit("invalid_json").alias("issue"))))
    return parsed.select(F.inline(issues)).groupBy("field", "issue").agg(F.count(F.lit(1)).alias("records"))


def _source_rows_sql() -> str:
    fields = ", ".join(f"json_extract_string(record, '$.{c}') AS \"{c}\"" for c in SPENDING.wide_fields)
    ok = "coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false)"
    return f"(SELECT {fields} FROM (SELECT CASE WHEN {ok} THEN record END AS record FROM source_records WHERE {ok}))"


#: The valid records as a subquery in the all-text layout.
SOURCE_ROWS_SQL = _source_rows_sql()


def _schema_drift_sql() -> str:
    names = ", ".join(f"'{c}'" for c in SPENDING.wide_fields)
    ok = "coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false)"
    return f"""WITH v AS (SELECT row_offset, record FROM source_records WHERE {ok}),
k AS (SELECT row_offset, unnest(json_keys(record)) AS field FROM v),
f AS (SELECT unnest([{names}]) AS field)
SELECT '<invalid>' AS field, 'invalid_json' AS issue, count(*) AS records FROM source_records WHERE NOT {ok}
HAVING count(*) > 0
UNION ALL
SELECT field, 'unexpected', count(DISTINCT row_offset) FROM k WHERE field NOT IN ({names}) GROUP BY field
UNION ALL
SELECT f.field, 'missing', count(*) FROM v, f WHERE json_extract(v.record, '$."' || f.field || '"') IS NULL
  AND NOT list_contains(json_keys(v.record), f.field) GROUP BY f.field
UNION ALL
SELECT f.field, 'not_text', count(*) FROM v, f WHERE list_contains(json_keys(v.record), f.field)
  AND json_type(v.record, '$."' || f.field || '"') <> 'VARCHAR' GROUP BY f.field"""


SCHEMA_DRIFT_SQL = _schema_drift_sql()
