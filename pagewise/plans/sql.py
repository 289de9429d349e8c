"""Reference SQL (DuckDB dialect) for the jobs, used by the tests as an independent oracle.

Tables are registered as views under their own names. The typing rules are written out again in
SQL from the same spec, so that a mistake in one implementation does not hide in the other.
"""

from __future__ import annotations

from pagewise.functions.casts import DECIMAL_PATTERN, FALSE_WORDS, TRUE_WORDS
from pagewise.spec import SPENDING, DatasetSpec

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def float_sql(expr: str) -> str:
    t = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') "
        f"OR regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') "
        f"THEN TRY_CAST({t} AS FLOAT) END"
    )


def decimal_sql(expr: str) -> str:
    t = strip_sql(expr)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST({t} AS DOUBLE) END"


def int_sql(expr: str) -> str:
    t = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?\\.[0-9]*') THEN 0 "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END"
    )


def flag_sql(expr: str) -> str:
    t = f"lower({strip_sql(expr)})"
    yes = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    no = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return f"CASE WHEN {t} IN ({yes}) THEN true WHEN {t} IN ({no}) THEN false END"


def typed_sql(expr: str, kind: str) -> str:
    return {"float": float_sql, "int": int_sql, "flag": flag_sql, "text": lambda e: e}[kind](expr)


def all_null_sql(spec: DatasetSpec = SPENDING) -> str:
    return "coalesce(" + ", ".join(f'"{c}"' for c in spec.wide_fields) + ") IS NULL"


def normalize_sql(source: str, spec: DatasetSpec = SPENDING, keep: tuple[str, ...] = ()) -> str:
    """One SELECT per period, typed and renamed, combined with UNION ALL."""
    parts = []
    for p in spec.periods:
        cols = [f'"{k}"' for k in keep]
        for c in spec.identifiers:
            cols.append(f'{typed_sql(chr(34) + c + chr(34), spec.types[c])} AS {spec.renames[c]}')
        for m in spec.metrics:
            cols.append(f'{typed_sql(chr(34) + f"{m}_{p}" + chr(34), spec.types[m])} AS {spec.renames[m]}')
        cols.append(f"'{p}' AS {spec.period_column}")
        parts.append(f"SELECT {', '.join(cols)} FROM {source}")
    return "\nUNION ALL\n".join(parts)


def readable_records_sql(spec: DatasetSpec = SPENDING) -> str:
    return (
        "(SELECT * FROM spending_records WHERE file_path NOT IN "
        f"(SELECT file_path FROM spending_records WHERE {all_null_sql(spec)}))"
    )


def keep_best_sql(source: str, spec: DatasetSpec = SPENDING) -> str:
    order = ", ".join(
        f"{c} DESC NULLS LAST" for c in [spec.rank_by] + spec.tie_break
    )
    cols = ", ".join(spec.long_columns)
    keys = ", ".join(spec.key)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn "
        f"FROM ({source})) WHERE rn = 1"
    )


def merged_sql(spec: DatasetSpec = SPENDING) -> str:
    cols = ", ".join(spec.long_columns)
    union = f"SELECT {cols} FROM processed_spending UNION ALL " + normalize_sql(
        readable_records_sql(spec), spec
    )
    return keep_best_sql(union, spec)


def with_merged(body: str) -> str:
    """Prefix a query with the merged processed table as CTE ``merged``."""
    return f"WITH merged AS ({merged_sql()})\n{body}"
