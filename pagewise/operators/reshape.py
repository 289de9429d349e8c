"""Wide-to-long reshaping of per-period records.

``normalize`` is the core of the ingest: one narrow stage (a Project and an Expand over a single
scan) that turns every wide record into one typed long row per period. No shuffle is involved, so
it scales with the number of input splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions.casts import typed
from pagewise.spec import SPENDING, DatasetSpec


def period_slice(
    df: DataFrame, period: str, spec: DatasetSpec = SPENDING, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One period's view: identifiers, that period's metrics under suffix-free names, the period."""
    if period not in spec.periods:
        raise ValueError(f"period {period!r} is not one of {spec.periods}")
    return df.select(
        *keep,
        *spec.identifiers,
        *[F.col(f"{m}_{period}").alias(m) for m in spec.metrics],
        F.lit(period).alias(spec.period_column),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union keeping duplicates, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _unpivot(
    df: DataFrame,
    spec: DatasetSpec,
    keep: list[Column],
    metric,
    out_name=lambda m: m,
) -> DataFrame:
    """Shared unpivot: one struct of metric expressions per period, expanded to rows."""
    values = [
        F.struct(*[metric(m, f"{m}_{p}").alias(out_name(m)) for m in spec.metrics]).alias(p)
        for p in spec.periods
    ]
    staged = df.select(*keep, *values)
    kept = staged.columns[: len(keep)]
    long = staged.unpivot(kept, list(spec.periods), spec.period_column, "_period_values")
    return long.select(
        *kept,
        *[F.col(f"_period_values.{out_name(m)}") for m in spec.metrics],
        spec.period_column,
    )


def unpivot_periods(
    df: DataFrame, spec: DatasetSpec = SPENDING, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Wide text records to long text rows: one row per record and period, values unchanged.

    Identifiers repeat on every row; periods with no values are kept, so the output has exactly
    ``len(spec.periods)`` rows per input row.
    """
    return _unpivot(
        df,
        spec,
        [F.col(c) for c in (*keep, *spec.identifiers)],
        lambda m, src: F.col(src),
    )


def apply_types(df: DataFrame, spec: DatasetSpec = SPENDING) -> DataFrame:
    """Cast every wide base column present in ``df`` to its spec type in one projection."""
    return df.withColumns(
        {c: typed(c, spec.types[c]) for c in df.columns if c in spec.types}
    )


def rename_columns(df: DataFrame, spec: DatasetSpec = SPENDING, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and rename to the long layout, in the spec's order."""
    return df.select(
        *keep,
        *[F.col(c).alias(spec.renames[c]) for c in spec.identifiers + spec.metrics],
        spec.period_column,
    )


def normalize(
    df: DataFrame, spec: DatasetSpec = SPENDING, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Wide text records to the typed long layout (unpivot, cast, rename) in one stage.

    Identifiers are cast once per record, before the unpivot; the metrics are unpivoted as text
    and cast after it, so each value is parsed exactly once and the generated code holds one cast
    per metric rather than one per metric and period.
    """
    ids = [
        typed(c, spec.types.get(c, "text")).alias(spec.renames[c]) for c in spec.identifiers
    ]
    long = _unpivot(df, spec, [F.col(c) for c in keep] + ids, lambda m, src: F.col(src))
    return long.select(
        *keep,
        *[spec.renames[c] for c in spec.identifiers],
        *[typed(m, spec.types.get(m, "text")).alias(spec.renames[m]) for m in spec.metrics],
        spec.period_column,
    )
