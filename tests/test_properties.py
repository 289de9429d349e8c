"""Property tests: casts against a direct reading of their rules, unpivot against slices,
and merges that do not depend on batch order."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagewise.functions.casts import lenient_bool, lenient_float, lenient_int
from pagewise.operators.reshape import period_slice, union_all, unpivot_periods
from pagewise.plans import ingest
from pagewise.plans.merge import normalized_batch
from pagewise.session import run_dir
from pagewise.sources.tables import landed_records
from pagewise.spec import SPENDING

WS = " \t\n\r\f\x0b"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.I)
INTEGER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")


def expected_float(t):
    if t is None:
        return None
    s = t.strip(WS)
    if DECIMAL.fullmatch(s) or SPECIAL.fullmatch(s):
        return float(np.float32(float(s)))
    return None


def expected_int(t):
    if t is None:
        return None
    s = t.strip(WS)
    if not INTEGER.fullmatch(s):
        return None
    v = int(s.split(".")[0])
    return v if -(2**31) <= v < 2**31 else None


def expected_bool(t):
    if t is None:
        return None
    s = t.strip(WS).lower()
    return True if s in ("1", "t", "true", "y", "yes") else False if s in ("0", "f", "false", "n", "no") else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.eE+- \tnaNfIyxt,", max_size=9),
    st.from_regex(r"\s?[+-]?[0-9]{1,7}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True),
    st.sampled_from(["NaN", "-Infinity", "inf", "yes", "No", "T", "f", "1.5f", "0x1p3", "2147483648", "-2147483648"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(texts, min_size=1, max_size=120))
def test_casts_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(lenient_float("v").alias("f"), lenient_int("v").alias("i"), lenient_bool("v").alias("b")).collect()
    for v, r in zip(values, rows):
        ef = expected_float(v)
        if ef is None or r.f is None:
            assert ef is None and r.f is None, v
        elif np.isnan(ef):
            assert np.isnan(r.f), v
        else:
            assert r.f == ef, v
        assert r.i == expected_int(v), v
        assert r.b == expected_bool(v), v


def test_unpivot_equals_union_of_slices(spark, sf0001):
    records = landed_records(spark, sf0001)
    long = unpivot_periods(records, keep=("file_path",))
    slices = union_all(*[period_slice(records, p, keep=("file_path",)) for p in SPENDING.periods])
    assert long.count() == 5 * records.count()
    assert long.exceptAll(slices).count() == 0 and slices.exceptAll(long).count() == 0


def test_merge_order_does_not_matter(spark, sf0001):
    batch = normalized_batch(landed_records(spark, sf0001)).withColumn("_h", F.abs(F.hash("brand_name", "year")) % 2)
    a, b = batch.where("_h = 0").drop("_h"), batch.where("_h = 1").drop("_h")
    seed = f"{sf0001}/processed_spending.parquet"
    results = []
    for order in ((a, b), (b, a), (batch.drop("_h"),)):
        table = ingest.processed_store(spark, run_dir(spark, "test-order"), seed)
        for part in order:
            path = ingest.upsert_keep_best(table, part)
        results.append(spark.read.parquet(path))
    for other in results[1:]:
        assert results[0].exceptAll(other).count() == 0 and other.exceptAll(results[0]).count() == 0


def test_normalize_equals_unpivot_then_types_then_rename(spark, sf0001):
    from pagewise.operators.reshape import apply_types, normalize, rename_columns

    records = landed_records(spark, sf0001)
    stepwise = rename_columns(apply_types(unpivot_periods(records)))
    one_stage = normalize(records)
    assert stepwise.schema == one_stage.schema
    assert stepwise.exceptAll(one_stage).count() == 0 and one_stage.exceptAll(stepwise).count() == 0
