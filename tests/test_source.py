"""Strict record parsing and schema drift, against Python's json module as a brute-force check."""

from __future__ import annotations

import json

import pandas as pd

from pagewise.plans import source
from pagewise.spec import SPENDING


def _expected_rows(data_dir):
    df = pd.read_parquet(f"{data_dir}/source_records.parquet")
    out = {}
    for off, rec in zip(df.row_offset, df.record):
        try:
            obj = json.loads(rec, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                             parse_constant=lambda s: (_ for _ in ()).throw(ValueError(s)))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        row = []
        for f in SPENDING.wide_fields:
            v = obj.get(f)
            if isinstance(v, tuple):
                v = v[1]
            row.append(v)
        out[int(off)] = row
    return out


def test_parse_source_records_keeps_literal_text(spark, sf001):
    got = {r[0]: list(r[1:]) for r in source.parse_source_records(spark, sf001).collect()}
    expected = _expected_rows(sf001)
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


def test_parse_handles_made_up_edge_records(spark):
    # Made-up records: trailing junk, NaN constant, nested value, unquoted numbers.
    rows = [
        (0, '{"Brnd_Name": "A", "Tot_Clms_2018": 1.10, "Tot_Benes_2018": 1e3}'),
        (1, '{"Brnd_Name": "A"} junk'),
        (2, '{"Brnd_Name": NaN}'),
        (3, '[1, 2]'),
        (4, '{"Brnd_Name": {"x": 1}, "Src_Rev": "2", "Gnrc_Name": null}'),
    ]
    df = spark.createDataFrame(rows, "row_offset bigint, record string")
    parsed = {r.row_offset: r.parsed for r in source.parsed_records(df).collect()}
    assert parsed[0].valid and parsed[0]["Tot_Clms_2018"] == "1.10" and parsed[0]["Tot_Benes_2018"] == "1e3"
    assert set(parsed[0].not_text) == {"Tot_Clms_2018", "Tot_Benes_2018"}
    assert not parsed[1].valid and not parsed[2].valid and not parsed[3].valid
    assert parsed[4].valid and parsed[4]["Brnd_Name"] == '{"x":1}' and parsed[4]["Gnrc_Name"] is None
    assert parsed[4].unexpected == ["Src_Rev"] and "Gnrc_Name" in parsed[4].not_text


def test_schema_drift_counts(spark, sf001):
    drift = {(r.field, r.issue): r.records for r in source.schema_drift(spark, sf001).collect()}
    df = pd.read_parquet(f"{sf001}/source_records.parquet")
    invalid = 0
    missing = {}
    for rec in df.record:
        try:
            obj = json.loads(rec)
        except ValueError:
            invalid += 1
            continue
        for f in SPENDING.wide_fields:
            if f not in obj:
                missing[f] = missing.get(f, 0) + 1
    assert drift.get(("<invalid>", "invalid_json"), 0) == invalid
    assert {k[0]: v for k, v in drift.items() if k[1] == "missing"} == missing


def test_schema_drift_matches_sql(spark, sf001):
    from tests.compare import assert_same, duck

    assert_same(source.schema_drift(spark, sf001), duck(sf001), source.SCHEMA_DRIFT_SQL)
