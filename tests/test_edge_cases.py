"""Small hand-made inputs for the edge cases of casts, keep-best, names, manifests and tokens."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import functions as F

from pagewise.functions.casts import lenient_bool, lenient_float, lenient_int
from pagewise.functions.names import end_offset, landing_date, start_offset
from pagewise.operators.keep_best import keep_best
from pagewise.operators.wordcount import word_count
from pagewise.plans.landing import cursor_of, manifest_after, new_files_of

CASTS = [
    # text, int, float, flag
    ("12", 12, 12.0, None),
    (" 12 ", 12, 12.0, None),
    ("12.", 12, 12.0, None),
    (".5", 0, 0.5, None),
    ("-.5", 0, -0.5, None),
    (".0", 0, 0.0, None),
    (".", 0, None, None),
    ("+", None, None, None),
    ("12.7", 12, 12.7, None),
    ("-12.7", -12, -12.7, None),
    ("1e3", None, 1000.0, None),
    ("2147483647", 2147483647, 2147483648.0, None),
    ("2147483648", None, 2147483648.0, None),
    ("16777217", 16777217, 16777216.0, None),
    ("NaN", None, float("nan"), None),
    ("1.5f", None, None, None),
    ("0", 0, 0.0, False),
    ("1", 1, 1.0, True),
    ("1.0", 1, 1.0, None),
    ("yes", None, None, True),
    ("TRUE", None, None, True),
    ("n", None, None, False),
    ("", None, None, None),
    ("abc", None, None, None),
    ("1,234", None, None, None),
    ("12.x", None, None, None),
    ("-", None, None, None),
    ("NA", None, None, None),
    ("*", None, None, None),
    (" 14708000000 .0", None, None, None),
    ("\t7\n", 7, 7.0, None),
    ("Infinity", None, float("inf"), None),
    ("0x10", None, None, None),
    (None, None, None, None),
]


def test_casts(spark):
    df = spark.createDataFrame([(c[0],) for c in CASTS], "v string")
    got = df.select("v", lenient_int("v").alias("i"), lenient_float("v").alias("f"), lenient_bool("v").alias("b")).collect()
    for (text, i, f, b), row in zip(CASTS, got):
        assert row.v == text
        assert row.i == i, text
        assert row.b == b, text
        if f is None:
            assert row.f is None, text
        elif math.isnan(f):
            assert math.isnan(row.f), text
        else:
            assert row.f == float(np.float32(f)), text


def test_keep_best_cases(spark):
    schema = "brand_name string, generic_name string, manufacturer_name string, year string, total_spending float, total_claims int"
    nan = float("nan")
    rows = [
        ("up", "g", "m", "2020", 10.0, 1), ("up", "g", "m", "2020", 20.0, 2),
        ("down", "g", "m", "2020", 20.0, 1), ("down", "g", "m", "2020", 10.0, 2),
        ("gap", "g", "m", "2020", None, 1), ("gap", "g", "m", "2020", -1.0, 2),
        ("blank", "g", "m", "2020", None, 1),
        ("nan", "g", "m", "2020", 1.0, 1), ("nan", "g", "m", "2020", nan, 2),
        ("tie", "g", "m", "2020", 5.0, 1), ("tie", "g", "m", "2020", 5.0, 2),
        (None, "g", "m", "2020", 2.0, 1), (None, "g", "m", "2020", 3.0, 2),
        ("same", "g", "m", "2020", 4.0, 4), ("same", "g", "m", "2020", 4.0, 4),
    ]
    df = spark.createDataFrame(rows, schema)
    kept = {r.brand_name: (r.total_spending, r.total_claims) for r in keep_best(df).collect()}
    assert kept["up"] == (20.0, 2)
    assert kept["down"] == (20.0, 1)
    assert kept["gap"] == (-1.0, 2)
    assert kept["blank"] == (None, 1)
    assert math.isnan(kept["nan"][0]) and kept["nan"][1] == 2
    assert kept["tie"] == (5.0, 2)
    assert kept[None] == (3.0, 2)
    assert keep_best(df).where(F.col("brand_name") == "same").count() == 1


def test_file_names_and_cursor(spark):
    names = [
        ("s3a://b/l/spending_data_0_1000_2025-02-14.json", 0, 1000, "2025-02-14"),
        ("s3a://b/l/spending_data_1000_2000_2025-02-15.json", 1000, 2000, "2025-02-15"),
        ("s3a://b/l/spending_data_2000_2417.json", 2000, 2417, None),
        ("s3a://b/l/spending_data_9000.json", None, None, None),
        ("s3a://b/l/spending_data_0_abc_2025-02-16.json", 0, None, "2025-02-16"),
        ("s3a://b/l/spending_data_0_-5_2025-02-16.json", 0, -5, "2025-02-16"),
        ("s3a://b/l/spending_data_0_5_2025-02-30.json", 0, 5, None),
    ]
    df = spark.createDataFrame([(n[0], 1, None) for n in names], "path string, size_bytes bigint, modified_at timestamp")
    got = df.select(start_offset("path").alias("s"), end_offset("path").alias("e"), landing_date("path").cast("string").alias("d")).collect()
    for (_, s, e, d), row in zip(names, got):
        assert (row.s, row.e, row.d) == (s, e, d)
    assert cursor_of(df.limit(6)).first().next_offset == 2417
    assert cursor_of(df.where("false")).first().next_offset == 0
    assert cursor_of(df.where(F.col("path").contains("_-5_"))).first().next_offset == 0


def test_manifest_cases(spark):
    listing_schema = "path string, size_bytes bigint, modified_at timestamp"
    records_schema = "file_path string, Brnd_Name string"

    def run(listing, manifest):
        ls = spark.createDataFrame([(p, 1, None) for p in listing], listing_schema)
        mf = spark.createDataFrame([(p,) for p in manifest], "path string")
        new = new_files_of(ls, mf)
        recs = spark.createDataFrame([(p, "x") for p in listing], records_schema)
        from pagewise.spec import SPENDING

        full = recs.select("file_path", *[F.lit("x").alias(c) for c in SPENDING.wide_fields])
        after = manifest_after(mf, new, full)
        return sorted(r.path for r in new.collect()), sorted(r.path for r in after.collect())

    assert run(["a.json", "b.json"], []) == (["a.json", "b.json"], ["a.json", "b.json"])
    assert run(["a.json", "b.json", "c.json"], ["a.json", "b.json"]) == (["c.json"], ["a.json", "b.json", "c.json"])
    assert run(["a.json", "b.json"], ["a.json", "b.json"]) == ([], ["a.json", "b.json"])
    assert run(["b.json"], ["a.json"]) == (["b.json"], ["a.json", "b.json"])
    assert run(["s3a://x/a.json"], ["s3://x/a.json"]) == ([], ["s3://x/a.json"])


def test_tokens(spark):
    # Made-up texts: words in mixed case, a double space, an empty text and NULL.
    texts = ["red fish blue fish one fish", "a  A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = {r.word: r["count"] for r in word_count(df, "text").collect()}
    assert counts["fish"] == 3 and counts["red"] == 1 and counts["a"] == 1 and counts["A"] == 1
    assert counts[""] == 2
    assert sum(counts.values()) == 6 + 3 + 1


def test_json_manifest_adoption(spark, tmp_path):
    from pagewise.sources.landing import read_json_manifest

    doc = tmp_path / "processed_files.json"
    doc.write_text('{"processed_files": ["s3a://b/l/a.json", "s3a://b/l/b.json", "s3a://b/l/a.json"]}')
    assert sorted(r.path for r in read_json_manifest(spark, str(doc)).collect()) == ["s3a://b/l/a.json", "s3a://b/l/b.json"]
    assert read_json_manifest(spark, str(tmp_path / "absent.json")).count() == 0
    other = tmp_path / "other.json"
    other.write_text('{"something_else": 1}')
    assert read_json_manifest(spark, str(other)).count() == 0


def test_casts_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([(c[0],) for c in CASTS], "v string")
    exprs = [lenient_int("v").alias("i"), lenient_float("v").cast("string").alias("f"), lenient_bool("v").alias("b")]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = df.select(*exprs).collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
