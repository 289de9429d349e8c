"""Physical plan shapes that matter at scale."""

from __future__ import annotations

from pagewise.operators.keep_best import keep_best
from pagewise.operators.reshape import normalize
from pagewise.operators.wordcount import word_count
from pagewise.plans.reports import top_drugs_by_year
from pagewise.sources.landing import all_fields_null
from pagewise.sources.tables import processed_table, read_table
from pagewise.spec import SPENDING


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalize_is_one_narrow_stage(spark, sf001):
    records = read_table(spark, sf001, "spending_records").select("file_path", *SPENDING.wide_fields)
    plan = plan_of(normalize(records))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "Expand" in plan


def test_keep_best_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(keep_best(processed_table(spark, sf001)))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan


def test_top_k_per_year_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(top_drugs_by_year(spark, sf001))


def test_word_count_combines_map_side(spark, sf001):
    plan = plan_of(word_count(read_table(spark, sf001, "spending_records"), "Gnrc_Name"))
    assert "partial_count" in plan


def test_cut_off_check_is_pushed_into_the_scan(spark, sf001):
    df = read_table(spark, sf001, "spending_records").where(all_fields_null())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(Brnd_Name)" in plan
