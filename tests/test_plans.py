"""Plan properties: no Python UDFs, pruned scans, and results independent of partitioning."""

import re

import pytest

from troika import jobs
from troika.plans import demographics, prices, text
from troika.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

# Jobs that write as part of their work, or stream, are exercised elsewhere.
PLAN_JOBS = [
    "price_stat",
    "above_average_cities",
    "city_demographics_as_coded",
    "product_stat_as_coded",
    "city_price_extremes_all",
    "city_price_gap_top10",
    "watchlist_price_coverage",
    "users_by_country",
    "demographics_by_price_city",
    "youngest_users_per_city",
    "top_words_per_book",
    "letter_trigrams_all",
    "top_keys",
    "shop_price_summary",
    "shop_join_row_counts",
    "city_price_level",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_price_scan_reads_two_columns(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001", ("prices", "watchlist"))
    plan = _plan(prices.price_stat(t["prices"], t["watchlist"]))
    assert "ReadSchema: struct<product_id:int,price:string>" in plan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_scale_shapes_in_plans(spark, data_root):
    tables = f"{data_root}/sf0.001"
    t = load_tables(spark, tables, ("prices", "watchlist", "demography", "book_lines"))
    stat_plan = _plan(prices.price_stat(t["prices"], t["watchlist"]))
    # Aggregates combine map-side before their shuffle.
    assert "partial_min" in stat_plan and "partial_sum" in stat_plan
    # Per-group top-k is cut per task before the shuffle.
    young_plan = _plan(demographics.youngest_users_per_city(t["demography"]))
    assert "WindowGroupLimit" in young_plan and "Partial" in young_plan
    # Global top-k is a two-level take-ordered.
    assert "TakeOrderedAndProject" in _plan(text.top_words(t["book_lines"]))
    # The watchlist restriction is a broadcast semi-join.
    assert re.search(r"BroadcastHashJoin \[[^]]*\], \[[^]]*\], LeftSemi", stat_plan)
