"""Approximate jobs on the odd tables stay within their stated error bounds of exact answers."""

import bisect
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from troika import jobs
from troika.functions import age_years
from troika.plans import prices
from troika.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _rank_ok(sorted_vals, value, target, slack):
    """Some position of ``value`` in the sorted list lies within ``slack`` of ``target``."""
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    return lo - slack <= target <= hi + slack


def test_distinct_words_within_five_percent(spark, odd):
    exact = jobs.word_count(spark, odd).count()
    est = jobs.approx_distinct_words(spark, odd).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_users_per_city_within_five_percent(spark, odd):
    t = load_tables(spark, odd, ("demography",))
    exact = {
        r.city_id: r.n
        for r in t["demography"].where("city_id is not null").groupBy("city_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.city_id: r.distinct_users for r in jobs.approx_distinct_users_per_city(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_median_price_rank_within_one_percent(spark, odd):
    t = load_tables(spark, odd, ("prices", "watchlist"))
    values = prices.watchlisted(t["prices"], t["watchlist"]).where("value is not null")
    per_product = {}
    for r in values.select("product_id", F.col("value").cast("double").alias("v")).collect():
        per_product.setdefault(r.product_id, []).append(r.v)
    got = {r.product_id: r.median_price for r in jobs.approx_price_median_per_product(spark, odd).collect()}
    assert set(got) == set(per_product)
    for pid, vals in per_product.items():
        vals.sort()
        assert _rank_ok(vals, got[pid], len(vals) / 2, 0.01 * len(vals) + 1), pid


def test_age_quartiles_rank_within_one_percent(spark, odd):
    t = load_tables(spark, odd, ("demography",))
    ages = sorted(r.a for r in t["demography"].select(age_years("birth_days").alias("a")).where("a is not null").collect())
    got = {r.q: r.age for r in jobs.approx_age_quantiles(spark, odd).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for q, age in got.items():
        assert _rank_ok(ages, age, q * len(ages), 0.01 * len(ages) + 1), q


def test_frequent_words_bounds(spark, odd):
    t = load_tables(spark, odd, ("book_lines",))
    counts = Counter()
    for r in t["book_lines"].collect():
        counts.update(w for w in re.sub(r"[^a-z ]", "", r.value.lower()).split(" ") if w)
    n = sum(counts.values())
    got = {r.word: r.cnt for r in jobs.approx_frequent_words(spark, odd).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[w] >= 0.005 * n and abs(c - counts[w]) <= 0.005 * n for w, c in got.items())
