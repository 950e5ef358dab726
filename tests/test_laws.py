"""Invariants that hold on any input, checked on the odd table set (nulls, repeats, junk)."""

import re

import pytest

from troika import jobs
from troika.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _count(spark, tables, name):
    return read_table(spark, tables, name).count()


def test_histograms_sum_to_row_count(spark, odd):
    rows = _count(spark, odd, "demography")
    for job in (jobs.birthdays_by_month, jobs.birthdays_by_month_wrap32, jobs.users_by_gender, jobs.users_by_age,
                jobs.registrations_by_month):
        got = job(spark, odd).collect()
        assert sum(r.cnt for r in got) == rows, job.__name__
    months = [r.month for r in jobs.birthdays_by_month(spark, odd).collect()]
    assert all(m is None or 1 <= m <= 12 for m in months)


def test_price_row_classes_add_up(spark, odd):
    rows = _count(spark, odd, "prices")
    per_city = jobs.price_rows_per_city(spark, odd).collect()
    assert sum(r.price_rows for r in per_city) == rows
    quality = jobs.price_parse_quality(spark, odd).collect()
    assert sum(r.parsed + r.missing + r.rejected for r in quality) == rows
    assert sum(r.parsed for r in quality) == sum(r.valued_rows for r in per_city)


def test_price_stat_mean_between_min_and_max(spark, odd):
    for r in jobs.price_stat(spark, odd).collect():
        if r.price_avg is not None:
            assert r.min_price <= r.price_avg <= r.max_price


def test_word_totals(spark, odd):
    lines = [r.value for r in read_table(spark, odd, "book_lines").collect()]
    tokens = sum(len([w for w in re.sub(r"[^a-z ]", "", v.lower()).split(" ") if w]) for v in lines)
    counts = jobs.word_count(spark, odd).collect()
    assert sum(r.cnt for r in counts) == tokens
    assert all(re.fullmatch(r"[a-z]+", r.word) for r in counts)
    per_book = jobs.word_count_per_book(spark, odd).collect()
    assert sum(r.cnt for r in per_book) == tokens


def test_trigrams_are_three_letters(spark, odd):
    grams = jobs.letter_trigrams_all(spark, odd).collect()
    assert all(re.fullmatch(r"[a-z]{3}", r.ngram) for r in grams)
    above = {r.ngram: r.cnt for r in jobs.letter_trigrams(spark, odd).collect()}
    assert above == {r.ngram: r.cnt for r in grams if r.cnt > 300}


def test_gender_counts_never_exceed_users(spark, odd):
    for r in jobs.city_demographics(spark, odd).collect():
        assert r.men_cnt + r.women_cnt <= r.user_cnt
    for r in jobs.gender_shares_by_region(spark, odd).collect():
        assert r.men_cnt + r.women_cnt <= r.user_cnt


def test_extremes_are_ok_dem_rows(spark, odd):
    ext = jobs.extreme_cities(spark, odd).collect()
    everything = {(r.ok_city_id, r.rs_city_id) for r in jobs.city_demographics_all_cities(spark, odd).collect()}
    assert ext and {(r.ok_city_id, r.rs_city_id) for r in ext} <= everything
    assert len({(r.ok_city_id, r.rs_city_id) for r in ext}) == len(ext)
