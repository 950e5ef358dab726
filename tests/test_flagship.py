"""The three reports on a hand-made table set with hand-worked expectations."""

from decimal import Decimal as D

from troika.plans import demographics, prices
from tests.flagship_rows import flagship_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_price_stat(spark):
    t = flagship_tables(spark)
    got = rows(prices.price_stat(t["prices"], t["watchlist"]))
    # 40 is not watchlisted, 50 has no price, the NULL price is ignored.
    assert got == [
        (10, D("10.00"), D("40.00"), D("25.00")),
        (20, D("30.00"), D("60.00"), D("45.00")),
        (30, D("100.00"), D("300.00"), D("200.17")),
    ]


def test_above_average_cities(spark):
    t = flagship_tables(spark)
    got = rows(prices.above_average_cities(t["prices"], t["watchlist"], t["city_map"]))
    # Cedar only equals a mean; Elm is unmapped.
    assert got == [(101, 1, 2), (102, 2, 1), (104, 4, 1)]


def test_birthdays(spark):
    t = flagship_tables(spark)
    got = rows(demographics.birthdays_by_month(t["demography"]).fillna(0, ["month"]))
    assert got == [(0, 1), (1, 6), (2, 2), (11, 1)]
    wrapped = rows(demographics.birthdays_by_month(t["demography"], wrap32=True).fillna(0, ["month"]))
    # User 7, born 1900-01-01, overflows 32-bit seconds and moves to February 2036.
    assert wrapped == [(0, 1), (1, 5), (2, 3), (11, 1)]
