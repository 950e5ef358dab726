"""Column expressions checked against plain-Python brute force on small made-up rows."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from troika.functions import (
    age_years,
    birth_month,
    birth_month_wrap32,
    letter_trigrams,
    mean_cents_to_decimal,
    parse_price,
    price_is_missing,
    ratio_half_away,
    utc_year_month,
    words,
)

EPOCH = dt.date(1970, 1, 1)


def test_parse_price_accepts_numbers_only(spark):
    cases = [
        ("352,22", Decimal("352.22")),
        ("352", Decimal("352.00")),
        ("352.22", Decimal("352.22")),
        ("  352,2 \t", Decimal("352.20")),
        ("1,005", Decimal("1.01")),
        ("-3,5", Decimal("-3.50")),
        ("", None),
        ("   ", None),
        (None, None),
        ("n/a", None),
        ("-", None),
        ("NaN", None),
        ("1 200,00", None),
        ("12,34,5", None),
        ("45,5o", None),
        ("нет данных", None),
        ("?", None),
        (",5", None),
        ("5,", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "price string")
    got = [r[0] for r in df.select(parse_price("price")).collect()]
    assert got == [e for _, e in cases]
    missing = [r[0] for r in df.select(price_is_missing("price")).collect()]
    assert missing == [c is None or c.strip(" \t") == "" for c, _ in cases]


def _half_away(q: Fraction, places: int) -> Fraction:
    scaled = abs(q) * 10**places
    units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return Fraction(units if q >= 0 else -units, 10**places)


def test_ratio_rounds_exact_halves_away_from_zero(spark):
    pairs = [(57, 200), (1, 8), (3, 8), (5, 8), (-5, 8), (2, 3), (1, 3), (0, 5), (7, 0), (-1, 400), (1, 400), (123456789, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_away(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            assert g == float(_half_away(Fraction(n, d), 2)), (n, d, g)


def test_mean_of_cents_is_exact(spark):
    rows = [(Decimal("26.03"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("100.00"), 3), (Decimal("1.00"), 0)]
    df = spark.createDataFrame(rows, "total decimal(28,2), n long")
    got = [r[0] for r in df.select(mean_cents_to_decimal(F.col("total"), F.col("n"))).collect()]
    for (t, n), g in zip(rows, got):
        if n == 0:
            assert g is None
        else:
            exp = (t / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == exp, (t, n, g)


def test_calendar_helpers_match_python(spark):
    days = [0, 31, 58, 59, -25567, -24856, -24855, 24855, 24856, 19417, 19416, -1, 11000, 40000, None]
    df = spark.createDataFrame([(d,) for d in days], "birth_days int")
    got = df.select(
        birth_month("birth_days"), birth_month_wrap32("birth_days"), age_years("birth_days", "2023-03-01")
    ).collect()
    for d, (m, m32, age) in zip(days, got):
        if d is None:
            assert (m, m32, age) == (None, None, None)
            continue
        assert m == (EPOCH + dt.timedelta(days=d)).month
        s = d * 86400
        w = (s + 2**31) % 2**32 - 2**31
        assert m32 == (EPOCH + dt.timedelta(days=w // 86400)).month
        assert age == int(Fraction(19417 - d) / Fraction(1461, 4) // 1)


def test_wrap32_moves_1900_to_2036(spark):
    df = spark.createDataFrame([(-25567,)], "d int")
    assert df.select(birth_month_wrap32("d")).first()[0] == 2  # 2036-02-07


def test_year_month_is_utc(spark):
    ms = [0, 86_399_999, 86_400_000, -1, 1_136_092_294_786, None]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    got = [r[0] for r in df.select(utc_year_month("ms")).collect()]
    for m, g in zip(ms, got):
        if m is None:
            assert g is None
        else:
            exp = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)).strftime("%Y-%m")
            assert g == exp


LINES = [
    "Don't stop: café, naïve THE the\tthe",
    "abcd 12abc3 x-yz ab",
    "",
    "   ",
    "ﬁne Straße İstanbul",
    "a" * 5000,
]


def _py_words(line: str) -> list[str]:
    return [w for w in re.sub(r"[^a-z ]", "", line.lower()).split(" ") if w]


def _py_trigrams(line: str) -> list[str]:
    out = []
    for run in re.split(r"[^a-z]+", line.lower()):
        out.extend(run[i : i + 3] for i in range(len(run) - 2))
    return out


def test_tokenisers_match_python(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value string")
    rows = df.select(words("value"), letter_trigrams("value")).collect()
    for line, (w, t) in zip(LINES, rows):
        assert [x for x in w if x] == _py_words(line)
        assert t == _py_trigrams(line)
    assert _py_words(LINES[0])[:2] == ["dont", "stop"]
    assert _py_trigrams(LINES[0])[:2] == ["don", "sto"]


def test_calendar_results_ignore_session_time_zone(spark, data_root):
    from troika import jobs

    tables = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                (
                    sorted(map(tuple, jobs.registrations_by_month(spark, tables).fillna("none").collect())),
                    sorted(map(tuple, jobs.birthdays_by_month_wrap32(spark, tables).fillna(0).collect())),
                    sorted(map(tuple, jobs.users_by_age(spark, tables).fillna(-9999).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
