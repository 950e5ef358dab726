"""Approximate jobs against exact brute-force answers."""

import random
from collections import Counter

from pyspark.sql import functions as F

from troika.operators.sketches import frequent_items
from troika.plans import demographics, prices, text


def test_frequent_items_bounds_hold_on_skewed_data(spark):
    rnd = random.Random(7)
    # One hot item holds a third of the rows; the rest follow a long tail.
    items = ["hot"] * 30000 + [f"w{int(rnd.paretovariate(1.1)) % 5000}" for _ in range(60000)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(8)
    n = len(items)
    exact = Counter(items)
    got = {r.word: r.cnt for r in frequent_items(df, "word", 0.01, 0.005).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.005 * n:
            assert w not in got
    for w, c in got.items():
        assert exact[w] - 0.005 * n <= c <= exact[w]


def _letters(i: int) -> str:
    out = ""
    while True:
        out += chr(ord("a") + i % 26)
        i //= 26
        if i == 0:
            return out


def test_approx_frequent_words(spark):
    # Digits are deleted from words, so the rare words are spelled in letters.
    rows = [("b", i, "the cat the dog a bird rare" + _letters(i)) for i in range(2000)]
    df = spark.createDataFrame(rows, "book string, line_no int, value string")
    got = {r.word: r.cnt for r in text.approx_frequent_words(df).collect()}
    assert set(got) == {"the", "cat", "dog", "a", "bird"}


def test_approx_distinct_within_five_percent(spark):
    rows = [(i % 3, i % 7919) for i in range(40000)]
    df = spark.createDataFrame(rows, "city_id int, user_id long")
    got = {r.city_id: r.distinct_users for r in demographics.approx_distinct_users_per_city(df).collect()}
    for city in range(3):
        exact = len({u for c, u in rows if c == city})
        assert abs(got[city] - exact) <= 0.05 * exact


def test_approx_median_rank_error(spark):
    vals = [(10, f"{v},00") for v in range(1, 1001)] + [(20, "5")] * 3 + [(20, None)]
    df = spark.createDataFrame(vals, "product_id int, price string").withColumn("city_id", F.lit(1))
    watch = spark.createDataFrame([(10,), (20,)], "product_id int")
    got = {r.product_id: r.median_price for r in prices.approx_price_median_per_product(df, watch).collect()}
    assert abs(got[10] - 500) <= 10 and got[20] == 5.0


def test_approx_age_quantiles(spark):
    days = [(19417 - int(365.25 * a) - 1,) for a in range(0, 100)]
    df = spark.createDataFrame(days, "birth_days int")
    got = {r.q: r.age for r in demographics.approx_age_quantiles(df).collect()}
    assert abs(got[0.5] - 49.5) <= 1.5 and abs(got[0.25] - 24.5) <= 1.5 and abs(got[0.75] - 74.5) <= 1.5


def _spark_percentile(sorted_vals, q):
    """The smallest value such that at least q of the values are at or below it (exact form)."""
    n = len(sorted_vals)
    for i, v in enumerate(sorted_vals):
        if (i + 1) >= q * n:
            return v
    return sorted_vals[-1]


def test_price_outliers_match_brute_force(spark):
    from troika.plans.quality import price_outliers

    rnd = random.Random(11)
    rows = []
    for product in (1, 2, 3):
        for i in range(200):
            rows.append((i % 5, product, f"{rnd.randint(90, 110)},{rnd.randint(0, 99):02d}"))
    rows += [(1, 1, "5000"), (2, 2, "1,00"), (3, 3, "n/a"), (4, 4, "99999")]
    df = spark.createDataFrame(rows, "city_id int, product_id int, price string")
    watch = spark.createDataFrame([(1,), (2,), (3,)], "product_id int")
    got = sorted((r.product_id, r.price) for r in price_outliers(df, watch).collect())
    exp = []
    for product in (1, 2, 3):
        vals = []
        for c, p, text in rows:
            if p == product:
                try:
                    vals.append((float(text.replace(",", ".")), text))
                except ValueError:
                    pass
        srt = sorted(v for v, _ in vals)
        q1, q3 = _spark_percentile(srt, 0.25), _spark_percentile(srt, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        exp += [(product, t) for v, t in vals if v < lo or v > hi]
    assert got == sorted(exp)
    assert (1, "5000") in got and (2, "1,00") in got


def test_distinct_words_exact_for_small_vocabularies(spark):
    from troika.plans import text

    rows = [("b", i, " ".join(_letters(j) for j in range(i % 40))) for i in range(300)]
    df = spark.createDataFrame(rows, "book string, line_no int, value string")
    assert text.approx_distinct_words(df).first().distinct_words == 39.0
