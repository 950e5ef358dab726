"""Randomized comparisons of column expressions with plain-Python versions (fixed seeds)."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction

from pyspark.sql import functions as F

from troika.functions import letter_trigrams, mean_cents_to_decimal, parse_price, ratio_half_away, words


def _half_away(q: Fraction, places: int) -> Fraction:
    scaled = abs(q) * 10**places
    units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return Fraction(units if q >= 0 else -units, 10**places)


def test_ratio_rounding_on_random_pairs(spark):
    rnd = random.Random(1)
    pairs = [(rnd.randint(-10**12, 10**12), rnd.choice([1, 2, 3, 7, 8, 200, 400, 3333, rnd.randint(1, 10**9)])) for _ in range(3000)]
    pairs += [(k * d + d // 2, d) for k, d in ((3, 200), (-3, 200), (0, 8), (5, 40))]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_away(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        assert g == float(_half_away(Fraction(n, d), 2)), (n, d, g)


def test_mean_cents_on_random_sums(spark):
    rnd = random.Random(2)
    rows = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 5000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "total decimal(28,2), n long")
    got = [r[0] for r in df.select(mean_cents_to_decimal(F.col("total"), F.col("n"))).collect()]
    for (t, n), g in zip(rows, got):
        exact = Fraction(t) / n
        assert g == Decimal(_half_away(exact, 2).numerator) / _half_away(exact, 2).denominator, (t, n, g)


def _py_price(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", t):
        return None
    try:
        return Decimal(t.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def test_price_parser_on_random_text(spark):
    rnd = random.Random(3)
    alphabet = "0123456789" * 3 + ",. -+\tao"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(4000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [r[0] for r in df.select(parse_price("price")).collect()]
    for t, g in zip(texts, got):
        assert g == _py_price(t), (t, g)


def test_tokenisers_on_random_text(spark):
    rnd = random.Random(4)
    alphabet = "abcxyzABC '-\t0é"
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(words("value"), letter_trigrams("value")).collect()
    for line, (w, t) in zip(lines, rows):
        assert [x for x in w if x] == [x for x in re.sub(r"[^a-z ]", "", line.lower()).split(" ") if x]
        runs = re.split(r"[^a-z]+", line.lower())
        assert t == [r[i : i + 3] for r in runs for i in range(len(r) - 2)]


def test_extremes_and_pairs_on_random_groups(spark):
    from troika.operators.relational import group_extremes, pair_extremes

    rnd = random.Random(5)
    rows = [(rnd.randint(1, 30), rnd.randint(1, 12), rnd.choice([None, *range(1, 8)])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, item int, v int")
    got = sorted(tuple(r) for r in pair_extremes(group_extremes(df, "g", "item", "v"), "g", "item", "lo", "hi").collect())
    exp = []
    for g in sorted({r[0] for r in rows}):
        vals = [(item, v) for gg, item, v in rows if gg == g and v is not None]
        if not vals:
            continue
        mn, mx = min(v for _, v in vals), max(v for _, v in vals)
        lows = sorted({i for i, v in vals if v == mn})
        highs = sorted({i for i, v in vals if v == mx})
        exp += [(g, lo, hi, mx - mn) for lo in lows for hi in highs]
    assert got == sorted(exp)


def test_top_n_per_group_on_random_rows(spark):
    from troika.operators.relational import top_n_per_group

    rnd = random.Random(6)
    rows = [(rnd.randint(1, 20), rnd.randint(0, 50), f"k{rnd.randint(0, 999):03d}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, cnt int, k string")
    got = sorted(
        (r.g, r.rank, r.cnt, r.k)
        for r in top_n_per_group(df, ["g"], [F.col("cnt").desc(), F.col("k")], 3).collect()
    )
    exp = []
    for g in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        exp += [(g, i + 1, c, k) for i, (_, c, k) in enumerate(ranked)]
    assert got == sorted(exp)


def test_first_match_join_on_random_rows(spark):
    from troika.operators.relational import first_match_join

    rnd = random.Random(7)
    left = [(rnd.randint(1, 50), f"n{rnd.randint(0, 99):02d}") for _ in range(300)]
    right = [(rnd.randint(1, 60), rnd.randint(1, 10**6) / 100) for _ in range(400)]
    lf = spark.createDataFrame(left, "id int, name string")
    rf = spark.createDataFrame(right, "id int, price double")
    got = sorted(tuple(r) for r in first_match_join(lf, rf, "id", [F.col("name")], [F.col("price")]).collect())
    exp = []
    for key in sorted({k for k, _ in left} & {k for k, _ in right}):
        exp.append((key, min(n for k, n in left if k == key), min(p for k, p in right if k == key)))
    assert got == exp
