"""Price levels of cities: made-up rows against plain Python, and the accuracy of estimates on the supplied tables."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from troika import jobs
from troika.plans import prices as price_plans
from troika.plans import regional
from troika.sources.tables import load_tables

PRICES = "city_id int, product_id int, price string"


def cents(values):
    return (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_basket_index_equals_the_filled_in_table(spark):
    r = random.Random(3)
    watched = [1, 2, 3, 4, 5, 9]
    rows = [(r.choice((None, *range(8))), r.choice((None, *range(1, 8))), r.choice((f"{r.randint(1, 9999) / 100:.2f}", "7,5", "n/a", None))) for _ in range(400)]
    watchlist = spark.createDataFrame([(p,) for p in watched + [1]], "product_id int")
    cities = spark.createDataFrame([(" North ", 0), ("East", 1)], "city string, city_id int")
    got = regional.city_basket_index(spark.createDataFrame(rows, PRICES), watchlist, cities).collect()

    found = {}
    for city, product, text in rows:
        if product in watched and text not in (None, "n/a"):
            found.setdefault(product, {}).setdefault(city, []).append(Decimal(text.replace(",", ".")))
    usual = {p: cents([v for own in by_city.values() for v in own]) for p, by_city in found.items()}
    costs = {c: sum(cents(found[p][c]) if c in found[p] else usual[p] for p in usual) for c in range(8)}
    mean = sum(costs.values()) / len(costs)
    assert {x["city_id"]: x["basket_cost"] for x in got} == costs
    for x in got:
        assert math.isclose(x["basket_index"], costs[x["city_id"]] / mean, rel_tol=1e-12)
        assert x["rank"] == 1 + sum(c > x["basket_cost"] for c in costs.values())
        assert x["priced_products"] == sum(x["city_id"] in by_city for by_city in found.values())
        assert x["city_name"] == {0: " North ", 1: "East"}.get(x["city_id"])


def test_estimates_beat_the_products_usual_prices(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.1", ("prices", "watchlist"))
    known = (
        price_plans.watchlisted(t["prices"], t["watchlist"])
        .where("value > 0 and city_id is not null")
        .groupBy("city_id", "product_id")
        .agg(F.avg("value").cast("double").alias("price"))
    )
    actual = {(r["city_id"], r["product_id"]): r["price"] for r in known.collect()}
    held_out = {k: p for k, p in actual.items() if (31 * k[0] + k[1]) % 10 == 0}
    logs = {}
    for key in actual.keys() - held_out.keys():
        logs.setdefault(key[1], []).append(math.log(actual[key]))
    usual = {product: sum(x) / len(x) for product, x in logs.items()}

    rows = regional.missing_city_prices(t["prices"], t["watchlist"]).collect()
    found = {(r["city_id"], r["product_id"]): r for r in rows}
    assert len(found) == len(rows)
    assert all(r["estimate"] > 0 and r["held_out"] == ((31 * r["city_id"] + r["product_id"]) % 10 == 0) for r in rows)
    assert all(r["held_out"] or key not in actual for key, r in found.items())
    takes_part = [k for k in held_out if k in found]
    error = sum(abs(math.log(found[k]["estimate"] / held_out[k])) for k in takes_part)
    simple = sum(abs(usual[k[1]] - math.log(held_out[k])) for k in takes_part)
    assert len(takes_part) > 1000
    assert error <= 0.9 * simple


def test_held_out_prices_have_no_influence(spark):
    r = random.Random(1)
    rows = [(c, p, str(r.randint(50, 900))) for c in range(1, 12) for p in range(1, 8) if r.random() < 0.8]
    changed = [(c, p, "99999" if (31 * c + p) % 10 == 0 else text) for c, p, text in rows]
    watchlist = spark.createDataFrame([(p,) for p in range(1, 8)], "product_id int")
    first, second = (
        {(x["city_id"], x["product_id"]): round(x["estimate"], 6) for x in regional.missing_city_prices(spark.createDataFrame(d, PRICES), watchlist).collect()}
        for d in (rows, changed)
    )
    assert first == second
    missing = {(c, p) for c in range(1, 12) for p in range(1, 8)} - {(c, p) for c, p, _ in rows if (31 * c + p) % 10}
    assert set(first) == missing


def test_segments_are_compact(spark, data_root):
    rows = jobs.city_segments(spark, f"{data_root}/sf0.01").collect()
    columns = list(zip(*[(x["basket_index"], x["age_avg"], x["women_share"]) for x in rows]))
    scaled = []
    for column in columns:
        mean = sum(column) / len(column)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in column) / len(column))
        scaled.append([(v - mean) / deviation for v in column])
    points = list(zip(*scaled))
    by_segment = {}
    for row, point in zip(rows, points):
        by_segment.setdefault(row["segment"], []).append(point)
    assert sorted(by_segment) == [1, 2, 3, 4, 5]
    means = {s: [sum(c) / len(c) for c in zip(*members)] for s, members in by_segment.items()}

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    own = [distance(p, means[row["segment"]]) for row, p in zip(rows, points)]
    nearer = sum(min(distance(p, m) for m in means.values()) < d - 1e-9 for p, d in zip(points, own))
    assert nearer <= 0.05 * len(rows)
    assert sum(own) <= 0.6 * sum(distance(p, (0, 0, 0)) for p in points)


def test_correlation_needs_three_cities_and_variation(spark):
    prices = spark.createDataFrame([(c, p, str(c * 10 if p == 1 else 5)) for c in range(1, 5) for p in (1, 2, 3) if p != 3 or c < 3], PRICES)
    watchlist = spark.createDataFrame([(1,), (2,), (3,)], "product_id int")
    city_map = spark.createDataFrame([(100 + c, c) for c in range(1, 5)], "ok_city_id int, rs_city_id int")
    # Ages fall by about ten years from city to city; the fourth city has no known age.
    users = [(i, None if c == 4 else 3653 * c, 2 if i % 2 else 1, 100 + c) for i, c in enumerate((1, 1, 2, 2, 3, 3, 4))]
    demography = spark.createDataFrame(users, "user_id long, birth_days int, gender int, city_id int")
    got = {r["product_id"]: r for r in regional.price_demographics_correlation(prices, watchlist, city_map, demography).collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["cities"] == 3
    assert math.isclose(got[1]["age_corr"], -1.0, abs_tol=1e-9)
    assert got[1]["women_corr"] is None and got[2]["age_corr"] is None
