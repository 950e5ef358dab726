"""Latest prices, their history, index, forecast and common moves from made-up observations that arrive late, repeated and corrected."""

import math
import os
import random
import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest
from troika.streaming import jobs as streaming

SCHEMA = "obs_id long, city_id int, product_id int, price_day int, price string"


def observations(seed, count):
    r = random.Random(seed)
    rows = []
    for i in range(count):
        price = r.choice((f"{r.randint(1, 400)},{r.randint(10, 99)}", f" {r.randint(1, 5)} ", "n/a", None))
        rows.append((i, r.choice((None, 1, 1, 1, 2, 3)), r.choice((None, 7, 8)), r.choice((None, *range(40))), price))
        if r.random() < 0.1:
            rows.append(r.choice(rows))
    return rows


def usable(rows):
    """(city, product): [(day, number, price)] of the rows that count."""
    found = {}
    for number, city, product, day, text in rows:
        if None not in (city, product, day) and text not in (None, "n/a"):
            found.setdefault((city, product), []).append((day, number, Decimal(text.strip().replace(",", ".")).quantize(Decimal("0.01"))))
    return found


def test_latest_prices_do_not_depend_on_arrival(spark, work_dir):
    rows = observations(5, 300)
    want = {key: (max(seen)[0], max(seen)[2]) for key, seen in usable(rows).items()}
    for order in range(3):
        random.Random(order).shuffle(rows)
        source, state = os.path.join(work_dir, f"in{order}"), os.path.join(work_dir, f"state{order}")
        cut = 100 * order
        # The job stops after the first part and is started anew for the second.
        for part in (rows[:cut], rows[cut:]):
            if part:
                spark.createDataFrame(part, SCHEMA).repartition(4).write.mode("append").parquet(source)
                table = streaming.latest_prices(spark, source, state, files_per_batch=2, compact_every=2)
        assert {(r["city_id"], r["product_id"]): (r["price_day"], r["price"]) for r in table.collect()} == want


def test_no_observations_give_an_empty_table(spark, work_dir):
    source = os.path.join(work_dir, "in")
    spark.createDataFrame([], SCHEMA).write.parquet(source)
    assert streaming.latest_prices(spark, source, os.path.join(work_dir, "state")).count() == 0


def month_of(day):
    d = date(1970, 1, 1) + timedelta(days=day)
    return d.year * 12 + d.month - 1


def last_monthly(rows):
    """(city, product): {month: price} of the last price above 0 in each month."""
    return {
        key: {month_of(day): float(price) for day, _, price in sorted(seen) if price > 0} for key, seen in usable(rows).items()
    }
