"""Validation jobs set aside exactly the failing rows, with their reasons."""

import re
from collections import Counter

from troika.plans import prices, quality
from troika.sources.tables import load_tables


def test_rejected_prices_are_the_unreadable_texts(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd", ("prices",))
    rows = t["prices"].collect()

    def readable(text):
        return text is not None and re.fullmatch(r"[+-]?[0-9]+([.,][0-9]+)?", text.strip(" \t\r\n")) is not None

    exp = Counter(
        (r.city_id, r.product_id, r.price)
        for r in rows
        if r.price is not None and r.price.strip(" \t\r\n") != "" and not readable(r.price)
    )
    got = Counter((r.city_id, r.product_id, r.price) for r in prices.rejected_prices(t["prices"]).collect())
    assert got == exp and sum(exp.values()) > 0


def test_demography_quarantine_reasons(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd", ("demography", "city_map", "countries"))
    ok_ids = {r.ok_city_id for r in t["city_map"].collect() if r.ok_city_id is not None}
    country_ids = {r.id for r in t["countries"].collect()}
    exp = Counter()
    for r in t["demography"].collect():
        reasons = []
        if r.birth_days is None:
            reasons.append("null_birth")
        if r.birth_days is not None and (r.birth_days < -25567 or r.birth_days >= 19417):
            reasons.append("odd_birth")
        if r.gender not in (1, 2):
            reasons.append("unknown_gender")
        if r.city_id is None or r.city_id not in ok_ids:
            reasons.append("unmapped_city")
        if r.country_id is None or r.country_id not in country_ids:
            reasons.append("unknown_country")
        if reasons:
            exp[(r.user_id, r.create_date, ",".join(reasons))] += 1
    got = Counter(
        (r.user_id, r.create_date, r.reason)
        for r in quality.demography_quarantine(t["demography"], t["city_map"], t["countries"]).collect()
    )
    assert got == exp
