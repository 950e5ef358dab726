"""Consumer price statistics.

Price rows are large and skewed (one city holds a big share of them); the
dimensions (watchlist, cities, products, city map) are small. Every job here
restricts the facts by broadcast semi-joins, aggregates with map-side partial
aggregation before any shuffle, and joins aggregated results back only when
their size is bounded by a checked dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.functions.numeric import mean_cents_to_decimal
from troika.functions.prices import parse_price, price_is_missing
from troika.operators.relational import extreme_items, group_extremes, is_small, pair_extremes, restrict_to, top_n


def priced(prices: DataFrame) -> DataFrame:
    """Price rows with their parsed ``value`` (decimal(18,2), NULL when unreadable).

    Raw text is parsed; an already typed (staged) decimal price is taken as it is.
    """
    typed = dict(prices.dtypes).get("price", "").startswith("decimal")
    value = F.col("price").cast("decimal(18,2)") if typed else parse_price("price")
    return prices.select("city_id", "product_id", value.alias("value"))


def watchlisted(prices: DataFrame, watchlist: DataFrame, small: bool | None = None) -> DataFrame:
    """Parsed price rows of watchlisted products; repeated watchlist ids count once.

    The integer key filter runs first, so only watchlisted rows are parsed.
    """
    ids = watchlist.select("product_id")
    return priced(restrict_to(prices, ids, "product_id", keys_small=small))


def _mean_price(total: str = "_total", count: str = "_n"):
    return mean_cents_to_decimal(F.col(total), F.col(count))


def product_price_stats(values: DataFrame) -> DataFrame:
    """``product_id, min_price, max_price, price_avg`` over parsed price rows, one row per product.

    Statistics ignore NULL values and are NULL when a product has none; the
    mean is exact and rounded to cents, halves away from zero.
    """
    agg = values.groupBy("product_id").agg(
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.sum("value").alias("_total"),
        F.count("value").alias("_n"),
    )
    return agg.select("product_id", "min_price", "max_price", _mean_price().alias("price_avg"))


def price_stat(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Report price_stat: min, max and mean price of each watchlisted product that has price rows."""
    return product_price_stats(watchlisted(prices, watchlist))


def city_product_stats(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``city_id, product_id, min_price, max_price, total, valued`` of the watchlisted prices.

    One row per city and product, NULL cities included, from one pass over the
    prices. The reports need nothing else of them.
    """
    return watchlisted(prices, watchlist).groupBy("city_id", "product_id").agg(
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.sum("value").alias("total"),
        F.count("value").alias("valued"),
    )


def price_stat_of(stats: DataFrame) -> DataFrame:
    """Report price_stat from ``city_product_stats``."""
    agg = stats.groupBy("product_id").agg(
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("total").alias("_total"),
        F.sum("valued").alias("_n"),
    )
    return agg.select("product_id", "min_price", "max_price", _mean_price().alias("price_avg"))


def cities_above_average(stats: DataFrame, city_map: DataFrame) -> DataFrame:
    """``ok_city_id, rs_city_id`` of the cities with a price above its product's mean, from ``city_product_stats``.

    A city has such a price if its highest one for the product is above the mean.
    """
    means = price_stat_of(stats).select("product_id", "price_avg")
    above = stats.where("city_id is not null").join(means, "product_id").where("max_price > price_avg")
    pairs = city_map.select("ok_city_id", "rs_city_id").distinct()
    return pairs.join(above.select(F.col("city_id").alias("rs_city_id")), "rs_city_id", "left_semi").select("ok_city_id", "rs_city_id")


def above_average_city_counts(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``city_id, product_cnt``: price rows above their product's rounded mean, per price-side city.

    The per-product means are bounded by the watchlist (checked small), so
    they are broadcast back to the price rows instead of shuffling the rows
    by product.
    """
    small = is_small(watchlist.select("product_id"))
    values = watchlisted(prices, watchlist, small=small)
    means = product_price_stats(values).select("product_id", "price_avg")
    means = F.broadcast(means) if small else means
    above = (
        values.where(F.col("city_id").isNotNull() & F.col("value").isNotNull())
        .join(means, "product_id")
        .where(F.col("value") > F.col("price_avg"))
    )
    return above.groupBy("city_id").agg(F.count(F.lit(1)).alias("product_cnt"))


def above_average_cities(prices: DataFrame, watchlist: DataFrame, city_map: DataFrame) -> DataFrame:
    """User-side cities whose mapped price-side city has a watchlisted price above its product's mean.

    One row per distinct city_map pair (ok_city_id, rs_city_id) whose rs city
    has at least one such price row, with the number of those rows.
    """
    pairs = city_map.select("ok_city_id", "rs_city_id").distinct()
    pairs = F.broadcast(pairs) if is_small(pairs) else pairs
    counts = above_average_city_counts(prices, watchlist)
    return pairs.join(counts, pairs["rs_city_id"] == counts["city_id"]).select(
        "ok_city_id", "rs_city_id", "product_cnt"
    )


def product_price_stat_all(prices: DataFrame) -> DataFrame:
    """Price statistics of every product over all its rows, watchlisted or not."""
    values = priced(prices).where(F.col("product_id").isNotNull())
    agg = values.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.sum("value").alias("_total"),
        F.count("value").alias("_n"),
    )
    return agg.select(
        "product_id", "price_rows", "min_price", "max_price", _mean_price().alias("price_avg")
    )


def city_product_mean_price(prices: DataFrame) -> DataFrame:
    """One mean price per (city, product) over its readable observations."""
    values = priced(prices).where(
        F.col("city_id").isNotNull() & F.col("product_id").isNotNull() & F.col("value").isNotNull()
    )
    agg = values.groupBy("city_id", "product_id").agg(
        F.count(F.lit(1)).alias("obs"), F.sum("value").alias("_total"), F.count("value").alias("_n")
    )
    return agg.select("city_id", "product_id", "obs", _mean_price().alias("mean_price"))


def _city_watch_values(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    return watchlisted(prices, watchlist).where(F.col("city_id").isNotNull() & F.col("value").isNotNull())


def city_price_range(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Cheapest and dearest watchlisted price, and the number of such rows, per price-side city."""
    return _city_watch_values(prices, watchlist).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
    )


def city_extreme_products(stats: DataFrame) -> DataFrame:
    """Per price-side city, its cheapest and dearest watchlisted products (ids), ties kept, from ``city_product_stats``."""
    priced_here = stats.where("city_id is not null and valued > 0")
    return extreme_items(priced_here, "city_id", "product_id", "min_price", "max_price")


def city_price_extremes_all(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every (cheapest, dearest) watchlisted product pair of each city, with the price gap."""
    ext = city_extreme_products(city_product_stats(prices, watchlist))
    pairs = pair_extremes(ext, "city_id", "product_id", "cheapest_product_id", "most_expensive_product_id")
    return pairs.select(
        "city_id",
        "cheapest_product_id",
        "most_expensive_product_id",
        F.col("value_gap").cast("decimal(18,2)").alias("price_difference"),
    )


def city_price_gap_top10(prices: DataFrame, watchlist: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """The n price-side cities with the widest watchlisted price gap, named when listed."""
    gaps = _city_watch_values(prices, watchlist).groupBy("city_id").agg(
        (F.max("value") - F.min("value")).cast("decimal(18,2)").alias("price_difference")
    )
    top = top_n(gaps, [F.col("price_difference").desc(), F.col("city_id").asc()], n)
    names = cities.select("city_id", F.col("city").alias("city_name")).distinct()
    return top.join(names, "city_id", "left").select(
        "rank", "city_id", "city_name", "price_difference"
    )


def above_mean_rows_per_product(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlisted product with a mean, how many of its rows lie strictly above the rounded mean."""
    small = is_small(watchlist.select("product_id"))
    values = watchlisted(prices, watchlist, small=small)
    means = product_price_stats(values).where(F.col("price_avg").isNotNull()).select("product_id", "price_avg")
    means = F.broadcast(means) if small else means
    return (
        values.join(means, "product_id")
        .groupBy("product_id", "price_avg")
        .agg(F.count_if(F.col("value") > F.col("price_avg")).alias("above_cnt"))
    )


def price_rows_per_city(prices: DataFrame) -> DataFrame:
    """All price rows and readable ones, per city (NULL city its own row)."""
    return priced(prices).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("price_rows"), F.count("value").alias("valued_rows")
    )


def distinct_price_rows(prices: DataFrame) -> DataFrame:
    """Price rows with exact repeats removed, raw text compared as stored."""
    return prices.select("city_id", "product_id", "price").distinct()


def prices_by_city_name(prices: DataFrame, watchlist: DataFrame, cities: DataFrame) -> DataFrame:
    """Watchlisted price rows and their mean, per listed price-side city.

    Rows are counted per city first and names joined afterwards, so the join
    touches one row per city instead of every price row.
    """
    values = watchlisted(prices, watchlist).where(F.col("city_id").isNotNull())
    per_city = values.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("price_rows"), F.sum("value").alias("_total"), F.count("value").alias("_n")
    )
    names = cities.select("city_id", F.col("city").alias("city_name")).distinct()
    names = F.broadcast(names) if is_small(names) else names
    return per_city.join(names, "city_id").select(
        "city_id", "city_name", "price_rows", _mean_price().alias("price_avg")
    )


def watchlist_price_coverage(watchlist: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """For each watchlisted product: named or not, readable price rows and distinct cities pricing it."""
    ids = watchlist.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    small = is_small(ids)
    values = priced(restrict_to(prices, ids, "product_id", keys_small=small)).where(F.col("value").isNotNull())
    # (product, city) first: a partial aggregate that also makes the distinct count cheap.
    per_city = values.groupBy("product_id", "city_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_product = per_city.groupBy("product_id").agg(
        F.sum("_rows").alias("price_rows"), F.count("city_id").alias("cities")
    )
    named_ids = products.select("product_id").distinct().withColumn("named", F.lit(True))
    return (
        ids.join(per_product, "product_id", "left")
        .join(named_ids, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("named", F.lit(False)).alias("named"),
            F.coalesce("price_rows", F.lit(0)).cast("long").alias("price_rows"),
            F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        )
    )


def product_price_spread_top10(
    prices: DataFrame, watchlist: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """The n watchlisted products with the widest price spread, with their smallest name."""
    values = watchlisted(prices, watchlist).where(F.col("value").isNotNull())
    spread = values.groupBy("product_id").agg(
        (F.max("value") - F.min("value")).cast("decimal(18,2)").alias("spread")
    )
    top = top_n(spread, [F.col("spread").desc(), F.col("product_id").asc()], n)
    names = products.groupBy("product_id").agg(F.min("product").alias("product_name"))
    return top.join(names, "product_id", "left").select("rank", "product_id", "product_name", "spread")


def rejected_prices(prices: DataFrame) -> DataFrame:
    """Price rows whose text is present but unreadable, with the raw text and a reason."""
    return prices.where(~price_is_missing("price") & parse_price("price").isNull()).select(
        "city_id", "product_id", "price", F.lit("unreadable price").alias("reason")
    )


def price_parse_quality(prices: DataFrame) -> DataFrame:
    """Per city: rows whose price parses, is missing (NULL or blank) or is rejected."""
    flags = prices.select(
        "city_id",
        parse_price("price").isNotNull().alias("_ok"),
        price_is_missing("price").alias("_missing"),
    )
    agg = flags.groupBy("city_id").agg(
        F.count_if("_ok").alias("parsed"),
        F.count_if("_missing").alias("missing"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "city_id", "parsed", "missing", (F.col("_rows") - F.col("parsed") - F.col("missing")).alias("rejected")
    )


def approx_price_median_per_product(
    prices: DataFrame, watchlist: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median price of each watchlisted product with readable prices.

    ``percentile_approx`` keeps a bounded quantile summary per product and
    merges the partial summaries, so a popular product never gathers its
    rows in one place; the rank error is at most n / ``accuracy``.
    """
    values = watchlisted(prices, watchlist).where(F.col("value").isNotNull())
    return values.groupBy("product_id").agg(
        F.percentile_approx(F.col("value").cast("double"), 0.5, accuracy).alias("median_price")
    )


def city_price_level(prices: DataFrame, watchlist: DataFrame, places: int = 4) -> DataFrame:
    """How expensive each price-side city is, over the watchlisted products it prices.

    For every (city, product) the mean readable price is divided by the
    product's mean over all cities; ``price_level`` is the
    average of those ratios over the city's products, rounded to ``places``
    decimals (1.0 is the national level, 1.1 ten percent dearer). Only
    aggregates are joined: one row per (city, product) meets one row per
    product, broadcast because products are bounded by the watchlist.
    """
    small = is_small(watchlist.select("product_id"))
    values = watchlisted(prices, watchlist, small=small).where(
        F.col("city_id").isNotNull() & F.col("value").isNotNull()
    )
    per_city = values.groupBy("city_id", "product_id").agg(
        F.sum("value").alias("_city_total"), F.count(F.lit(1)).alias("_city_n")
    )
    per_product = per_city.groupBy("product_id").agg(
        F.sum("_city_total").alias("_total"), F.sum("_city_n").alias("_n")
    )
    per_product = F.broadcast(per_product) if small else per_product
    ratio = (F.col("_city_total") * F.col("_n")).cast("double") / (F.col("_total") * F.col("_city_n")).cast("double")
    joined = per_city.join(per_product, "product_id").where(F.col("_total") != 0)
    return joined.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.round(F.avg(ratio), places).alias("price_level"),
    )
