"""Price levels of cities, and how prices go with the people who live there.

All jobs start from one row per city and product (``city_product_stats``), so the
price rows are read once and only small aggregates are joined.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troika.functions.dates import DEFAULT_AS_OF
from troika.functions.numeric import mean_cents_to_decimal
from troika.operators.relational import is_small
from troika.plans.demographics import city_user_stats, demographics_by_price_city
from troika.plans.prices import city_product_stats, watchlisted
from troika.session import materialize


def _city_prices(stats: DataFrame) -> DataFrame:
    """``city_id, product_id, price``: mean price of each product in each city that prices it, to the cent."""
    own = stats.where("city_id is not null and valued > 0")
    return own.select("city_id", "product_id", mean_cents_to_decimal(F.col("total"), F.col("valued")).alias("price"))


def city_basket_index(prices: DataFrame, watchlist: DataFrame, cities: DataFrame) -> DataFrame:
    """Cost of one unit of every watchlisted product in each city, relative to the mean over cities.

    Where a city doesn't price a product, the product's mean over all prices
    stands in. So every basket costs the sum of these means plus the differences
    of the city's own prices, and the table of all cities and products is never made.
    """
    stats = materialize(city_product_stats(prices, watchlist))
    means = (
        stats.where("valued > 0")
        .groupBy("product_id")
        .agg(mean_cents_to_decimal(F.sum("total"), F.sum("valued")).alias("usual"))
    )
    own = _city_prices(stats).join(means, "product_id").groupBy("city_id").agg(
        F.count("*").alias("priced_products"), F.sum(F.col("price") - F.col("usual")).alias("difference")
    )
    basket = means.agg(F.sum("usual")).scalar()
    # One row per city from here on.
    costs = own.select("city_id", "priced_products", (F.col("difference") + basket).cast("decimal(18,2)").alias("basket_cost"))
    ranked = costs.select(
        F.rank().over(Window.orderBy(F.desc("basket_cost"))).alias("rank"),
        "*",
        (F.col("basket_cost").cast("double") / F.avg(F.col("basket_cost").cast("double")).over(Window.partitionBy())).alias("basket_index"),
    )
    names = cities.select("city_id", F.col("city").alias("city_name")).distinct()
    return ranked.join(names, "city_id", "left").select(
        "rank", "city_id", "city_name", "priced_products", "basket_cost", "basket_index"
    )


def price_demographics_correlation(
    prices: DataFrame,
    watchlist: DataFrame,
    city_map: DataFrame,
    demography: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    min_cities: int = 3,
) -> DataFrame:
    """Pearson's correlation, over cities, of each watchlisted product's price with the users' mean age and women's share.

    A city counts if it prices the product and has a user of known age; products
    with fewer than ``min_cities`` such cities are left out.
    """
    pairs = city_map.select(F.col("ok_city_id").alias("city_id"), "rs_city_id").distinct()
    people = (
        city_user_stats(demography, as_of)
        .join(pairs, "city_id")
        .groupBy(F.col("rs_city_id").alias("city_id"))
        .agg(
            (F.sum("age_sum") / F.nullif(F.sum("age_n"), F.lit(0))).alias("age"),
            (F.sum("women_cnt") / F.sum("user_cnt")).alias("women"),
        )
        .where("age is not null")
    )
    both = _city_prices(city_product_stats(prices, watchlist)).withColumn("price", F.col("price").cast("double")).join(people, "city_id")

    def correlation(column: str):
        varies = (F.min(column) < F.max(column)) & (F.min("price") < F.max("price"))
        spread = F.nullif(F.stddev_pop("price") * F.stddev_pop(column), F.lit(0.0))
        return F.when(varies, F.covar_pop("price", column) / spread)

    found = both.groupBy("product_id").agg(
        F.count("*").alias("cities"), correlation("age").alias("age_corr"), correlation("women").alias("women_corr")
    )
    return found.where(F.col("cities") >= min_cities)


def city_segments(
    prices: DataFrame,
    watchlist: DataFrame,
    cities: DataFrame,
    city_map: DataFrame,
    demography: DataFrame,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cities grouped by k-means into ``segments`` alike in price level, mean age and share of women.

    Each measure is scaled to mean 0 and deviation 1 first. A start that leaves
    segments empty is tried again, unless there are too few different cities.
    """
    levels = city_basket_index(prices, watchlist, cities).select("city_id", "basket_index")
    people = demographics_by_price_city(demography, city_map, cities).where("age_avg is not null").select(
        F.col("rs_city_id").alias("city_id"), "age_avg", (F.col("women_cnt") / F.col("user_cnt")).alias("women_share")
    ).distinct()
    measures = ["basket_index", "age_avg", "women_share"]
    rows = materialize(levels.join(people, "city_id"))
    if rows.isEmpty():
        return rows.select("city_id", F.lit(1).alias("segment"), *measures)
    joined = VectorAssembler(inputCols=measures, outputCol="measures").transform(rows)
    scaled = StandardScaler(inputCol="measures", outputCol="features", withMean=True).fit(joined).transform(joined)
    wanted = min(segments, rows.select(*measures).distinct().count())
    for attempt in range(10):
        model = KMeans(k=segments, seed=seed + attempt, maxIter=100, initSteps=5, predictionCol="nearest").fit(scaled)
        if sum(size > 0 for size in model.summary.clusterSizes) >= wanted:
            break
    return model.transform(scaled).select("city_id", (F.col("nearest") + 1).alias("segment"), *measures)


def missing_city_prices(prices: DataFrame, watchlist: DataFrame, rounds: int = 3, doubt: float = 2.0) -> DataFrame:
    """Estimated prices of watchlisted products in the cities that don't report them.

    A price is taken as a product's usual price times a city's level. Both are
    fitted in turn to the logarithms of the known prices; ``doubt`` counts as so
    many products at the general level, so that few prices don't decide a city's.
    Every tenth combination of city and product is held out to measure the
    error: its prices have no part in the fit, and it is estimated as well.
    """
    cells = materialize(
        watchlisted(prices, watchlist)
        .where("value > 0 and city_id is not null")
        .groupBy("city_id", "product_id")
        .agg(F.log(F.avg("value").cast("double")).alias("height"))
    )
    held_out = (F.col("city_id").cast("long") * 31 + F.col("product_id")) % 10 == 0
    known = cells.where(~held_out)
    products = known.groupBy("product_id").agg(F.avg("height").alias("usual"))
    for _ in range(rounds):
        cities = materialize(
            known.join(products, "product_id")
            .groupBy("city_id")
            .agg((F.sum(F.col("height") - F.col("usual")) / (F.count("*") + F.lit(doubt))).alias("level"))
        )
        products = materialize(known.join(cities, "city_id").groupBy("product_id").agg(F.avg(F.col("height") - F.col("level")).alias("usual")))
    # Every combination is wanted here; the products are no more than the watchlist has.
    small = is_small(watchlist.select("product_id"))
    grid = cities.crossJoin(F.broadcast(products) if small else products)
    return (
        grid.join(cells, ["city_id", "product_id"], "left")
        .where(held_out | F.col("height").isNull())
        .select("city_id", "product_id", held_out.alias("held_out"), F.exp(F.col("usual") + F.col("level")).alias("estimate"))
    )
