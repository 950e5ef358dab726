"""Shop product and price list jobs.

Products are unique by id; prices may repeat an id or name an unknown one.
Per-product aggregates are computed on the price side before joining, and
join sizes are counted from per-key counts rather than by building the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.functions.text import strip_ws
from troika.operators.relational import union_tagged
from troika.sources.files import fixed_decimals


def price_list(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner join of products and prices: one row per matching (product row, price row) pair."""
    return products.select("product_id", "description").join(prices.select("product_id", "price"), "product_id")


def first_price_join(products: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per product in both tables: its smallest description and its lowest price."""
    names = products.groupBy("product_id").agg(F.min("description").alias("description"))
    lowest = prices.groupBy("product_id").agg(F.min("price").alias("price"))
    return names.join(lowest, "product_id").select("product_id", "description", "price")


def tagged_union(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Product names and prices as one ``key, tag, value`` record set; malformed records dropped."""
    names = products.select(
        F.col("product_id").cast("string").alias("key"), strip_ws("description").alias("value")
    )
    amounts = prices.select(F.col("product_id").cast("string").alias("key"), fixed_decimals("price").alias("value"))
    stacked = union_tagged([("name", names), ("price", amounts)])
    good = F.col("key").isNotNull() & F.col("value").isNotNull() & (F.length("value") > 0)
    return stacked.where(good).select("key", "tag", "value")


def smallest_two_ids(products: DataFrame):
    """The two smallest product ids, as scalar subquery columns."""
    first = products.agg(F.min("product_id")).scalar()
    second = products.where(F.col("product_id") > first).agg(F.min("product_id")).scalar()
    return first, second


def filtered_count(products: DataFrame, prices: DataFrame, id_a=None, id_b=None) -> DataFrame:
    """Rows of the product/price join whose id is ``id_a`` or ``id_b`` (default: the two smallest ids)."""
    if id_a is None or id_b is None:
        a, b = smallest_two_ids(products)
    else:
        a, b = F.lit(id_a).cast("long"), F.lit(id_b).cast("long")
    hit = (F.col("product_id") == a) | (F.col("product_id") == b)
    matched = _pair_count(products.where(hit), prices.where(hit))
    return matched.select(a.alias("id_a"), b.alias("id_b"), F.col("pairs").alias("matched_rows"))


def _pair_count(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row ``pairs``: the size of the inner join on non-NULL product_id, from per-key counts."""
    lc = left.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_l"))
    rc = right.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, "product_id").agg(
        F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("long").alias("pairs")
    )


def join_row_counts(products: DataFrame, prices: DataFrame) -> DataFrame:
    """One row: product rows, price rows and inner-join rows."""
    n_prices = prices.agg(F.count(F.lit(1))).scalar()
    n_pairs = _pair_count(products, prices).scalar()
    return products.agg(F.count(F.lit(1)).alias("product_rows")).select(
        "product_rows", n_prices.alias("price_rows"), n_pairs.alias("joined_rows")
    )


def normalised(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Joined rows with lower- and upper-cased descriptions and the price in hundreds."""
    joined = price_list(products, prices)
    return joined.select(
        "product_id",
        F.lower("description").alias("description_lower"),
        F.upper("description").alias("description_upper"),
        (F.col("price") / F.lit(100.0)).alias("price_hundreds"),
    )


def price_summary(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Per product with prices: number of prices, cheapest, dearest and mean, with its description."""
    stats = prices.groupBy("product_id").agg(
        F.count("price").alias("price_cnt"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    return products.select("product_id", "description").join(stats, "product_id")
