"""Validation of raw inputs: summary counts, with failing rows set aside.

Each check is a column expression over one row plus lookups in small
dimensions, so a whole table is validated in one aggregation pass; the
failing rows, with their reasons, go to a quarantine dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.functions.dates import day_number
from troika.functions.prices import parse_price
from troika.operators.relational import is_small
from troika.plans.demographics import DEMOGRAPHY_COLUMNS

# Plausible birth days: from 1900-01-01 (day -25567) up to, not including, the as-of date.
EARLIEST_BIRTH_DAY = -25567


def _flagged_demography(demography: DataFrame, city_map: DataFrame, countries: DataFrame, as_of: str) -> DataFrame:
    ok_ids = city_map.select(F.col("ok_city_id").alias("city_id")).where(F.col("city_id").isNotNull()).distinct()
    ok_ids = ok_ids.withColumn("_mapped", F.lit(True))
    country_ids = countries.select(F.col("id").alias("country_id")).distinct().withColumn("_listed", F.lit(True))
    ok_side = F.broadcast(ok_ids) if is_small(ok_ids) else ok_ids
    country_side = F.broadcast(country_ids) if is_small(country_ids) else country_ids
    rows = demography.select(*DEMOGRAPHY_COLUMNS).join(ok_side, "city_id", "left").join(country_side, "country_id", "left")
    last = day_number(as_of)
    bd = F.col("birth_days")
    return rows.select(
        *DEMOGRAPHY_COLUMNS,
        bd.isNull().alias("null_birth"),
        ((bd < EARLIEST_BIRTH_DAY) | (bd >= last)).alias("odd_birth"),
        (F.col("gender").isNull() | ~F.col("gender").isin(1, 2)).alias("unknown_gender"),
        F.col("_mapped").isNull().alias("unmapped_city"),
        F.col("_listed").isNull().alias("unknown_country"),
    )


CHECKS = ("null_birth", "odd_birth", "unknown_gender", "unmapped_city", "unknown_country")


def demography_quality(
    demography: DataFrame, city_map: DataFrame, countries: DataFrame, as_of: str = "2023-03-01"
) -> DataFrame:
    """One row of data-quality counts over all demography rows.

    Exact repeats and repeated ids come from two aggregation levels: rows
    grouped by all columns (copies per distinct row), then distinct rows
    grouped by user_id. No row is compared with another outside its group.
    """
    flagged = _flagged_demography(demography, city_map, countries, as_of)
    per_row = flagged.groupBy(*DEMOGRAPHY_COLUMNS, *CHECKS).agg(F.count(F.lit(1)).alias("_copies"))
    per_user = per_row.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum("_copies").alias("_rows"),
        *[F.sum(F.when(F.col(c), F.col("_copies")).otherwise(0)).alias(c) for c in CHECKS],
    )
    total = per_user.agg(
        F.sum("_rows").alias("row_cnt"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("exact_repeats"),
        F.count_if(F.col("_distinct_rows") >= 2).alias("repeated_ids"),
        *[F.sum(c).alias(c) for c in CHECKS],
    )
    cols = ["row_cnt", "exact_repeats", "repeated_ids", *CHECKS]
    return total.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def demography_quarantine(
    demography: DataFrame, city_map: DataFrame, countries: DataFrame, as_of: str = "2023-03-01"
) -> DataFrame:
    """Demography rows failing any check, with a comma-separated ``reason``."""
    flagged = _flagged_demography(demography, city_map, countries, as_of)
    reasons = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in CHECKS])
    failing = F.lit(False)
    for c in CHECKS:
        failing = failing | F.col(c)
    return flagged.where(failing).select(*DEMOGRAPHY_COLUMNS, reasons.alias("reason"))


def city_map_conflicts(city_map: DataFrame, cities: DataFrame) -> DataFrame:
    """User-side cities mapped to several price-side cities or to ids missing from the city list."""
    pairs = city_map.select("ok_city_id", "rs_city_id").where(
        F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull()
    ).distinct()
    listed = cities.select(F.col("city_id").alias("rs_city_id")).distinct().withColumn("_listed", F.lit(True))
    listed = F.broadcast(listed) if is_small(listed) else listed
    per_ok = (
        pairs.join(listed, "rs_city_id", "left")
        .groupBy("ok_city_id")
        .agg(F.count(F.lit(1)).alias("rs_ids"), F.count_if(F.col("_listed").isNull()).alias("missing_ids"))
    )
    return per_ok.where((F.col("rs_ids") >= 2) | (F.col("missing_ids") >= 1))


def product_name_conflicts(products: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Product ids with two or more distinct names, and whether each is watchlisted."""
    names = products.select("product_id", "product").where(F.col("product_id").isNotNull()).distinct()
    multi = names.groupBy("product_id").agg(F.count("product").alias("names")).where(F.col("names") >= 2)
    listed = watchlist.select("product_id").distinct().withColumn("_listed", F.lit(True))
    return multi.join(listed, "product_id", "left").select(
        "product_id", "names", F.coalesce("_listed", F.lit(False)).alias("watchlisted")
    )



def price_outliers(prices: DataFrame, watchlist: DataFrame, whisker: float = 1.5, accuracy: int = 1_000) -> DataFrame:
    """Watchlisted price rows far outside their product's interquartile range.

    Per product, the first and third quartiles of the readable values come
    from ``percentile_approx`` (a mergeable summary, so a popular product's
    rows are never gathered in one place); a row is an outlier when its
    value lies below ``q1 - whisker * (q3 - q1)`` or above
    ``q3 + whisker * (q3 - q1)``. The per-product fences are bounded by the
    watchlist and broadcast back to the rows. Columns: the row as stored,
    its parsed value and the two fences.
    """
    ids = watchlist.select("product_id")
    small = is_small(ids)
    # The integer key filter runs first, so only watchlisted rows are parsed.
    rows = prices.select("city_id", "product_id", "price").join(F.broadcast(ids) if small else ids, "product_id", "left_semi")
    rows = rows.select("city_id", "product_id", "price", parse_price("price").alias("value")).where(
        F.col("value").isNotNull()
    )
    quartiles = rows.groupBy("product_id").agg(
        F.percentile_approx(F.col("value").cast("double"), [0.25, 0.75], accuracy).alias("_q")
    )
    spread = F.get(F.col("_q"), 1) - F.get(F.col("_q"), 0)
    fences = quartiles.select(
        "product_id",
        (F.get(F.col("_q"), 0) - F.lit(whisker) * spread).alias("low_fence"),
        (F.get(F.col("_q"), 1) + F.lit(whisker) * spread).alias("high_fence"),
    )
    fences = F.broadcast(fences) if small else fences
    value = F.col("value").cast("double")
    return rows.join(fences, "product_id").where((value < F.col("low_fence")) | (value > F.col("high_fence"))).select(
        "city_id", "product_id", "price", "value", "low_fence", "high_fence"
    )
