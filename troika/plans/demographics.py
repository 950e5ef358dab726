"""User demography jobs.

Demography rows are large and one user-side city holds a big share of them,
so every job aggregates the users per key with map-side partial aggregation
first and joins the (small) aggregated rows to the city map and city names
afterwards: the skewed rows never cross a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troika.functions.dates import DEFAULT_AS_OF, age_years, birth_month, birth_month_wrap32, utc_year_month
from troika.functions.numeric import mean_half_away, ratio_half_away
from troika.operators.relational import is_small, top_n, top_n_per_group
from troika.session import materialize

# Gender codes as the data dictionary defines them.
MALE = 1
FEMALE = 2

DEMOGRAPHY_COLUMNS = (
    "user_id",
    "create_date",
    "birth_days",
    "gender",
    "country_id",
    "city_id",
    "login_region",
)


def birthdays_by_month(demography: DataFrame, wrap32: bool = False) -> DataFrame:
    """Rows per calendar month of birth, with a NULL bucket for unknown birth dates.

    With ``wrap32`` the birth instant is kept as 32-bit seconds first, as
    older jobs did, which moves dates outside 1901-12-14 .. 2038-01-19.
    """
    month = birth_month_wrap32("birth_days") if wrap32 else birth_month("birth_days")
    counts = demography.groupBy(month.cast("int").alias("month")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("month").asc_nulls_first())


def youngest_users(demography: DataFrame, n: int = 3) -> DataFrame:
    """The n latest-born user rows, ranked; rows without a birth date never qualify."""
    order = _youngest_order(with_city=True)
    head = top_n(demography.where(F.col("birth_days").isNotNull()), order, n)
    return head.select("rank", *DEMOGRAPHY_COLUMNS)


def _youngest_order(with_city: bool):
    order = [
        F.col("birth_days").desc(),
        F.col("user_id").asc(),
        F.col("create_date").asc(),
        F.col("gender").asc_nulls_first(),
        F.col("country_id").asc_nulls_first(),
    ]
    if with_city:
        order.append(F.col("city_id").asc_nulls_first())
    order.append(F.col("login_region").asc_nulls_first())
    return order


def youngest_users_per_city(demography: DataFrame, n: int = 3) -> DataFrame:
    """The n latest-born user rows of each user-side city."""
    rows = demography.where(F.col("city_id").isNotNull() & F.col("birth_days").isNotNull())
    ranked = top_n_per_group(rows, ["city_id"], _youngest_order(with_city=False), n)
    return ranked.select("city_id", "rank", "user_id", "birth_days", "create_date")


def users_by_gender(demography: DataFrame) -> DataFrame:
    """Rows per gender code as stored, NULL its own row."""
    return demography.groupBy("gender").agg(F.count(F.lit(1)).alias("cnt"))


def users_by_gender_named(spark: SparkSession, demography: DataFrame) -> DataFrame:
    """Rows per gender labelled through a literal code table; other codes give no row."""
    labels = spark.createDataFrame([(MALE, "male"), (FEMALE, "female")], "code int, gender_label string")
    counts = users_by_gender(demography)
    return counts.join(F.broadcast(labels), counts["gender"] == labels["code"]).select("gender_label", "cnt")


def users_by_country(demography: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows per listed country, named from the country list; unlisted and NULL ids vanish."""
    counts = demography.groupBy("country_id").agg(F.count(F.lit(1)).alias("user_cnt"))
    names = countries.select(F.col("id").alias("country_id"), F.col("name").alias("country_name"))
    names = F.broadcast(names) if is_small(names) else names
    return counts.join(names, "country_id").select("country_id", "country_name", "user_cnt")


def _map_pairs(city_map: DataFrame) -> tuple[DataFrame, bool]:
    pairs = city_map.select("ok_city_id", "rs_city_id").where(
        F.col("ok_city_id").isNotNull() & F.col("rs_city_id").isNotNull()
    ).distinct()
    small = is_small(pairs)
    return (F.broadcast(pairs) if small else pairs), small


def city_user_stats(
    demography: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    male: int = MALE,
    female: int = FEMALE,
) -> DataFrame:
    """Per user-side city: user, age and gender tallies, before any rounding.

    Columns ``city_id, user_cnt, age_sum, age_n, men_cnt, women_cnt``. Users
    are counted by non-NULL user_id, repeated rows included; ages by
    non-NULL birth dates.
    """
    age = age_years("birth_days", as_of)
    return (
        demography.where(F.col("city_id").isNotNull())
        .select("city_id", "user_id", "gender", age.alias("_age"))
        .groupBy("city_id")
        .agg(
            F.count("user_id").alias("user_cnt"),
            F.sum(F.col("_age").cast("long")).alias("age_sum"),
            F.count("_age").alias("age_n"),
            F.count_if(F.col("gender") == male).alias("men_cnt"),
            F.count_if(F.col("gender") == female).alias("women_cnt"),
        )
    )


def _age_avg(floor_age: bool):
    if floor_age:
        s, n = F.col("age_sum"), F.col("age_n")
        return F.when(n > 0, ((s - F.pmod(s, n)) / n).cast("long"))
    return mean_half_away(F.col("age_sum"), F.col("age_n"))


def _shares(age_floor: bool):
    return [
        _age_avg(age_floor).alias("age_avg"),
        "men_cnt",
        "women_cnt",
        ratio_half_away(F.col("men_cnt"), F.col("user_cnt")).alias("men_share"),
        ratio_half_away(F.col("women_cnt"), F.col("user_cnt")).alias("women_share"),
    ]


def pair_demographics(
    demography: DataFrame,
    pairs: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    male: int = MALE,
    female: int = FEMALE,
    floor_age: bool = False,
    pairs_small: bool | None = None,
) -> DataFrame:
    """ok_dem statistics keyed by (ok_city_id, rs_city_id) for the given city pairs.

    Demography is aggregated per user-side city first (partial aggregation,
    so a hot city costs no more than any other), and the per-city tallies
    are then joined to the pairs once. ``pairs`` is consumed in one place
    only, so an expensive pair selection is planned and run once. A user
    city mapped to two price-side cities gives two rows with the same tallies.
    """
    small = is_small(pairs) if pairs_small is None else pairs_small
    stats = city_user_stats(demography, as_of, male, female)
    side = F.broadcast(pairs) if small else pairs
    joined = side.join(stats, side["ok_city_id"] == stats["city_id"])
    return joined.select("ok_city_id", "rs_city_id", "user_cnt", *_shares(floor_age))


def name_cities(keyed: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``city_name`` from the cities list by ``rs_city_id``."""
    names = cities.select(F.col("city_id").alias("rs_city_id"), F.col("city").alias("city_name")).distinct()
    names = F.broadcast(names) if is_small(names) else names
    return keyed.join(names, "rs_city_id", how)


OK_DEM_COLUMNS = ("city_name", "user_cnt", "age_avg", "men_cnt", "women_cnt", "men_share", "women_share")


def city_demographics_all_cities(
    demography: DataFrame, city_map: DataFrame, cities: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """ok_dem statistics for every mapped user-side city that has users."""
    pairs, small = _map_pairs(city_map)
    keyed = pair_demographics(demography, pairs, as_of, pairs_small=small)
    named = name_cities(keyed, cities, "left")
    return named.select("ok_city_id", "rs_city_id", *OK_DEM_COLUMNS)


def users_per_price_city(demography: DataFrame, city_map: DataFrame) -> DataFrame:
    """Demography rows per price-side city through the city map; a city mapped twice counts twice."""
    pairs, _ = _map_pairs(city_map)
    per_city = demography.where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_city.join(pairs, per_city["city_id"] == pairs["ok_city_id"])
        .groupBy("rs_city_id")
        .agg(F.sum("_rows").alias("user_cnt"))
    )


def demographics_by_price_city(
    demography: DataFrame, city_map: DataFrame, cities: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """User count, mean age and gender split per price-side city, pooling its user-side cities."""
    pairs, _ = _map_pairs(city_map)
    stats = city_user_stats(demography, as_of)
    pooled = (
        stats.join(pairs, stats["city_id"] == pairs["ok_city_id"])
        .groupBy("rs_city_id")
        .agg(
            F.sum("user_cnt").alias("user_cnt"),
            F.sum("age_sum").alias("age_sum"),
            F.sum("age_n").alias("age_n"),
            F.sum("men_cnt").alias("men_cnt"),
            F.sum("women_cnt").alias("women_cnt"),
        )
    )
    named = name_cities(pooled, cities, "left")
    return named.select(
        "rs_city_id",
        "city_name",
        F.col("user_cnt").cast("long").alias("user_cnt"),
        mean_half_away(F.col("age_sum"), F.col("age_n")).alias("age_avg"),
        F.col("men_cnt").cast("long").alias("men_cnt"),
        F.col("women_cnt").cast("long").alias("women_cnt"),
    )


def age_by_city(demography: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User count and mean age of every user-side city."""
    stats = city_user_stats(demography, as_of)
    return stats.select("city_id", "user_cnt", mean_half_away(F.col("age_sum"), F.col("age_n")).alias("age_avg"))


def users_by_age(demography: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age histogram of all user rows at ``as_of`` (NULL age its own row)."""
    return demography.groupBy(age_years("birth_days", as_of).alias("age")).agg(F.count(F.lit(1)).alias("cnt"))


def gender_shares_by_region(demography: DataFrame, male: int = MALE, female: int = FEMALE) -> DataFrame:
    """Men and women counts and shares per login region."""
    agg = demography.groupBy("login_region").agg(
        F.count("user_id").alias("user_cnt"),
        F.count_if(F.col("gender") == male).alias("men_cnt"),
        F.count_if(F.col("gender") == female).alias("women_cnt"),
    )
    return agg.select(
        "login_region",
        "user_cnt",
        "men_cnt",
        "women_cnt",
        ratio_half_away(F.col("men_cnt"), F.col("user_cnt")).alias("men_share"),
        ratio_half_away(F.col("women_cnt"), F.col("user_cnt")).alias("women_share"),
    )


def registrations_by_month(demography: DataFrame) -> DataFrame:
    """Profiles created per UTC calendar month, written 'YYYY-MM'."""
    return demography.groupBy(utc_year_month("create_date").alias("reg_month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def demography_distinct(demography: DataFrame) -> DataFrame:
    """Demography with exact repeated rows removed (NULLs equal to each other)."""
    return demography.select(*DEMOGRAPHY_COLUMNS).distinct()


def approx_distinct_users_per_city(demography: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct user ids per user-side city, from one pass with per-task HyperLogLog sketches.

    A sketch has 2 to the ``log_size`` registers: the standard error is under
    one percent, and small cities are counted all but exactly.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size))
    return (
        demography.where(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("distinct_users"))
    )


def approx_age_quantiles(
    demography: DataFrame, as_of: str = DEFAULT_AS_OF, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000
) -> DataFrame:
    """Approximate age quantiles; each value's rank is within n / ``accuracy`` of the target."""
    ages = demography.select(age_years("birth_days", as_of).alias("age")).where(F.col("age").isNotNull())
    qs = F.percentile_approx("age", list(quantiles), accuracy)
    one = ages.agg(qs.alias("_ages"))
    pos = F.posexplode("_ages").alias("_i", "age")
    exploded = one.select(pos)
    q_values = F.array(*[F.lit(float(q)) for q in quantiles])
    return exploded.select(F.get(q_values, F.col("_i")).alias("q"), F.col("age").cast("double").alias("age"))


def age_bands_by_city(demography: DataFrame, band: int = 5, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User rows per user-side city and age band (``band`` years wide, NULL age its own band).

    ``age_band`` is the band's lower bound: ages 0 to 4 give 0, 25 to 29 give
    25, negative ages (future birth dates) fall in negative bands.
    """
    age = age_years("birth_days", as_of)
    lower = (F.floor(age / F.lit(band)) * F.lit(band)).cast("int")
    return (
        demography.where(F.col("city_id").isNotNull())
        .groupBy("city_id", lower.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def current_user_profiles(demography: DataFrame) -> DataFrame:
    """Each user's latest profile, whole; of several with one date the greatest in the order of the columns.

    The latest row is a running maximum, so a user's rows are never gathered.
    """
    order = ["create_date", "birth_days", "gender", "country_id", "city_id", "login_region"]
    latest = demography.groupBy("user_id").agg(F.max(F.struct(*order)).alias("latest"))
    return latest.select("user_id", "latest.*")


def publishable_user_counts(demography: DataFrame, smallest: int = 10, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User counts by city, age band and gender, in groups of at least ``smallest`` users.

    Users of smaller groups are counted again without their gender, those still
    in small groups without their age, and the rest all together. ``level`` 1 to
    4 tells how coarse a group is; a last group that is too small is left out.
    """
    band = (F.floor(age_years("birth_days", as_of) / 10) * 10).cast("int")
    users = current_user_profiles(demography).select("city_id", band.alias("age_band"), "gender")
    keys = ["city_id", "age_band", "gender"]
    left = materialize(users.groupBy(*keys).agg(F.count("*").alias("users")))
    found = None
    for level in range(1, 5):
        part = left.where(F.col("users") >= smallest).select(F.lit(level).alias("level"), *keys, "users")
        found = part if found is None else found.unionByName(part)
        kept = keys[: 3 - level] if level < 4 else []
        blank = [F.lit(None).cast("int").alias(k) for k in keys if k not in kept]
        small = left.where(F.col("users") < smallest)
        left = small.groupBy(*kept).agg(F.sum("users").alias("users")).where("users > 0").select(*kept, *blank, "users").select(*keys, "users")
    return found
