"""A small hand-made table set for the price and demography reports.

Made up for the tests: five cities, four products, a partial city map and
ten users. Expected results are worked out by hand in the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def flagship_tables(spark: SparkSession, extra_map=(), extra_watch=()) -> dict:
    cities = spark.createDataFrame(
        [("Alder", 1), ("Birch", 2), ("Cedar", 3), ("Dale", 4), ("Elm", 5)], "city string, city_id int"
    )
    products = spark.createDataFrame(
        [("bread", 10), ("milk", 20), ("tea", 30), ("piano", 40)], "product string, product_id int"
    )
    watchlist = spark.createDataFrame([(10,), (20,), (30,), (50,), *extra_watch], "product_id int")
    city_map = spark.createDataFrame([(101, 1), (102, 2), (103, 3), (104, 4), *extra_map], "ok_city_id int, rs_city_id int")
    prices = spark.createDataFrame(
        [
            (1, 10, "30"), (1, 20, "30,00"), (1, 30, "200,50"), (1, 40, "9000"),
            (2, 10, "20"), (2, 20, " 60 "), (2, 30, "100.00"),
            (3, 10, "10"), (3, 20, "45"), (3, 30, None),
            (4, 10, "40"), (5, 30, "300"),
        ],
        "city_id int, product_id int, price string",
    )
    users = [
        (1, 0, 1, 101), (2, 3300, 1, 101), (3, None, 2, 101), (4, 10957, 2, 102), (5, 12000, 2, 102),
        (6, 11000, 0, 102), (7, -25567, 1, 103), (8, 7305, 1, 104), (9, 7305, 2, 104), (10, 31, 1, 999),
    ]
    demography = spark.createDataFrame(
        [(u, 1_200_000_000_000 + u, b, g, 10_000_000_001, c, 7) for u, b, g, c in users],
        "user_id long, create_date long, birth_days int, gender int, country_id long, city_id int, login_region int",
    )
    countries = spark.createDataFrame([(10_000_000_001, "Country A"), (0, "Unknown")], "id long, name string")
    return {
        "cities": cities,
        "products": products,
        "watchlist": watchlist,
        "city_map": city_map,
        "prices": prices,
        "demography": demography,
        "countries": countries,
    }
