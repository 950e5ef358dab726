"""Typed tables read from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troika.session import join_path

# The tables the jobs read, each stored as <folder>/<name>.parquet.
TABLE_NAMES = (
    "prices",
    "demography",
    "book_lines",
    "pair_lines",
    "shop_products",
    "shop_prices",
    "dated_prices",
    "price_lines",
    "cities",
    "products",
    "watchlist",
    "city_map",
    "countries",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def load_tables(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Lazy DataFrames for several tables; nothing is read until an action runs."""
    return {n: read_table(spark, tables_dir, n) for n in names}


def register_views(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> list[str]:
    """Register each table as a temporary view under its own name, for SQL over the catalog.

    Returns the registered names. The views are lazy scans: SQL over them
    gets the same column pruning and filter pushdown as the DataFrame jobs.
    """
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)
