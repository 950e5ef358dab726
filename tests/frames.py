"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

TABLES = (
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


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when the two results hold the same rows (as multisets), else a short report."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    cols, d_rows = duckdb_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return None
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_a}; only duckdb {only_b}"
