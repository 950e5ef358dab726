"""Relational building blocks shared by the jobs.

Broadcasts are never assumed: a side is broadcast only where its size is bounded
(``is_small``); otherwise Spark plans a shuffle join and AQE may still switch
strategies at run time. Derived tables whose keys
come from a checked dimension (for example per-product statistics of
watchlisted products) inherit that dimension's bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest size that a join side may have to be broadcast to every task.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether Spark's statistics bound ``df`` by ``max_bytes``; no job runs.

    For a plan over files the bound comes from their length. Where Spark knows
    none, as for rows from Python, the answer is no.
    """
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def restrict_to(
    facts: DataFrame,
    keys: DataFrame,
    on: str | Sequence[str] | Column,
    keys_small: bool | None = None,
) -> DataFrame:
    """Rows of ``facts`` whose key occurs in ``keys`` (a left semi-join).

    Repeated keys never multiply fact rows and NULL keys never match. The key
    side is broadcast when it is known or checked to be small.
    """
    small = is_small(keys) if keys_small is None else keys_small
    side = F.broadcast(keys) if small else keys
    return facts.join(side, on, "left_semi")


def group_extremes(
    df: DataFrame,
    group: str,
    item: str,
    value: str,
) -> DataFrame:
    """Per group, the items holding its minimum and its maximum value, ties kept.

    Returns ``group, item, min_value, max_value, is_min, is_max`` with one row
    per (group, item) that is a cheapest or a dearest item. NULL values are
    ignored. The rows are first reduced to one per (group, item) with a
    partial aggregate, so the window that finds each group's extremes sees at
    most one row per distinct item, however many rows a hot group holds.
    """
    per_item = df.where(F.col(value).isNotNull()).groupBy(group, item).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    return extreme_items(per_item, group, item, "_low", "_high")


def extreme_items(per_item: DataFrame, group: str, item: str, low: str, high: str) -> DataFrame:
    """``group_extremes`` of rows that are reduced already: one per group and item, with its ``low`` and ``high``."""
    w = Window.partitionBy(group)
    ranked = per_item.select(
        group,
        item,
        F.col(low).alias("_item_min"),
        F.col(high).alias("_item_max"),
        F.min(low).over(w).alias("min_value"),
        F.max(high).over(w).alias("max_value"),
    )
    return ranked.where(
        (F.col("_item_min") == F.col("min_value")) | (F.col("_item_max") == F.col("max_value"))
    ).select(
        group,
        item,
        "min_value",
        "max_value",
        (F.col("_item_min") == F.col("min_value")).alias("is_min"),
        (F.col("_item_max") == F.col("max_value")).alias("is_max"),
    )


def pair_extremes(
    extremes: DataFrame,
    group: str,
    label: str,
    low_name: str,
    high_name: str,
) -> DataFrame:
    """Every (cheapest label, dearest label) pair per group, with the value gap.

    ``extremes`` is ``group_extremes`` output, possibly with ``label`` joined
    in. One grouped pass gathers each group's distinct cheapest and dearest
    labels; both sets are bounded by the number of distinct items (ties on
    one value), never by the number of rows. Exploding the two sets gives
    the m x n pairs without a self-join, so the input is computed once.
    """
    per_group = extremes.groupBy(group).agg(
        F.array_sort(F.collect_set(F.when(F.col("is_min"), F.col(label)))).alias("_lows"),
        F.array_sort(F.collect_set(F.when(F.col("is_max"), F.col(label)))).alias("_highs"),
        F.min("min_value").alias("_min"),
        F.max("max_value").alias("_max"),
    )
    return (
        per_group.select(group, F.explode("_lows").alias(low_name), "_highs", "_min", "_max")
        .select(group, low_name, F.explode("_highs").alias(high_name), "_min", "_max")
        .select(group, low_name, high_name, (F.col("_max") - F.col("_min")).alias("value_gap"))
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column.

    ``orderBy(...).limit(n)`` plans as a two-level top-k (each task keeps its
    n best, one task merges them), so nothing but n rows per task moves.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked 1 to n.

    A ``row_number() <= n`` filter lets Spark insert a group limit before the
    shuffle, so a hot group sends at most n rows per task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def first_match_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[Column],
    right_order: Sequence[Column],
) -> DataFrame:
    """Join each key's first left row to its first right row.

    The first row of each side is chosen by an explicit order (a ranking
    window per key), so the result never depends on arrival order. Keys
    present on only one side give no row.
    """
    w_left = Window.partitionBy(key).orderBy(*left_order)
    w_right = Window.partitionBy(key).orderBy(*right_order)
    first_left = left.withColumn("_rn", F.row_number().over(w_left)).where("_rn = 1").drop("_rn")
    first_right = right.withColumn("_rn", F.row_number().over(w_right)).where("_rn = 1").drop("_rn")
    return first_left.join(first_right, key)


def union_tagged(parts: Sequence[tuple[str, DataFrame]], tag_col: str = "tag") -> DataFrame:
    """UNION ALL of datasets, each labelled with its source tag."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out
