"""Written intermediate tables and running totals that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troika.session import new_work_dir

# Slices that a group's rows are dealt into for a running total.
SLICES = 4096


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage: after a lost executor, later steps read the files again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_order(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` written sorted by ``order``, with ``piece`` and ``at``.

    ``at`` is a long that rises with the order and by one from row to row of a
    ``piece``, an int that rises as well. Rows that are equal in ``order`` share
    a piece, so many of them should differ in a last column.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(ranged.select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("at")), name)


def numbered(df: DataFrame, group: str, order: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` with ``place``, a row's number in its group from 0, and ``members``, the group's rows.

    ``group`` names a column without nulls. A group of any size is spread over many tasks.
    """
    rows = stage_in_order(df, [group, *order], name)
    parts = rows.groupBy(group, "piece").agg(F.min("at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select(group, "piece", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("members"))
    return rows.join(shifts, [group, "piece"]).withColumn("place", F.col("at") + F.col("_shift")).drop("piece", "at", "_shift")


def hash_slice(hashed: Column, slices: int = SLICES) -> Column:
    """Slice 0 to ``slices`` - 1 of a signed 64-bit hash, rising with the hash."""
    width = 2**64 // slices
    return F.floor(hashed / F.lit(width)).cast("int") + F.lit(slices // 2)


def running_total(
    df: DataFrame, group: Sequence[str], piece: Column, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over its group up to and including each row.

    Rows are ordered by ``piece``, an int that rises with the order and cuts a
    group into small parts, then by ``order``. Each part is summed on its own
    and the parts' totals are added up separately, so a group of any size is
    spread over many tasks. ``df`` is read twice; pass a staged table. The
    columns of ``group`` must not be null.
    """
    keys = [*group, "_piece"]
    rows = df.withColumn("_piece", piece).withColumn("_value", value)
    before = (
        rows.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .withColumn(
            "_before",
            F.sum("_sum").over(Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(*keys, F.coalesce("_before", F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_within", F.sum("_value").over(within))
        .join(before, keys)
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_piece", "_value", "_within", "_before")
    )
