"""Meet the rows of two tables in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import stage

# Rows of either side in a tile, about.
TILE = 2048


def tiled(left: DataFrame, right: DataFrame, keys: Sequence[str], spread: str, size: int = TILE) -> DataFrame:
    """Rows of both tables so that every pair with equal ``keys`` meets in one tile.

    Each side of a key is cut into parts of about ``size`` rows by a hash of
    ``spread``, and every part of one side is sent to every part of the other.
    The result has the columns both share plus ``left_part, right_part`` and
    ``is_left``; keys that only one side has are left out.
    """
    left, right = stage(left, "tiles"), stage(right, "tiles")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    parts = stage(counted(left, "left_parts").join(counted(right, "right_parts"), list(keys)), "tile_parts")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(F.lit("tile"), F.col(spread)), F.col(f"{own}_parts")).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
        rows = df.join(parts, list(keys)).withColumn(f"{own}_part", part).withColumn(f"{other}_part", each)
        return rows.select(*df.columns, "left_part", "right_part", F.lit(own == "left").alias("is_left"))

    return dealt(left, "left", "right").unionByName(dealt(right, "right", "left"))
