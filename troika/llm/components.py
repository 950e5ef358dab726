"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import stage


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links(a, b)``, both long.

    ``component_id`` is the smallest node that links lead to. Links to null and
    from a node to itself are ignored. Large-star and small-star steps are
    repeated until every node hangs directly on its smallest one; each step
    only joins nodes with the minimum of their neighbours, so no component is
    ever gathered in one place, and each round's links are written out.
    """
    links = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "components",
    )
    seen = _state(links)
    while seen[0]:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            links.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select("m", F.explode(F.array("u", "v")).alias("high")).where("high != m")
        links = stage(small.select("high", F.col("m").alias("low")).distinct(), "components")
        now = _state(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component_id")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component_id")).distinct()
    )
