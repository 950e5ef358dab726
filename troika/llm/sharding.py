"""Deal rows into shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the row's id and its own path,
and the largest draw wins. A draw is the logarithm of a uniform hash divided by
the child's weight, so children win in proportion to their weights, and raising
one child's weight only moves rows into it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import hash_slice, running_total, stage


class Shard(NamedTuple):
    """A leaf of the tree: its number, its place and its share of the rows."""

    shard: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards filled up region by region, each of ``racks`` times ``per_rack``."""
    return [Shard(i, i // (racks * per_rack), i // per_rack % racks) for i in range(shards)]


def with_own_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard in a region of its own.

    No existing subtree changes its weight, so rows move into the new shard
    only. A shard added to an existing rack would also move rows between the
    shards of its region, because that region as a whole draws more.
    """
    return [*tree, Shard(max(s.shard for s in tree) + 1, max(s.region for s in tree) + 1, 0, weight)]


def _children(tree: Sequence[Shard], level: int = 0) -> Column:
    """The subtrees below a node as a constant array of structs with path, weight and what is below."""
    parts: dict[str, list[Shard]] = {}
    for s in tree:
        parts.setdefault("/".join(map(str, (s.region, s.rack, s.shard)[: level + 1])), []).append(s)
    return F.array(
        *[
            F.struct(
                F.lit(path).alias("path"),
                F.lit(float(sum(s.weight for s in found))).alias("weight"),
                (F.lit(found[0].shard) if level == 2 else _children(found, level + 1)).alias("below"),
            )
            for path, found in parts.items()
        ]
    )


def _winner(row_key: Column, children: Column) -> Column:
    """What is below the child with the largest draw."""

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(child["path"], row_key), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.log(uniform) / child["weight"]).alias("draw"), child["below"].alias("below"))

    return F.array_max(F.transform(children, draw))["below"]


def assign(row_key: Column, tree: Sequence[Shard]) -> Column:
    """Int column with the shard that ``tree`` gives a row; a null key is dealt like any other value.

    Shards without weight get nothing; at least one must have some.
    """
    regions = _children([s for s in tree if s.weight > 0])
    return _winner(row_key, _winner(row_key, _winner(row_key, regions)))


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Every row's shard under ``tree`` and under ``grown``, and its place in the shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's UTF-8 bytes plus 16, a null text counting as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps in the order of a
    hash of the id; rows repeated with one id share a shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.lit("key").alias("law"),
            assign(F.col("doc_id"), tree).alias("shard"),
            assign(F.col("doc_id"), grown).alias("grown_shard"),
        ),
        "shards",
    )
    place = F.xxhash64(F.lit("slot"), F.col("doc_id"))
    order = [place, F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    placed = running_total(rows, ["shard"], hash_slice(place), order, F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
