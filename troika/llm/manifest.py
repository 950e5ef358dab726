"""A Merkle manifest of a dataset, with proofs and a version for every changed row.

The rows of a source are the leaves of a tree in which up to 16 neighbours share
a parent; the sources' tops are the leaves of one more tree, whose top is the
root. A tree is worked off in aligned blocks of 4,096 leaves, and the tops of
the blocks again, until one is left. The tree is persistent: a changed leaf makes
a version of its own that copies the nodes above the leaf and shares all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import numbered, stage

FAN = 16
# Levels that one task works off together, and the leaves under them.
LEVELS = 3
BLOCK = FAN**LEVELS


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of a row's values, each led by its length in bytes so that none runs into the next."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _parent(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _block(leaves: list[str], members: int) -> list[list[str]]:
    """The nodes of a block by level, leaves first.

    A tree of one block ends with its top. In a larger tree every block goes up
    all levels, the last and shorter one too.
    """
    levels = [leaves]
    while len(levels[-1]) > 1 or (members > BLOCK and len(levels) <= LEVELS):
        below = levels[-1]
        levels.append([_parent(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf and of each node above it, below the block's top."""
    out = []
    for level in levels[:-1]:
        first = at - at % FAN
        out.append(("".join(level[first:at]), "".join(level[at + 1 : first + FAN])))
        at //= FAN
    return out


def copied_path(leaf: str, siblings: Sequence[tuple[str, str]]) -> list[str]:
    """The nodes that a version with ``leaf`` has of its own, from the leaf's parent up to the version's root."""
    path, node = [], leaf
    for left, right in siblings:
        node = _parent((left, node, right))
        path.append(node)
    return path


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every block of ``nodes(tree, place, members, digest)``, in the same form."""

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        members = int(rows["members"].iloc[0])
        levels = _block(rows.sort_values("place")["digest"].tolist(), members)
        return pd.DataFrame({"tree": key[:1], "place": key[1:], "members": [-(-members // BLOCK)], "digest": levels[-1]})

    made = _in_blocks(nodes.select("tree", "place", "members", "digest")).groupBy("tree", "block")
    return stage(made.applyInPandas(top, "tree string, place long, members long, digest string"), "manifest_tops")


def _with_paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, lefts, rights, top``: the siblings of each node up to the top of its tree, and that top."""
    if nodes.where("members > 1").isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("top"))

    def paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, over = rows.sort_values("place"), above.iloc[0]
        levels = _block(rows["digest"].tolist(), int(rows["members"].iloc[0]))
        own = [_siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame(
            {
                "tree": rows["tree"].array,
                "place": rows["place"].array,
                "lefts": [[left for left, _ in p] + list(over["lefts"]) for p in own],
                "rights": [[right for _, right in p] + list(over["rights"]) for p in own],
                "top": over["top"],
            }
        )

    above = _with_paths(_tops(nodes))
    blocks = _in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place"))
    schema = "tree string, place long, lefts array<string>, rights array<string>, top string"
    return stage(blocks.applyInPandas(paths, schema), "manifest_paths")


def prove(leaves: DataFrame) -> DataFrame:
    """Place, proof and version of every row of ``leaves(doc_id, source, digest, claimed)``.

    ``claimed`` is the digest of the row as somebody presents it, null if it is
    the original. Returns

    * ``doc_id, source, place``: the leaf's number in its source, by ``doc_id``
      (null first), rows with one id by digest;
    * ``leaf, subroot, root``: the original digests of the row, source and dataset;
    * ``proof_sha256``: the digest of all siblings from the leaf up to the root;
    * ``copied``: the nodes of the version with the presented leaf that are its
      own, from the leaf's parent up; everything else it shares with the original;
    * ``folded_root, verified``: that version's root, and whether it is ``root``.

    Sources stand in the order of their UTF-8 bytes, null first. A single row is
    the root itself, has no siblings and copies nothing. No rows give no rows.
    Other columns are ignored.
    """
    kind = dict(leaves.dtypes)["doc_id"]
    # Null comes first and stays apart from every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = numbered(
        leaves.select(tree.alias("tree"), "doc_id", "digest", F.coalesce("claimed", "digest").alias("claimed")),
        "tree", ["doc_id", "digest", "claimed"], "manifest_leaves",
    )
    within = _with_paths(_tops(rows))
    sources = within.groupBy("tree").agg(F.first("top").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = stage(numbered(sources, "tree", ["source"], "manifest_sources"), "manifest_sources")
    over = sources.join(_with_paths(sources), ["tree", "place"]).select(
        F.col("source").alias("tree"), F.col("lefts").alias("lefts_over"), F.col("rights").alias("rights_over"), F.col("top").alias("root")
    )
    above = within.join(over, "tree").select(
        "tree", "place", F.concat("lefts", "lefts_over").alias("lefts"), F.concat("rights", "rights_over").alias("rights"), "top", "root"
    )

    def proofs(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, over = rows.sort_values("place"), above.iloc[0]
        levels = _block(rows["digest"].tolist(), int(rows["members"].iloc[0]))
        higher = list(zip(over["lefts"], over["rights"], strict=True))
        proof, copied = [], []
        for at, claimed in enumerate(rows["claimed"]):
            siblings = _siblings(levels, at) + higher
            proof.append(_parent([side for both in siblings for side in both]))
            copied.append(copied_path(claimed, siblings))
        folded = [path[-1] if path else claimed for path, claimed in zip(copied, rows["claimed"], strict=True)]
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].array,
                "tree": rows["tree"].array,
                "place": rows["place"].array,
                "leaf": rows["digest"].array,
                "subroot": over["top"],
                "root": over["root"],
                "proof_sha256": proof,
                "copied": copied,
                "folded_root": folded,
            }
        )

    schema = (
        f"doc_id {kind}, tree string, place long, leaf string, subroot string, root string, "
        "proof_sha256 string, copied array<string>, folded_root string"
    )
    made = _in_blocks(rows).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInPandas(proofs, schema)
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return made.withColumn("source", source).withColumn("verified", F.col("folded_root") == F.col("root")).select(
        "doc_id", "source", "place", "leaf", "subroot", "root", "proof_sha256", "copied", "folded_root", "verified"
    )
