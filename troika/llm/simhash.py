"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment keys.

A fingerprint of 64 bits is cut into two halves. If two fingerprints differ in
at most two bits, one half differs in at most one, so with that bit blanked the
halves are equal. Every fingerprint is indexed under its 64 half-with-a-blank
keys, equal keys are joined, and the whole distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.components import connected_components
from troika.llm.staging import stage

MAX_BITS = 2
# Fingerprints under one key up to which all of them are compared with each other.
MAX_COMPARED = 64
_HALF = 0xFFFFFFFF
# Shingles whose bits are counted at once.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of ``text`` as an unsigned 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is set if more than half of the word shingles, repeats included, have
    it set in their XXH64. A text shorter than a shingle is one shingle; a
    text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        hashes = np.array([digest(line[a:b], seed) for a, b in spans[at : at + _CHUNK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every row, ``bits`` being the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bits = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "bits": bits})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(run, "doc_id long, bits long")


def _keys(points: DataFrame) -> DataFrame:
    """64 rows per fingerprint: each half with each of its bits blanked, packed into one long."""
    halves = [F.col("bits").bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned("bits", 32)]
    keys = [
        half.bitwiseAND(F.lit(_HALF & ~(1 << i))).bitwiseOR(F.lit((h * 32 + i) << 32))
        for h, half in enumerate(halves)
        for i in range(32)
    ]
    return points.select("bits", "node", F.explode(F.array(*keys)).alias("key"))


def near_links(points: DataFrame, max_compared: int = MAX_COMPARED) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``points(bits, node)`` that differ in one or two bits.

    ``bits`` must be unique. Where more than ``max_compared`` fingerprints
    share a key, they are dealt out again by the other half and its 32
    one-bit changes: halves that differ in up to two bits meet in at least one
    of these, and no more than 66 fingerprints can, so the comparisons stay in
    proportion to the rows however dense a group is.
    """
    keys = _keys(points)
    shared = stage(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "simhash_keys")
    # Always dealt by key, whatever the number of shared keys.
    members = stage(keys.join(shared.hint("shuffle_hash"), "key"), "simhash_members")
    other = F.when(
        F.shiftright("key", 32) < 32, F.shiftrightunsigned("bits", 32)
    ).otherwise(F.col("bits").bitwiseAND(F.lit(_HALF)))
    around = F.array(other, *[other.bitwiseXOR(F.lit(1 << i)) for i in range(32)])
    members = members.select(
        "key", "bits", "node", F.explode(F.when(F.col("n") > max_compared, around).otherwise(F.array(F.lit(-1)))).alias("part")
    )
    left = members.select("key", "part", F.col("bits").alias("x"), F.col("node").alias("a"))
    right = members.select("key", "part", F.col("bits").alias("y"), F.col("node").alias("b"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= MAX_BITS
    return left.join(right, ["key", "part"]).where((F.col("x") < F.col("y")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Every row's fingerprint and near-duplicate group.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that links of at most two differing bits lead to. Only
    ``doc_id`` and ``text`` are read. Rows with a null id have a group if
    another row with an id belongs to it, else null. Equal fingerprints are
    one node of the graph, so copies cost no comparisons.
    """
    marked = stage(fingerprints(docs, shingle), "simhash")
    points = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash_points")
    groups = connected_components(near_links(points.where("node is not null")))
    named = points.join(groups, "node", "left").select("bits", F.coalesce("component_id", "node").alias("component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Repeated rows of a kept id are reduced to one. Rows without an id are kept.
    """
    groups = near_duplicates(docs, shingle)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    first = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))
