"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table hashes a vector by the slots that it falls into on a few random lines.
A query visits its own bucket and those whose slots lie one to the side, least
total squared distance to the crossed borders first, since near vectors are
likeliest there. Candidates of all tables are ranked by their exact product.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troika.llm.staging import stage
from troika.llm.tiles import TILE, tiled
from troika.llm.vectors import matrix, packed

# Tables, lines per table, width of a slot in standard deviations, buckets visited per table.
TABLES = 2
LINES = 4
WIDTH = 2.0
PROBES = 36
# Queries of a tile that are ranked together.
BLOCK = 128

_KEYS = ["width", "table", "bucket"]


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose distances fall as the product with a query grows."""
    x = x / longest
    return np.hstack([x, np.sqrt(np.maximum(1 - (x**2).sum(axis=1, keepdims=True), 0))])


def _slots(x: np.ndarray, table: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot on each line of a table, and the place in it from 0 to 1."""
    random = np.random.default_rng([seed, table, x.shape[1]])
    lines = np.linalg.qr(random.normal(size=(x.shape[1], min(LINES, x.shape[1]))))[0] * np.sqrt(x.shape[1])
    place = x @ lines / WIDTH + random.uniform(size=lines.shape[1])
    slot = np.floor(place).astype(np.int64)
    return slot, place - slot


def _codes(slots: np.ndarray) -> np.ndarray:
    """One long for the slots of all lines; unit vectors of up to a million components stay within 2^12 slots."""
    return ((slots + 2048) << (12 * np.arange(slots.shape[-1]))).sum(axis=-1)


def _indexed(points: DataFrame, longest: float, seed: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for width, part in b.groupby("width"):
                x = _lifted(matrix(part["vector"]), longest)
                for table in range(TABLES):
                    yield part.assign(table=table, bucket=_codes(_slots(x, table, seed)[0]), width=width)

    return points.mapInPandas(run, "vec_id long, width int, vector binary, table int, bucket long")


def _probed(queries: DataFrame, probes: int, seed: int) -> DataFrame:
    """Each query once for every bucket that it visits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for width, part in b.groupby("width"):
                x = matrix(part["vector"])
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])
                for table in range(TABLES):
                    slot, place = _slots(x, table, seed)
                    steps = np.array(list(itertools.product((-1, 0, 1), repeat=slot.shape[1])))
                    border = np.stack([place**2, np.zeros_like(place), (1 - place) ** 2], axis=2)
                    cost = sum(border[:, i, steps[:, i] + 1] for i in range(slot.shape[1]))
                    order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
                    bucket = _codes(slot[:, None, :] + steps[order])
                    rows = np.repeat(np.arange(len(part)), order.shape[1])
                    yield part.iloc[rows].assign(table=table, bucket=bucket.ravel(), width=width)

    return queries.mapInPandas(run, "vec_id long, width int, vector binary, table int, bucket long")


def _best(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of a tile for each of its queries."""
    queries, found = tile[tile["is_left"]], tile[~tile["is_left"]]
    out = []
    if len(queries) and len(found):
        query_ids, q = queries["vec_id"].to_numpy(), matrix(queries["vector"])
        ids, x = found["vec_id"].to_numpy(), matrix(found["vector"])
        for start in range(0, len(q), BLOCK):
            block = slice(start, start + BLOCK)
            out.append(_best_of_block(query_ids[block], q[block], ids, x, k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _best_of_block(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pd.DataFrame:
    products = np.where(query_ids[:, None] == ids, -np.inf, q @ x.T)
    least = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    near = products >= (least - 1e-9 * (1 + abs(least)))[:, None]
    all_near = ~np.isfinite(least)
    near[all_near] = np.isfinite(products[all_near])
    row, col = np.nonzero(near)
    # Summed the same way for every pair, so that copies tie and tables agree.
    score = np.zeros(len(row))
    for start in range(0, len(row), TILE):
        some = slice(start, start + TILE)
        score[some] = (x[col[some]] * q[row[some]]).sum(axis=1)
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": ids[col[best]], "score": score[best]})


def nearest(vectors: DataFrame, is_query: str, k: int = 20, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """For each vector that meets the condition ``is_query`` its ``k`` nearest others found.

    ``vectors`` has ``vec_id`` and ``embedding``; nearest is the largest inner
    product. Returns ``query_id, rank, vec_id, score``, ties going to the
    smaller id. Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of one length are compared.
    Buckets of any size are searched whole, in tiles. A query with fewer than
    ``k`` candidates in its buckets is compared with all rows. Repeated rows of
    an id count once.
    """
    points = stage(
        packed(vectors)
        .where("vec_id is not null and vector is not null")
        .select("vec_id", (F.octet_length("vector") / 8).cast("int").alias("width"), "vector")
        .dropDuplicates(["vec_id"]),
        "nearest",
    )

    @F.pandas_udf("double")
    def length(column: pd.Series) -> pd.Series:
        return pd.Series([float(np.linalg.norm(np.frombuffer(v))) for v in column], dtype=float)

    longest = points.agg(F.max(length("vector"))).first()[0]
    if longest is None:
        return points.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    queries = points.where(is_query)

    def ranked(left: DataFrame, right: DataFrame) -> DataFrame:
        tiles = tiled(left, right, _KEYS, "vec_id")
        best = tiles.groupBy(*_KEYS, "left_part", "right_part").applyInPandas(
            lambda tile: _best(tile, k), "query_id long, vec_id long, score double"
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        # A pair that several tables found has one rank, so repeats can go after all but the best have gone.
        return best.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()

    found = stage(ranked(_probed(queries, probes, seed), _indexed(points, longest, seed)), "nearest_found")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(enough, "vec_id", "left_anti")
    whole = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")]
    columns = ["query_id", "rank", "vec_id", "score"]
    out = found.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(*columns)
    if short.isEmpty():
        return out
    return out.unionByName(ranked(short.select("*", *whole), points.select("*", *whole)).select(*columns))
