"""Near-duplicate vectors by an exact metric range join.

On unit vectors a least cosine is a greatest distance. Every vector belongs to
the cell of its nearest pivot, and is also copied to each cell that could hold a
vector within that distance of it, which the triangle inequality tells from the
distances to the pivots. So each cell finds all partners of its own vectors
without looking at other cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.components import connected_components
from troika.llm.staging import stage
from troika.llm.tiles import tiled
from troika.llm.vectors import matrix, packed

MIN_COSINE = 0.98
# Vectors for each pivot, and pivots at most: all tasks get them.
PER_PIVOT = 1000
MAX_PIVOTS = 4096
# Least distance between pivots. At much smaller ones rounding hides on which side of their middle a vector lies.
APART = 1e-3


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spaced(pivots: np.ndarray) -> np.ndarray:
    """``pivots`` without those closer than ``APART`` to an earlier one that stays."""
    close = 2 - 2 * pivots @ pivots.T < APART**2
    stays = np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if stays[i]:
            stays[i + 1 :] &= ~close[i, i + 1 :]
    return pivots[stays]


def _cells(points: DataFrame, pivots: dict, radius: float) -> DataFrame:
    """``node, n, vector, label, width, cell, home``: each vector in its own cell and those near enough.

    A vector within ``radius`` of this one lies on the far side of the plane
    midway between two pivots only if this one is within ``radius`` of the plane.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for (label, width), part in b.groupby(["label", "width"]):
                centres = pivots.get((label, width))
                part = part.reset_index(drop=True)
                if centres is None:
                    yield part.assign(cell=0, home=True)
                    continue
                x = _unit(matrix(part["vector"]))
                squares = 2 - 2 * x @ centres.T
                home = squares.argmin(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-300))[home]
                beyond = (squares - squares.min(axis=1, keepdims=True)) / (2 * apart)
                near = beyond <= radius + 1e-6
                near[np.arange(len(x)), home] = True
                row, cell = np.nonzero(near)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])

    return points.mapInPandas(run, "node long, n long, vector binary, label int, width int, cell int, home boolean")


def _links(tile: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Partners of a tile's own vectors, and for all that are linked the smallest node that they reach here."""
    own, all_ = tile[tile["is_left"]], tile[~tile["is_left"]]
    a, b = own["node"].to_numpy(), all_["node"].to_numpy()
    if not len(a) or not len(b):
        return pd.DataFrame({"node": [], "n_links": [], "reached": []}).astype("int64")
    linked = (_unit(matrix(own["vector"])) @ _unit(matrix(all_["vector"])).T >= min_cosine) & (a[:, None] != b)
    counts = linked @ all_["n"].to_numpy()
    rows, cols = linked.any(axis=1), linked.any(axis=0)
    linked, a, b, counts = linked[rows][:, cols], a[rows], b[cols], counts[rows]
    left, right = a.copy(), b.copy()
    most = np.iinfo(np.int64).max
    while len(a):
        new_left = np.minimum(left, np.where(linked, right, most).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], most).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    return pd.DataFrame(
        {
            "node": np.concatenate([a, b]),
            "n_links": np.concatenate([counts, np.zeros(len(b), np.int64)]),
            "reached": np.concatenate([left, right]),
        }
    )


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links of at least ``min_cosine`` between vectors of one label.

    ``vectors`` has ``vec_id, embedding, label``. Returns for each row
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` that links lead to) and ``kept`` (whether that is its
    own). A vector that is null, zero or holds null or non-finite components
    links with nothing, nor does one without a label or of another length.
    Equal vectors are compared once and counted as often as they occur. Ids
    should be unique; different vectors under one id share their links.
    """
    radius = float(np.sqrt(2 - 2 * min_cosine))
    rows = stage(
        packed(vectors.withColumn("label", F.col("label").cast("int")), "label").withColumn(
            "same", F.when(F.col("label").isNotNull(), F.sha2("vector", 256))
        ),
        "vectors",
    )
    usable = rows.where("vec_id is not null and same is not null")
    points = stage(
        usable.groupBy("label", "same").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("vector").alias("vector")
        ),
        "vector_points",
    )
    sized = points.select("node", "n", "vector", "label", (F.octet_length("vector") / 8).cast("int").alias("width"))
    wanted = min(MAX_PIVOTS, points.count() // PER_PIVOT)
    chosen = sized.orderBy(F.xxhash64("node"), "node").limit(wanted).collect() if wanted else []
    pivots: dict = {}
    for r in chosen:
        pivots.setdefault((r["label"], r["width"]), []).append(r["vector"])
    pivots = {k: _spaced(_unit(matrix(v))) for k, v in pivots.items()}

    cells = stage(_cells(sized, pivots, radius), "vector_cells")
    tiles = tiled(cells.where("home"), cells, ["label", "width", "cell"], "node")
    found = stage(
        tiles.groupBy("label", "width", "cell", "left_part", "right_part").applyInPandas(
            lambda tile: _links(tile, min_cosine), "node long, n_links long, reached long"
        ),
        "vector_links",
    )
    direct = found.groupBy("node").agg(F.sum("n_links").alias("found"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    named = (
        points.select("label", "same", "node", "n")
        .join(direct, "node", "left")
        .join(groups, "node", "left")
        .select("label", "same", "n", "found", F.coalesce("component_id", "node").alias("component_id"))
    )
    joined = rows.join(named, ["label", "same"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("n") - 1 + F.coalesce("found", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
