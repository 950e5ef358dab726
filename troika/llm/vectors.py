"""Vectors as packed doubles, for work in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id`` as long, ``others`` and ``vector``: the components as packed doubles.

    ``vector`` is null where the embedding is null, empty, zero or holds a null
    or a component that isn't finite.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), *others, F.col("embedding").cast("array<double>").alias("embedding")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for v in b["embedding"]:
                x = np.zeros(0) if v is None else np.array(v, dtype=float) + 0.0  # minus zero becomes zero
                out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield b[["vec_id", *others]].assign(vector=out)

    kinds = ", ".join(f"{c} {k}" for c, k in rows.dtypes if c != "embedding")
    return rows.mapInPandas(run, f"{kinds}, vector binary")


def matrix(column: Iterable[bytes], size: int | None = None) -> np.ndarray:
    """One row per packed vector; all must have the same number of components."""
    values = [bytes(v) for v in column]
    width = len(values[0]) // 8 if values else size or 0
    return np.frombuffer(b"".join(values), dtype=float).reshape(len(values), width)
