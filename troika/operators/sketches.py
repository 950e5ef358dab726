"""Frequent items in one bounded-memory pass (Misra-Gries summaries).

Each task folds its rows into a summary of at most ``k`` counters; a word's
summary count undercounts its true count in that task by at most
``rows_in_task / (k + 1)``. Summing the per-task counts therefore gives, for
every word, an estimate ``est`` with ``true - N / (k + 1) <= est <= true``
over all N tokens. Only ``k`` rows per task are shuffled, whatever the data
size or skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.session import materialize

SUMMARY_SCHEMA = "item string, cnt long, task_rows long"


def misra_gries(items: DataFrame, column: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``column``: rows ``item, cnt, task_rows``.

    Each task emits at most k item rows and one row with ``item`` NULL that
    carries the number of rows it read (in ``task_rows``).
    """

    # Defined inside so that the task closure ships by value, with no import of this package.
    def fold(summary: dict[str, int], batch_counts: pd.Series) -> dict[str, int]:
        """Add weighted counts to a summary, then shrink it back to k counters."""
        for item, cnt in batch_counts.items():
            summary[item] = summary.get(item, 0) + int(cnt)
        if len(summary) > k:
            cut = sorted(summary.values(), reverse=True)[k]
            summary = {w: c - cut for w, c in summary.items() if c > cut}
        return summary

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, int] = {}
        seen = 0
        for pdf in batches:
            col = pdf[column].dropna()
            seen += len(col)
            if len(col):
                summary = fold(summary, col.value_counts(sort=False))
        rows = [(w, c, 0) for w, c in summary.items()]
        rows.append((None, 0, seen))
        yield pd.DataFrame(rows, columns=["item", "cnt", "task_rows"])

    return items.select(column).mapInPandas(summarise, SUMMARY_SCHEMA)


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items whose share of all non-NULL rows is at least ``support``.

    Every item with true count >= support * N is returned; none with true
    count < (support - error) * N; each ``cnt`` is within ``error * N`` below
    the truth. Needs ``0 < error <= support``.
    """
    if not 0 < error <= support:
        raise ValueError("need 0 < error <= support")
    k = int(1.0 / error) + 1
    summaries = misra_gries(items, column, k)
    # At most k rows per task: written once, so the summarising pass is not repeated
    # for the total below.
    totals = materialize(
        summaries.groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("task_rows").alias("task_rows"))
    )
    n_rows = totals.where(F.col("item").isNull()).select(F.sum("task_rows")).scalar()
    # est >= true - N/(k+1) > true - error*N, so a cut at (support - error) * N keeps every
    # item at or above support, and est <= true drops every item below support - error.
    cut = (F.lit(support - error) * n_rows)
    return totals.where(F.col("item").isNotNull() & (F.col("cnt") >= cut)).select(
        F.col("item").alias(column), F.col("cnt").cast("long").alias("cnt")
    )
