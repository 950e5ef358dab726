"""Structured Streaming versions of the counting and price jobs.

Inputs are file streams (new Parquet files landing in a folder). Aggregates
keep their running state in Spark's state store; each micro-batch's updated
rows are written to ``<out>/batch_id=<n>`` with an overwrite, so a batch
replayed after a restart rewrites the same folder and nothing is counted
twice. The current result is the latest row per key across batches; every
so many batches that result is folded into a snapshot, after which reads
start from the snapshot instead of the whole history.
"""

from troika.streaming.core import compact, latest_rows, run_to_completion, stream_table

__all__ = ["compact", "latest_rows", "run_to_completion", "stream_table"]
