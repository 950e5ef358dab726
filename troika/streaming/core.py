"""Stream sources, the idempotent upsert sink and reading the current result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from troika.session import join_path
from troika.sources.files import hadoop_fs, is_complete, path_exists

BATCH_COL = "batch_id"


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    The file stream source watches folders and globs; a pattern lets a single
    file (or a table folder) be the source without widening what it reads.
    """
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet files appearing at ``path`` (folder, file or glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _upsert_writer(out_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(join_path(out_dir, f"{BATCH_COL}={batch_id}"))

    return write


def run_to_completion(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    sink: str = "upsert",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``.

    ``sink="upsert"`` writes each micro-batch's changed rows to its own
    batch folder (for running aggregates), after ``prepare`` if given; ``sink="append"`` appends rows to
    a Parquet file sink whose commit log keeps output exactly-once.
    """
    writer = updates.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if sink == "upsert":
        query = writer.outputMode(output_mode).foreachBatch(_upsert_writer(out_dir, prepare)).start()
    else:
        query = writer.outputMode("append").format("parquet").option("path", out_dir).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


SNAPSHOT_DIR = "_snapshots"
SNAPSHOT_PREFIX = "upto="


def _children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of the complete sub-folders ``<prefix><n>`` of ``folder``."""
    if not path_exists(spark, folder):
        return []
    fs, base = hadoop_fs(spark, folder)
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if is_complete(spark, join_path(folder, name)):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def written_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Ids of the micro-batches whose updates are completely written."""
    return _children(spark, out_dir, f"{BATCH_COL}=")


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The highest batch id covered by a complete snapshot, if any."""
    found = _children(spark, join_path(out_dir, SNAPSHOT_DIR), SNAPSHOT_PREFIX)
    return found[-1] if found else None


def _newest(
    spark: SparkSession,
    out_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    last: int | None = None,
    order: Sequence[str] = (BATCH_COL,),
) -> DataFrame:
    """Newest row per key, by ``order``, among the latest snapshot and the batches after it (up to ``last``)."""
    upto = latest_snapshot(spark, out_dir)
    written = spark.read.parquet(out_dir)
    if last is not None:
        written = written.where(F.col(BATCH_COL) <= last)
    if upto is not None:
        snap = spark.read.parquet(join_path(out_dir, SNAPSHOT_DIR, f"{SNAPSHOT_PREFIX}{upto}"))
        batch_type = written.schema[BATCH_COL].dataType
        written = written.where(F.col(BATCH_COL) > upto).unionByName(
            snap.withColumn(BATCH_COL, F.lit(upto).cast(batch_type))
        )
    newest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_rows(
    spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str], order: Sequence[str] = (BATCH_COL,)
) -> DataFrame:
    """The newest value row per key across all written micro-batches.

    Newest is the row of the last batch, or the greatest by ``order``, which
    makes the result independent of the order of arrival.

    With a snapshot covering batches up to s, only the snapshot and the
    batch folders after s are read (partition pruning skips the older
    folders). ``max_by`` is an aggregate with a partial (map-side) step, so
    a key updated in many batches never gathers its history in one task.
    """
    return _newest(spark, out_dir, keys, values, order=order)


def compact(
    spark: SparkSession,
    out_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    every: int = 50,
    order: Sequence[str] = (BATCH_COL,),
) -> int | None:
    """Fold the batches written since the last snapshot into a new snapshot.

    Runs only when at least ``every`` batches arrived since the last
    snapshot. The snapshot is written under ``_snapshots/upto=<last batch>``
    and counts only once its success marker exists, so a stop during
    compaction leaves the previous state readable. Nothing is deleted.
    Returns the batch id the new snapshot covers, or None.
    """
    batches = written_batches(spark, out_dir)
    upto = latest_snapshot(spark, out_dir)
    newer = [b for b in batches if upto is None or b > upto]
    if len(newer) < max(1, every):
        return None
    last = newer[-1]
    rows = _newest(spark, out_dir, keys, values, last, order)
    rows.write.mode("overwrite").parquet(join_path(out_dir, SNAPSHOT_DIR, f"{SNAPSHOT_PREFIX}{last}"))
    return last
