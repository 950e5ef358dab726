"""Staged datasets, reports and text sinks.

A dataset folder is complete only when Spark's commit wrote its ``_SUCCESS``
marker, so a job stopped half-way leaves a folder that a rerun recomputes.
Writes always overwrite their own folder and never a folder the plan reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troika.session import join_path

SUCCESS_MARKER = "_SUCCESS"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset folder counts as written only when its success marker exists."""
    return path_exists(spark, join_path(path, SUCCESS_MARKER))


def write_stage(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staged Parquet dataset."""
    return spark.read.parquet(path)


def write_report(
    df: DataFrame,
    path: str,
    order: Sequence[Column],
    sep: str = ";",
    header: bool = True,
    columns: Sequence[Column] | None = None,
) -> None:
    """Write ``df`` as one sorted delimited file with a header, overwriting ``path``.

    Rows are sorted on the typed columns of ``df`` and only then rendered
    by ``columns`` (default: as they are). Fields holding the separator or a
    quote are quoted, with inner quotes doubled (RFC 4180). One file in order
    takes one writer: it sorts the rows itself, spilling to disk as needed, so
    the order doesn't depend on how partitions are brought together.
    """
    sorted_rows = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        sorted_rows = sorted_rows.select(*columns)
    (
        sorted_rows.write.mode("overwrite")
        .option("sep", sep)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


def write_lines(lines: Column | str, df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one unquoted, headerless text line per row, overwriting ``path``."""
    out = df.select((F.col(lines) if isinstance(lines, str) else lines).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def fixed_decimals(c: Column | str, places: int = 2) -> Column:
    """A decimal or double as text with exactly ``places`` decimals and a point; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(f"decimal(38,{places})").cast("string")
