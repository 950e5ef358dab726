"""Mix sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has queued up
to and including it, divided by the source's target. Sorted by that time, the
sources advance side by side at the speed of their weights, and cutting the
sequence at the word budget leaves each source near its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troika.llm.staging import SLICES, hash_slice, running_total, stage

# A source is read at most this many times over.
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source of ``sizes(source, size)``.

    Sources by code point, null last, weigh 1, 2, 3 and so on in turn and share
    the sum of all sizes. No target passes ``MAX_PASSES`` times its source's
    size; what is over is shared again by weight. With the sources in order of
    size per weight, the common level is the largest one that any number of full
    sources leaves to the rest. ``line`` numbers the sources from 1.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    by_name = Window.orderBy(F.col("source").isNull(), F.encode(F.col("source"), "UTF-8"))
    weighed = per_source.withColumn("line", F.row_number().over(by_name)).select(
        "source",
        "line",
        "source_size",
        ((F.col("line") - 1) % 3 + 1).alias("weight"),
        (F.col("source_size") * MAX_PASSES).alias("cap"),
    )
    order = [F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    fuller = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fuller), F.lit(0)))
        / F.sum("weight").over(rest),
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "line", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with how often the mix takes each row.

    Adds ``size`` (words; null text: 0), ``source_size``, ``target``,
    ``copies`` and ``taken``, which is ``size`` times ``copies``; a column that
    has one of these names already is replaced. The order within a source is a
    hash of id and text, so reruns agree, and repeated rows queue one after
    the other. Texts without words are never taken. Other columns than
    ``doc_id``, ``source`` and ``text`` are carried along and should be few.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in docs.columns if c != "text" and c not in added]
    rows = stage(
        docs.select(
            # In a struct, so that no column's name meets one of those below.
            F.struct(*kept).alias("own"),
            "source",
            F.xxhash64("doc_id", "text").alias("_row"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix_sizes",
    )
    targets = stage(source_targets(rows), "mix_targets").withColumnRenamed("source", "_source")
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    sized = rows.join(targets, rows["source"].eqNullSafe(F.col("_source"))).drop("_source")

    shuffled = F.xxhash64(F.lit(seed), F.col("_row"))
    queue = stage(sized.where("size > 0"), "mix_queue")
    queue = running_total(queue, ["line"], hash_slice(shuffled), [shuffled, F.col("_row")], F.col("size"), "_queued")
    passes = F.least(F.lit(MAX_PASSES), F.ceil(F.col("target") / F.col("source_size"))).cast("int")
    turns = queue.withColumn("_pass", F.explode(F.sequence(F.lit(0), passes - 1))).withColumn(
        "_finish", (F.col("_pass") * F.col("source_size") + F.col("_queued")) / F.col("target")
    )
    # Even slices up to the time when all sources reach their target, ever wider ones beyond.
    late = F.log2(F.greatest("_finish", F.lit(1.0)))
    piece = F.floor(F.least("_finish", F.lit(1.0)) * SLICES + late * (SLICES // 4)).cast("int")
    mixed = running_total(
        stage(turns, "mix_turns"), [], piece, [F.col(c) for c in ("_finish", "line", "_queued")], F.col("size"), "_mixed"
    )
    out = ["own", "size", "source_size", "target"]
    copies = (
        mixed.groupBy(*out, "line", "_queued")
        .agg(F.count_if(F.col("_mixed") <= budget).alias("copies"))
        .select(*out, "copies")
    )
    wordless = sized.where("size = 0").select(*out, F.lit(0).cast("long").alias("copies"))
    return copies.unionByName(wordless).select("own.*", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns of ``docs``.

    Repeated rows with one id and text all get the largest count among them.
    """
    marked = docs.select(F.struct("*").alias("own"), F.xxhash64("doc_id", "text").alias("_row"))
    copies = (
        mix(docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("_key")), seed)
        .where("copies > 0")
        .groupBy("_key")
        .agg(F.max("copies").cast("int").alias("_copies"))
    )
    joined = marked.join(copies, F.col("_row") == F.col("_key"))
    return joined.select("own", F.explode(F.sequence(F.lit(1), "_copies"))).select("own.*")
