"""Drop lines that repeat an earlier line exactly or but for one character.

Deleting one character from each of two lines one edit apart can make them
equal. So every line is indexed under all its variants with one character
deleted, equal variants are joined, and the edit distance of the joined lines
is checked. Only lines that can have a partner are expanded: one edit leaves the
first or the second half of a line as it was, so a line whose halves occur
nowhere else has none. Exact repeats are grouped by hash, whatever their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troika.llm.staging import stage

# In shorter lines one character makes too much of a difference: only exact repeats count.
MIN_CHARS = 20
# Lines up to which a list of them is sent to every task: 40 bytes each.
MAX_BROADCAST = 200_000
# Characters of a line that are varied together.
BLOCK = 128


def normalised(line: Column) -> Column:
    """Lower case, white space runs as one space, none at the ends."""
    # Single spaces, which are most of the white space, are passed over.
    return F.trim(F.regexp_replace(F.lower(line), r"\s{2,}|[^\S ]", " "))


def _split_once(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the lines of ``text``, which is split once, however often the functions in ``use`` look up a line."""
    return F.get(F.transform(F.array(F.split(text, "\n")), use), F.lit(0))


def _half_hashes(length: Column) -> list[Column]:
    first = F.floor(length / 2).cast("int")
    return [
        F.xxhash64(F.lit("first"), length, F.left("line", first)),
        F.xxhash64(F.lit("last"), length, F.right("line", length - first)),
    ]


def _first_lines(docs: DataFrame) -> DataFrame:
    """One row per distinct line that isn't blank: its hash, first place and the hashes of its halves.

    A line of n characters meets others of n and of n + 1 characters, so it is
    halved as a line of n and of n - 1: whatever the edit, one half agrees. Lines
    under ``MIN_CHARS`` characters have no halves, as they only meet their equals.
    """
    # The hash is selected first: beside the lines it would be taken of the whole text for each of them.
    hashed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = hashed.select(
        "doc_id", "row", F.posexplode(F.transform(F.split("text", "\n"), normalised)).alias("line_no", "line")
    ).where("line != ''")
    n = F.char_length("line")
    # Equal lines have equal halves. As keys they are taken before the rows are sorted, so the sort holds no text.
    return lines.groupBy(
        F.xxhash64("line").alias("h1"),
        F.xxhash64(F.lit("line"), "line").alias("h2"),
        F.when(n >= MIN_CHARS, F.array(*_half_hashes(n))).alias("halves"),
        F.when(n >= MIN_CHARS, F.array(*_half_hashes(n - 1))).alias("halves_as_longer"),
    ).agg(F.min(F.struct("doc_id", "line_no", "row")).alias("place"))


def _small(df: DataFrame) -> DataFrame:
    """``df``, sent to every task if a count shows that it is small enough."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST else df


def _candidates(firsts: DataFrame) -> DataFrame:
    """``place`` of each line that may be one edit from another, and where to vary it.

    The flags say which half of the line is to be varied, being the one that
    isn't shared, and for what: ``replace`` and ``whole`` to meet lines as long
    and longer ones, ``add`` to meet shorter ones.
    """
    halves = firsts.select("place", F.posexplode("halves").alias("side", "half"), F.lit(False).alias("longer")).unionByName(
        firsts.select("place", F.posexplode("halves_as_longer").alias("side", "half"), F.lit(True).alias("longer"))
    )
    shared = stage(
        halves.groupBy("half")
        .agg(F.count_if(~F.col("longer")).alias("alike"), F.count_if("longer").alias("longer_ones"))
        .where("alike > 1 or (alike = 1 and longer_ones > 0)"),
        "line_halves",
    )
    own, vary = ~F.col("longer"), F.col("side") == 0
    flags = {
        "replace": own & (F.col("alike") > 1),
        "whole": own & (F.col("longer_ones") > 0),
        "add": F.col("longer"),
    }
    found = halves.join(_small(shared), "half").groupBy("place")
    return found.agg(
        *[F.bool_or(cond & (vary if part == "last" else ~vary)).alias(f"{kind}_{part}") for kind, cond in flags.items() for part in ("first", "last")]
    )


def _texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates with their normalised line, read again from the row where each first stands."""
    wanted = candidates.groupBy(F.col("place.row").alias("_row")).agg(F.collect_list(F.struct("*")).alias("found"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text").join(_small(stage(wanted, "line_rows")), "_row")
    lines = _split_once(
        F.col("text"), lambda lines: F.transform("found", lambda f: f.withField("line", normalised(F.get(lines, f["place"]["line_no"]))))
    )
    return rows.select(F.inline(lines)).dropDuplicates(["place"])


def _variants(lines: DataFrame) -> DataFrame:
    """The keys under which lines one edit apart meet.

    A replaced character: both lines without their i-th character, together
    with i. An added one: the longer line without a character, and the shorter
    line whole. All lines under a key of the first kind are one edit apart;
    under the second kind each is one edit from the whole line there. A key is
    made of the changed block's variant and of one hash each for all before
    and after it, so that long lines are not hashed anew for every character.
    """
    start = F.col("block") * BLOCK
    n = F.char_length("line")
    # The character in the middle of an odd line counts to the last half.
    ends_in_first, ends_in_last = start < F.floor(n / 2) + 1, start + BLOCK >= F.floor((n - 1) / 2)
    blocks = lines.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor(n / BLOCK).cast("int")))).select(
        "place",
        "block",
        *[((F.col(f"{k}_first") & ends_in_first) | (F.col(f"{k}_last") & ends_in_last)).alias(k) for k in ("replace", "add", "whole")],
        F.xxhash64(F.left("line", start)).alias("before"),
        F.substring("line", start + 1, F.lit(BLOCK + 1)).alias("own"),
        F.xxhash64(F.substring("line", start + BLOCK + 1, n)).alias("after"),
        F.xxhash64(F.substring("line", start + BLOCK + 2, n)).alias("after_longer"),
    )
    block = F.left("own", F.lit(BLOCK))
    places = F.when(F.length("own") > 0, F.sequence(F.lit(1), F.char_length(block))).otherwise(F.array().cast("array<int>"))

    def without(text: Column, i: Column) -> Column:
        return F.concat(F.left(text, i - 1), F.substring(text, i + 1, F.lit(BLOCK + 1)))

    def key(hashed: Column, kind: str) -> Column:
        return F.struct(hashed.alias("key"), F.lit(kind).alias("kind"))

    none = F.array().cast("array<struct<key:bigint,kind:string>>")
    replaced = F.transform(places, lambda i: key(F.xxhash64(F.lit("same"), "block", i, "before", without(block, i), "after"), "replaced"))
    added = F.transform(places, lambda i: key(F.xxhash64("block", "before", without(F.col("own"), i), "after_longer"), "added"))
    whole = F.array(key(F.xxhash64("block", "before", block, "after"), "whole"))
    made = [F.when(F.col(k), v).otherwise(none) for k, v in (("replace", replaced), ("add", added), ("whole", whole))]
    return blocks.select("place", F.inline(F.concat(*made)))


def near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``place`` of distinct lines that are one edit from an earlier one.

    The lines under one key differ in one character at one place, or are one
    line with a character added, so there are only so many; each is paired with
    the earliest that it is one edit from.
    """
    texts = stage(_texts(docs, stage(_candidates(firsts), "line_candidates")), "line_texts")
    under = Window.partitionBy("key")
    entire = F.min(F.when(F.col("kind") == "whole", F.col("place"))).over(under)
    # Longer lines meet the whole line; the whole line meets the earliest of the longer ones.
    partner = F.when(F.col("kind") == "added", entire).otherwise(F.min("place").over(under))
    pairs = _variants(texts).select("place", partner.alias("earlier")).where("earlier < place").distinct()
    other = texts.select(F.col("place").alias("earlier"), F.col("line").alias("other"))
    near = pairs.join(texts.select("place", "line"), "place").join(other, "earlier")
    return near.where(F.levenshtein("line", "other", 1) >= 0).select("place").distinct()


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and ``dropped_lines``.

    Lines are compared in lower case with white space evened out. Earliest is
    the smallest ``doc_id`` (null first), then the smallest line number. A line
    is dropped if an earlier one equals it or, both having ``MIN_CHARS``
    characters and more, is one inserted, deleted or replaced character away;
    what stays is unchanged and in order. Blank lines always stay. Null texts stay null; a text of
    which no line stays becomes empty. Rows repeated with one id and text keep
    the same lines. All columns of ``docs`` are returned.
    """
    firsts = stage(_first_lines(docs), "line_firsts")
    near = stage(near_repeats(docs, firsts), "line_near")
    kept = (
        firsts.select("place")
        .join(near, "place", "left_anti")
        .groupBy(F.col("place.row").alias("_row"))
        .agg(F.collect_set("place.line_no").alias("_kept"))
    )
    columns = [c for c in docs.columns if c != "dropped_lines"]
    # In a struct, so that no column's name meets one of those below.
    own = F.struct(*[c for c in columns if c != "text"]).alias("_own")
    joined = docs.select(own, "text", F.xxhash64("doc_id", "text").alias("_this")).join(kept, F.col("_this") == F.col("_row"), "left")
    kept_lines = F.coalesce("_kept", F.array().cast("array<int>"))

    def staying(lines: Column) -> Column:
        blank = F.array_compact(F.transform(lines, lambda line, i: F.when(~F.rlike(line, F.lit(r"\S")), i)))
        return F.transform(F.array_sort(F.concat(kept_lines, blank)), lambda i: F.get(lines, i))

    return (
        joined.withColumn("_lines", _split_once(F.col("text"), staying))
        .withColumn("dropped_lines", F.coalesce(F.size(F.split("text", "\n")) - F.size("_lines"), F.lit(0)))
        .withColumn("text", F.array_join("_lines", "\n"))
        .select(*[F.col("text") if c == "text" else F.col("_own")[c].alias(c) for c in columns], "dropped_lines")
    )


def dedup_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out, the same columns, and ``n_chars``, if there, counted anew."""
    out = dedup_lines(docs)
    if "n_chars" in docs.columns:
        counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, counted).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
