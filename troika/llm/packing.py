"""Pack token sequences of documents into as few sequences of a fixed length as best fit can.

Packing runs in rounds over all documents at once. In a round documents and the
gaps of the open sequences are sorted by size together, and every gap takes the
largest document that fits it and that no smaller gap takes. Where several
documents have the same gap next, their rank decides, and the others go on to the
gaps after it. Gaps shrink and the next round begins. Longer documents come
first, and new sequences are opened when no gap is left for any document.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troika.llm.staging import running_total, stage, stage_in_order

LIMIT = 2048
# Stands at the end of every document.
END = 0
# Words whose tokens a task remembers.
MAX_REMEMBERED = 500_000
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPACE = r"\p{White_Space}"
_WORDS = regex.compile(rf"{_ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?!\P{{White_Space}})|{_SPACE}+")
# The same for texts of ASCII characters only, and faster.
_ASCII_WORDS = re.compile(rf"{_ENDINGS}| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def _byte_values() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for: visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteBpe(dict):
    """Tokens of words as little-endian 32-bit integers, for a byte-level vocabulary whose ids rise with the merges.

    Made from the text of the vocabulary's JSON file. Words are encoded when first asked for.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        values = _byte_values()
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merges.encode_ordinary(word), "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All tokens of ``text``; the names of special tokens in it stand for these."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        parts = self.split.split(text) if self.split else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.special[part])
            else:
                out += map(self.__getitem__, (_ASCII_WORDS if part.isascii() else _WORDS).findall(part))
        return b"".join(out)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> ByteBpe:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return ByteBpe(definition)


def token_pieces(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """The tokens of every row of ``docs(doc_id, text)``, in pieces of up to ``limit``.

    ``vocabulary`` is the text of the vocabulary's file. Returns ``doc_id,
    piece`` (from 0), ``start`` (tokens of the document before the piece),
    ``length`` and ``ids`` (binary, little-endian 32-bit integers). Texts are
    encoded whole, and ``END`` follows each; a null text counts as empty. Only
    what is longer than ``limit`` is cut, and all pieces but the first are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        end = np.array([END], "<u4").tobytes()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % limit or limit, total + 1, limit)] if total > limit else [0, total]
                rows += [(doc_id, i, a, z - a, ids[4 * a : 4 * z]) for i, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _round(items: DataFrame, gaps: DataFrame, longest: int) -> tuple[DataFrame, DataFrame]:
    """``items(item, length)`` with ``sequence_id``, null where no gap was left, and ``gaps(sequence_id, room)`` after that.

    A gap that is certain to hold several items counts as so many equal gaps.
    Going up in size, an item opens a bracket and a gap closes one: each gap gets
    the item of the bracket that it closes. Both ends of a bracket are neighbours
    among all ends of one depth, and a depth has two ends for each size at most.
    """
    times = F.greatest(F.floor(F.col("room") / longest), F.lit(1))
    shares = gaps.withColumn("times", times).select(
        F.floor(F.col("room") / F.col("times")).alias("size"), F.lit(1).alias("closes"), "sequence_id", "room",
        F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("item"),
    )
    none = F.lit(None).cast("long")
    both = items.select(F.col("length").alias("size"), F.lit(0).alias("closes"), none.alias("sequence_id"), none.alias("room"), "item").unionByName(shares)
    ordered = stage_in_order(both, ["size", "closes", "sequence_id", "item"], "packing_sizes").withColumnRenamed("piece", "part")
    depth = running_total(ordered, [], F.col("part"), [F.col("at")], 1 - 2 * F.col("closes"), "depth")
    bracket = Window.partitionBy(F.col("depth") + F.col("closes")).orderBy("at")
    paired = depth.select(
        "closes", "item", "size", "room",
        F.when(F.col("closes") == 1, F.col("sequence_id")).otherwise(F.lead("sequence_id").over(bracket)).alias("sequence_id"),
        F.when(F.lag("closes").over(bracket) == 0, F.lag("size").over(bracket)).otherwise(0).alias("taken"),
    )
    done = stage(paired, "packing_round")
    rest = done.where("closes = 1").groupBy("sequence_id").agg((F.first("room") - F.sum("taken")).alias("room"))
    return done.where("closes = 0").select("item", F.col("size").alias("length"), "sequence_id"), rest.where("room > 0")


def _packed(items: DataFrame, limit: int) -> list[DataFrame]:
    """``item, length, sequence_id`` of all ``items(item, length)``, by round."""
    # Two of these never share a sequence, so each opens its own.
    rounds = [items.where(F.col("length") > limit // 2).withColumn("sequence_id", F.col("item"))]
    gaps = rounds[0].select("sequence_id", (limit - F.col("length")).alias("room")).where("room > 0")
    opened = 0
    for above, upto in ((limit // 4, limit // 2), (0, limit // 4)):
        left = items.where((F.col("length") > above) & (F.col("length") <= upto))
        while True:
            none = F.lit(None).cast("long")
            sizes = left.select("length", none.alias("room")).unionByName(gaps.select(none.alias("length"), "room"))
            count, total, shortest, longest, room = sizes.agg(
                F.count("length"), F.sum("length"), F.min("length"), F.max("length"), F.max("room")
            ).first()
            if not count:
                break
            if (room or 0) < shortest:
                # As many as the items need at least, by their tokens and by their number.
                more = max(-(-total // limit), -(-count // (limit // shortest)))
                new = items.sparkSession.range(opened, opened + more).select((-1 - F.col("id")).alias("sequence_id"), F.lit(limit).cast("long").alias("room"))
                gaps, opened = gaps.unionByName(new), opened + more
            fitted, gaps = _round(left, gaps, longest)
            rounds.append(fitted.where("sequence_id is not null"))
            left = fitted.where("sequence_id is null").select("item", "length")
    return rounds


def pack(pieces: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``pieces`` with the sequence that each goes to, and its offset there.

    ``length`` must be 1 to ``limit``. Adds ``sequence_id``, a long without
    further meaning, and ``offset``; the pieces of a sequence follow each other
    without gaps. Equal rows are packed one by one, and all other columns are
    carried along. No rows give no rows.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage(pieces.select(F.struct(*kept).alias("row"), F.col("length").cast("long").alias("length"), F.monotonically_increasing_id().alias("item")), "packing")
    found = None
    for number, part in enumerate(_packed(rows.select("item", "length"), limit)):
        part = part.withColumn("round", F.lit(number))
        found = part if found is None else found.unionByName(part)
    before = Window.partitionBy("sequence_id").orderBy("round", "item").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select("item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return rows.select("row", "item").join(placed, "item").select("row.*", "sequence_id", "offset")
