"""Rebuild conversations from messages that quote each other.

Quoted passages are told by their ``>`` marks and looked up, by a hash of their
normalised text, among what earlier messages said themselves. If a passage
answers a deeper quote, a message that said it in answer to the same words goes
first, so that a short answer such as "Yes." isn't taken for another's. A passage
that nobody said as a whole is looked up by its sentences and lines. The message that
a reply quotes at the shallowest level is its parent; replies and parents make
up the conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troika.llm.staging import SLICES, running_total, stage

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
# A line that announces a quote, as mail programs write it.
_ANNOUNCED = re.compile(r"[^\n]{0,200}\b(?:wrote|writes|said|schrieb|a écrit|escribió|ha scritto)\s*:\s*", re.IGNORECASE)
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])\s*")


def _hash(plain: str) -> int:
    return xxhash.xxh64_intdigest(plain.encode("utf-8", "surrogatepass")) - 2**63


def _lines(text: str) -> list[tuple[int, str]]:
    """Level and content of each line, without those that announce a quote."""
    out: list[tuple[int, str]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if level:
            # The line may stand right above the quote or before a blank one, and may be quoted itself.
            above = next((i for i in range(len(out) - 1, max(len(out) - 3, -1), -1) if out[i][1].strip()), None)
            if above is not None and out[above][0] < level and _ANNOUNCED.fullmatch(out[above][1]):
                del out[above]
        out.append((level, line[marks.end() :] if marks else line))
    return out


def passages(text: str | None) -> tuple[str, list[tuple[int, int, int, int | None, dict[int, int]]]]:
    """What a message says itself, and its passages as (level, hash, characters, answer, parts).

    A passage is a run of lines of one quote level (0: not quoted) without a
    blank one between. Case and white space don't count, so quotes that were
    wrapped anew still agree. Answer is a hash of the passage and the one that it
    answers, being the last before it if that is quoted one level deeper. Parts are the hashes of the passage's sentences and
    lines with their characters. Blank lines around quotes are dropped.
    """
    runs: list[tuple[int, list[str]]] = []
    own: list[str] = []
    last = -1
    for level, content in _lines(text or ""):
        if level == 0:
            own.append(content)
        if not content.strip():
            last = -1
        elif level == last:
            runs[-1][1].append(content)
        else:
            runs.append((level, [content]))
            last = level
    found = []
    above: tuple[int, str] = (0, "")
    answered = ""
    for level, lines in runs:
        even = [" ".join(line.lower().split()) for line in lines]
        plain = " ".join(even)
        parts = {part for part in (*_SENTENCE_END.split(plain), *even) if part}
        # Further passages of one level answer the same words.
        answered = above[1] if above[0] == level + 1 else answered if above[0] == level else ""
        answer = _hash(f"{plain}\n{answered}") if answered else None
        found.append((level, _hash(plain), len(plain), answer, {_hash(part): len(part) for part in parts}))
        above = level, plain
    return re.sub(r"\n{3,}", "\n\n", "\n".join(own)).strip("\n"), found


def _parsed(messages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = [passages(t) for t in b["text"]]
            found = [[{"passage": i, "level": v, "hash": h, "chars": c} for i, (v, h, c, _, _) in enumerate(d[1])] for d in done]
            answers = [
                [{"passage": i, "level": v, "hash": a, "chars": c} for i, (v, _, c, a, _) in enumerate(d[1]) if a is not None] for d in done
            ]
            parts = [
                [{"passage": i, "level": v, "hash": h, "chars": c} for i, (v, _, _, _, p) in enumerate(d[1]) for h, c in p.items()]
                for d in done
            ]
            yield b.assign(text=[d[0] for d in done], passages=found, answers=answers, parts=parts)

    rows = messages.select(
        F.col("message_id").cast("long").alias("message_id"),
        F.coalesce(F.col("sent").cast("long"), F.lit(0)).alias("sent"),
        F.col("author").cast("string").alias("author"),
        F.col("text").cast("string").alias("text"),
    )
    found = "array<struct<passage int, level int, hash long, chars int>>"
    return rows.where("message_id is not null").dropDuplicates(["message_id"]).mapInPandas(
        run, f"message_id long, sent long, author string, text string, passages {found}, answers {found}, parts {found}"
    )


def _holders(each: DataFrame) -> DataFrame:
    """``message_id, passage, level, chars, holder``: the latest earlier message that said what is quoted.

    Text that very many messages hold is cut into pieces of time: the latest
    holder is looked up in the same piece, else in the ones before.
    """
    at = F.struct("sent", "message_id")
    original = F.when(F.col("level") == 0, at)
    order = [F.col("sent"), F.col("message_id"), F.desc("level")]
    within = Window.partitionBy("hash", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("hash").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        each.groupBy("hash", "piece")
        .agg(F.max(original).alias("latest"), F.max("level").alias("deepest"))
        .withColumn("carried", F.max("latest").over(before))
        .where("deepest > 0")
        .select("hash", "piece", "carried")
    )
    return (
        each.withColumn("near", F.max(original).over(within))
        .where("level > 0")
        .join(carried, ["hash", "piece"])
        .withColumn("holder", F.coalesce("near", "carried"))
        .where("holder is not null")
        .select("message_id", "passage", "level", "chars", "holder")
    )


def _parents(parsed: DataFrame, piece: Column) -> DataFrame:
    """``message_id, parent_id`` of every message that quotes an earlier one.

    Each quoted passage goes to the latest earlier message that said it in answer
    to the same words, else to the latest with that passage.
    If there is none, each of its sentences and lines goes to the latest earlier
    message with that one.
    """
    each = stage(
        parsed.select("message_id", "sent", F.inline("passages")).withColumn("piece", piece), "quote_passages"
    )
    own = ["message_id", "passage"]
    answers = stage(parsed.select("message_id", "sent", F.inline("answers")).withColumn("piece", piece), "quote_answers")
    exact = stage(_holders(answers), "quote_holders")
    found = stage(exact.unionByName(_holders(each).join(exact, own, "left_anti")), "quote_holders")
    unknown = stage(each.where("level > 0").select(own).join(found, own, "left_anti"), "quote_unknown")
    if not unknown.isEmpty():
        parts = parsed.select("message_id", "sent", F.inline("parts")).withColumn("piece", piece)
        wanted = stage(parts.where("level > 0").join(unknown, own, "left_semi"), "quote_parts")
        said = parts.where("level = 0").join(wanted.select("hash").distinct(), "hash", "left_semi")
        found = found.unionByName(_holders(stage(wanted.unionByName(said), "quote_parts")))
    held = found.groupBy("message_id", "holder").agg(F.min("level").alias("level"), F.sum("chars").alias("chars"))
    best = F.max_by("holder", F.struct(-F.col("level"), F.col("chars"), F.col("holder")))
    return held.groupBy("message_id").agg(best.alias("parent")).select("message_id", F.col("parent.message_id").alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without the quotes.

    ``messages`` has ``message_id, sent`` (a long that rises with time),
    ``author`` and ``text``. Returns ``conversation_id`` (the id of its first
    message), ``position`` from 0, ``message_id, parent_id`` (null for the first
    message), ``depth, author`` and ``text``. Messages stand in order of time,
    which puts each after the one it answers. Quotes are known by whole passages,
    else by whole sentences or lines. A message that quotes nothing known starts
    a conversation. Rows without an id are left out, repeated ids
    count once, null times come first and null texts are empty.
    """
    parsed = stage(_parsed(messages), "quotes")
    first, last = parsed.agg(F.min("sent"), F.max("sent")).first()
    width = max(1, -(-((last or 0) - (first or 0) + 1) // SLICES))
    piece = F.floor((F.col("sent") - F.lit(first or 0)) / F.lit(width)).cast("int")
    parents = stage(_parents(parsed, piece), "quote_parents")

    # Every message looks at its parent, then at that one's parent's parent, and so on.
    ups = stage(
        parsed.select("message_id").join(parents, "message_id", "left").select(
            "message_id", F.coalesce("parent_id", "message_id").alias("up"), F.col("parent_id").isNotNull().cast("int").alias("depth")
        ),
        "quote_roots",
    )
    while True:
        above = ups.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        if ups.join(above.where("more > 0"), "up", "left_semi").isEmpty():
            break
        ups = stage(ups.join(above, "up").select("message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth")), "quote_roots")

    told = stage(
        parsed.drop("passages", "answers", "parts").join(parents, "message_id", "left").join(ups.withColumnRenamed("up", "conversation_id"), "message_id"),
        "quote_messages",
    )
    placed = running_total(
        told.select("conversation_id", "message_id", "sent"),
        ["conversation_id"], piece, [F.col("sent"), F.col("message_id")], F.lit(1), "place",
    ).select("message_id", (F.col("place") - 1).alias("position"))
    return told.join(placed, "message_id").select(
        "conversation_id", "position", "message_id", "parent_id", "depth", "author", "text"
    )
