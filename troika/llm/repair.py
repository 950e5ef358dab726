"""Repair conversations at the least cost, so that users and assistants take turns.

A repaired conversation is empty, or an optional system message followed by pairs
of a user's and an assistant's message. Messages may be kept, given another role,
deleted or added, each at a cost. A depth-first branch and bound finds the
cheapest edits and proves them: branches end where their cost and the least cost
of the messages still to come pass the best repair found, or where the same
messages have been dealt with as cheaply already. Long conversations are cut into
blocks that are solved apart for every role they may follow on.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import stage, stage_in_order

# Messages of a conversation that are solved together.
BLOCK = 256
DELETE, INSERT, KEEP, REROLE = "DIKR"
# What the edits cost, and what it costs to leave a message that breaks off.
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
BROKEN_OFF = 5
# Where a repair stands: at its beginning, after a system's, a user's or an assistant's message.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
# What may follow: initial of the next role and where it leads.
FOLLOWS = {
    BEGIN: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
COMPLETE = (BEGIN, ASSISTANT)
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
# A message in a block's text: its role's initial, then one of these.
SOUND, TRUNCATED, DOOMED = ".~!"


def _steps(message: str, at: int) -> list[tuple[str, int, int]]:
    """Edits of a message from ``at`` in the order of their letters: letter, cost, and where each leads."""
    initial, fault = message
    steps = [(DELETE, COSTS[DELETE], at)]
    if fault != DOOMED:
        left = BROKEN_OFF if fault == TRUNCATED else 0
        if initial in FOLLOWS[at]:
            steps.append((KEEP, COSTS[KEEP] + left, FOLLOWS[at][initial]))
        steps += [(REROLE, COSTS[REROLE] + left, to) for role, to in FOLLOWS[at].items() if role in "ua"]
    return steps


def _added(at: int) -> list[tuple[str, int, int]]:
    return [(INSERT, COSTS[INSERT], to) for role, to in FOLLOWS[at].items() if role in "ua"]


def _least_costs(messages: list[str], end: int) -> list[list[float]]:
    """For each number of messages dealt with and each place, the least cost of what remains up to ``end``."""
    bounds = []
    after = [0.0 if at == end else float("inf") for at in range(4)]
    for message in [None, *reversed(messages)]:
        if message:
            after = [min(cost + after[to] for _, cost, to in _steps(message, at)) for at in range(4)]
        # Added messages lead from place to place; three of them reach every place that can be reached.
        for _ in range(3):
            after = [min([after[at], *(cost + after[to] for _, cost, to in _added(at))]) for at in range(4)]
        bounds.append(after)
    return bounds[::-1]


def _search(messages: list[str], begin: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits that lead from ``begin`` to ``end``, the first in ASCII order among equals."""
    bounds = _least_costs(messages, end)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        done, at, cost, audit = stack.pop()
        if cost + bounds[done][at] > best[0] or bounds[done][at] == float("inf"):
            continue
        if (done, at) in reached and reached[done, at] <= (cost, audit):
            continue
        reached[done, at] = cost, audit
        if done == len(messages) and at == end:
            best = min(best, (cost, audit))
        steps = [(letter, more, to, done) for letter, more, to in _added(at)]
        if done < len(messages):
            steps += [(letter, more, to, done + 1) for letter, more, to in _steps(messages[done], at)]
        # The most promising branch comes last, as the stack gives that back first.
        steps.sort(key=lambda s: (s[1] + bounds[s[3]][s[2]], s[0]), reverse=True)
        stack += [(then, to, cost + more, audit + letter) for letter, more, to, then in steps]
    return None if best[0] == float("inf") else (int(best[0]), best[1])


@functools.lru_cache(maxsize=100_000)
def solve(block: str, begin: int) -> tuple[tuple[int, int, str], ...]:
    """Where a block of messages can end from ``begin``, with the cost and edits of the cheapest way there.

    ``block`` has two characters for each message: its role's initial, and
    whether it is sound, truncated or has to go.
    """
    messages = [block[i : i + 2] for i in range(0, len(block), 2)]
    found = ((end, _search(messages, begin, end)) for end in range(4))
    return tuple((end, *way) for end, way in found if way)


def roles(block: str, begin: int, audit: str) -> str:
    """The initial of the role that each edit of a block leaves, a dash for a deleted message."""
    out, at, message = "", begin, 0
    for edit in audit:
        if edit == DELETE:
            out += "-"
        else:
            out += block[2 * message] if edit == KEEP else "u" if "u" in FOLLOWS[at] else "a"
            at = FOLLOWS[at][out[-1]]
        message += edit != INSERT
    return out


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` without texts, each with its first fault as one of blank, duplicate and truncated."""
    bare = F.btrim("text", F.lit(_SPACE))
    rows = turns.select(
        "conv_id", "at", "turn", "said", "said_too",
        F.when(F.col("role") != "", F.left("role", F.lit(1))).otherwise("-").alias("initial"),
        (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    own = ["conv_id", "said", "said_too"]
    repeated = rows.groupBy(*own).agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("open"), "truncated")
    return rows.join(repeated, own, "left").select("conv_id", "at", "turn", "initial", fault.alias("fault"))


def _blocks(marked: DataFrame) -> DataFrame:
    """One row per block of a conversation: its messages as text, counts, and all ways through it."""
    state = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), DOOMED).otherwise(SOUND)
    messages = F.array_sort(F.collect_list(F.struct("at", F.concat("initial", state).alias("message"))))
    blocks = marked.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.min("at").alias("first"),
        F.array_join(F.transform(messages, lambda m: m["message"]), "").alias("messages"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        # Zero where no message has a turn.
        F.size(F.collect_set("turn")).alias("turns"),
        F.coalesce(F.min("turn"), F.lit(0)).alias("from_turn"),
        F.coalesce(F.max("turn"), F.lit(0)).alias("to_turn"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ways = []
            for first, messages in zip(b["first"], b["messages"], strict=True):
                # Only a block that starts at its range's start can go on with a conversation.
                begins = range(4) if first % BLOCK == 0 else [BEGIN]
                found = [(begin, *way) for begin in begins for way in solve(messages, begin)]
                ways.append([{"begin": s, "end": e, "cost": c, "audit": a, "roles": roles(messages, s, a)} for s, e, c, a in found])
            yield b.assign(ways=ways)

    schema = ", ".join(f"{c} {t}" for c, t in blocks.dtypes)
    return blocks.mapInPandas(run, f"{schema}, ways array<struct<begin int, end int, cost long, audit string, roles string>>")


class _Conversation:
    """Joins the blocks of one conversation, given in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.low, self.high = 0, 0, 0
        self.last = ""
        # By place: cost, edits, and the way there as a chain of blocks.
        self.best: dict[int, tuple] = {BEGIN: (0, "", None)}

    def add(self, row) -> None:
        for fault in ("blank", "duplicate", "truncated"):
            self.counts[fault] += getattr(row, fault)
        initials = self.last + row.messages[::2]
        self.counts["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        self.last = initials[-1]
        if row.turns:
            # Messages of one turn may stand in two blocks.
            shared = self.turns > 0 and self.high == row.from_turn
            self.low = self.low if self.turns else int(row.from_turn)
            self.turns += int(row.turns) - shared
            self.high = int(row.to_turn)
        found: dict[int, tuple] = {}
        for way in row.ways:
            if way["begin"] in self.best:
                cost, audit, chain = self.best[way["begin"]]
                made = cost + way["cost"], audit + way["audit"]
                if way["end"] not in found or made < found[way["end"]][:2]:
                    found[way["end"]] = (*made, (chain, int(row.first), way["audit"], way["roles"]))
        self.best = found

    def result(self) -> dict:
        cost, audit, chain = min((self.best[at] for at in COMPLETE if at in self.best), key=lambda b: b[:2])
        parts = []
        while chain:
            chain, first, edits, left = chain
            parts.append({"first": first, "edits": edits, "roles": left})
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": cost, "audit": audit, "parts": parts[::-1]}


def _plans(blocks: DataFrame) -> DataFrame:
    """One row per conversation with its counts, cost, audit and the edits of each block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for b in batches:
            done = []
            for row in b.itertuples(index=False):
                if now is None or row.conv_id != now.conv_id:
                    if now:
                        done.append(now.result())
                    now = _Conversation(row.conv_id)
                now.add(row)
            if done:
                yield pd.DataFrame(done)
        if now:
            yield pd.DataFrame([now.result()])

    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = f"conv_id {dict(blocks.dtypes)['conv_id']}, {counts}, audit string, parts array<struct<first long, edits string, roles string>>"
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(run, schema)


def _edited(plans: DataFrame, turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of the repaired conversations' messages."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = {"u": "user", "a": "assistant"}
        for b in batches:
            rows = []
            for conv_id, parts in zip(b["conv_id"], b["parts"], strict=True):
                position = 0
                for part in parts:
                    at = part["first"]
                    for edit, role in zip(part["edits"], part["roles"], strict=True):
                        if edit != DELETE:
                            rows.append((conv_id, position, -1 if edit == INSERT else at, "" if edit == KEEP else names[role]))
                            position += 1
                        at += edit != INSERT
            yield pd.DataFrame(rows, columns=["conv_id", "position", "at", "new_role"])

    kind = dict(plans.dtypes)["conv_id"]
    edits = stage(plans.select("conv_id", "parts").mapInPandas(run, f"conv_id {kind}, position long, at long, new_role string"), "repair_edits")
    role = F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role"))
    kept = edits.where("at >= 0").join(turns.select("at", "role", "text"), "at")
    added = edits.where("at < 0").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "position", role.alias("role"), "text").unionByName(added)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with ``conversations(conv_id, turn, role, text)`` and its cheapest repair.

    Messages stand in the order of ``turn``, null first, those of one turn by
    role and then by a hash of role and text. The first frame has a row for each
    conversation:

    * ``gaps``: missing turns between the first and the last;
    * ``blank, duplicate, truncated``: messages by their first fault: no text but
      white space; role and text as in an earlier one; no ``.``, ``!`` or ``?`` at the end;
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    * ``cost, audit``: of the repair, the letters being (D)elete, (I)nsert, (K)eep
      and (R)erole in order. Of equally cheap ones it is the first in ASCII order.
      Blank and duplicate messages are always deleted.

    The second frame has the repaired messages as ``conv_id, position, role,
    text``; those added have an empty text. Roles go by their first letter, so a
    null, empty or unknown role has to change. Null texts are blank. Rows without
    a ``conv_id`` are left out, and other columns are ignored. A conversation of
    any length is solved in blocks, in many tasks; only its audit has to fit a row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    hashed = rows.withColumn("said", F.xxhash64("role", "text")).withColumn("said_too", F.xxhash64(F.lit("too"), "role", "text"))
    turns = stage_in_order(hashed, ["conv_id", "turn", "role", "said"], "repair_turns")
    plans = stage(_plans(_blocks(_marked(turns))), "repair_plans")
    return plans.drop("parts"), _edited(plans, turns)


def digests(messages: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of ``messages(conv_id, position, role, text)``.

    The digest is that of all ``role:text`` joined by line breaks. A
    conversation is read in order by one task, which holds one batch at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, hashlib.sha256()
        for b in batches:
            done = []
            for conv_id, role, text in zip(b["conv_id"], b["role"], b["text"], strict=True):
                if conv_id != now:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if now is not None:
            yield pd.DataFrame([(now, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInPandas(run, f"conv_id {dict(messages.dtypes)['conv_id']}, repaired_sha256 string")
