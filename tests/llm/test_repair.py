"""Conversation repair against a slow search in plain Python, on made-up messages."""

import hashlib
import heapq
import random
import re

from troika.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = re.compile(r"(s?(ua)+)?")


def slow_repair(rows):
    """Faults, cost, audit and messages of one conversation's ordered (turn, role, text), cheapest first."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    # Every state is told by its number of messages and what may follow.
    queue = [(0, "", 0, "", ())]
    settled = set()
    while True:
        cost, audit, i, roles, out = heapq.heappop(queue)
        if i == len(rows) and LEGAL.fullmatch(roles):
            break
        if (i, roles[:1] if len(roles) < 2 else roles[-1]) in settled:
            continue
        settled.add((i, roles[:1] if len(roles) < 2 else roles[-1]))

        def go(letter, more, then, message=None):
            new = roles + message[0][:1] if message else roles
            if LEGAL.fullmatch(new) or LEGAL.fullmatch(new + "a") or LEGAL.fullmatch(new + "ua"):
                heapq.heappush(queue, (cost + more, audit + letter, then, new, (*out, message) if message else out))

        for name in ("user", "assistant"):
            go("I", 5, i, (name, ""))
        if i < len(rows):
            _, role, text = rows[i]
            go("D", 2, i + 1)
            if faults[i] in (None, "truncated"):
                left = 5 * (faults[i] == "truncated")
                if role:
                    go("K", left, i + 1, (role, text))
                for name in ("user", "assistant"):
                    go("R", 1 + left, i + 1, (name, text))
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [(a or "-")[:1] + (b or "-")[:1] for (_, a, _), (_, b, _) in zip(rows, rows[1:])]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
        "messages": list(out),
    }


def repaired(spark, rows):
    audits, messages = repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r["conv_id"]: {**r.asDict(), "messages": []} for r in audits.collect()}
    for m in sorted(messages.collect(), key=lambda m: (m["conv_id"], m["position"])):
        assert m["position"] == len(found[m["conv_id"]]["messages"])
        found[m["conv_id"]]["messages"].append((m["role"], m["text"]))
    return {k: {c: v for c, v in x.items() if c != "conv_id"} for k, x in found.items()}


def random_conversation(r, length, faulty):
    """Turns in order, each with a text of its own unless it repeats an earlier message."""
    rows, turn = [], 0
    for i in range(length):
        turn += r.choice((1, 1, 1, 3))
        role = ("user", "assistant")[i % 2]
        text = f"message {i}."
        if r.random() < faulty:
            role = r.choice(("user", "assistant", "system", "tool", None))
        if r.random() < faulty:
            text = r.choice(("", " \n", "breaks off", "unfinished", "done! ", None))
        rows.append((turn, role, text))
    return rows


def test_repairs_match_a_slow_search(spark):
    r = random.Random(4)
    talks = {i: random_conversation(r, r.randrange(1, 12), r.choice((0.1, 0.5, 0.9))) for i in range(150)}
    got = repaired(spark, [(i, *row) for i, rows in talks.items() for row in rows])
    assert got == {i: slow_repair(rows) for i, rows in talks.items()}


def test_a_long_conversation_is_joined_from_blocks(spark):
    r = random.Random(8)
    talks = {1: random_conversation(r, 900, 0.3), 2: random_conversation(r, 5, 0.3), 3: random_conversation(r, 700, 0.05)}
    got = repaired(spark, [(i, *row) for i, rows in talks.items() for row in rows])
    assert got == {i: slow_repair(rows) for i, rows in talks.items()}


def test_many_equal_ways_are_searched_quickly():
    block = "u." * repair.BLOCK
    (best,) = [way for way in repair.solve(block, repair.BEGIN) if way[0] == repair.ASSISTANT]
    assert best == (repair.ASSISTANT, repair.BLOCK // 2, "KR" * (repair.BLOCK // 2))


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "a."), (1, 5, "assistant", "b."),
        (2, None, None, None), (2, None, None, None),
        (3, 7, "assistant", "x."), (3, 7, "assistant", "x."),
        (None, 1, "user", "lost."),
    ]
    got = repaired(spark, rows)
    assert got[1] == {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KK",
                      "messages": [("user", "a."), ("assistant", "b.")]}
    assert (got[2]["blank"], got[2]["illegal"], got[2]["audit"], got[2]["messages"]) == (2, 1, "DD", [])
    # Deleting both is cheaper than adding a user's message before the first.
    assert (got[3]["duplicate"], got[3]["cost"], got[3]["audit"]) == (1, 4, "DD")
    assert sorted(got) == [1, 2, 3]
    assert repaired(spark, []) == {}


def test_digest_of_the_repaired_messages(spark):
    rows = [(1, 0, "user", "é"), (1, 1, "assistant", ""), (2, 0, "user", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, position long, role string, text string").repartition(3)
    got = {r["conv_id"]: r["repaired_sha256"] for r in repair.digests(messages).collect()}
    assert got == {1: hashlib.sha256("user:é\nassistant:".encode()).hexdigest(), 2: hashlib.sha256(b"user:x").hexdigest()}
