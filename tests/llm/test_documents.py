"""Document operators against brute force on made-up rows."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from troika.llm import components, line_dedup, mixing, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(spark, texts, sources=("a",)):
    rows = [(i, t, None, sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(words))


def roots(nodes, links):
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_are_the_smallest_reachable_nodes(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    got = {x["node"]: x["component_id"] for x in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == roots(linked, links)


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for text in (None, "", " \n", "One", "a B", "Ä b c d", prose(1, 300), "x y z " * 50):
        assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_compared", [2, 64])
def test_fingerprint_links_match_all_pairs(spark, max_compared):
    r = random.Random(5)
    seeds = [r.getrandbits(64) for _ in range(4)]
    points = {s ^ sum(1 << b for b in r.sample(range(64), k)) for s in seeds for k in (0, 1, 1, 2, 2, 3) for _ in range(12)}
    points = sorted(points | {0, 1, 2**63})
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(points)]
    got = simhash.near_links(spark.createDataFrame(rows, "bits long, node long"), max_compared).collect()
    want = {frozenset((i, j)) for (i, p), (j, q) in itertools.combinations(enumerate(points), 2) if (p ^ q).bit_count() <= 2}
    assert {frozenset(x) for x in got} == want


def test_near_duplicate_groups(spark):
    base = prose(1, 400)
    texts = [prose(2, 50), base, base + " end", base, None, "", prose(3, 5), prose(3, 5).upper()]
    docs = made_up(spark, texts)
    got = {x["doc_id"]: (int(x["fingerprint"], 16), x["component_id"]) for x in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert got == {i: (prints[i], root) for i, root in roots(range(len(texts)), links).items()}
    kept = simhash.one_per_group(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(x["doc_id"] for x in kept.collect()) == sorted(set(roots(range(len(texts)), links).values()))


def test_mix_comes_near_its_targets(spark):
    texts = [prose(i, 1 + i % 40) for i in range(900)] + [None, "", " "]
    sources = ["b", "a", "b", "b", None, "b", "b", "b", "ab"]
    docs = made_up(spark, texts, sources)
    rows = mixing.mix(docs.select("doc_id", "source", "text")).collect()
    assert len(rows) == len(texts)
    sizes, taken, targets = {}, {}, {}
    for x in rows:
        assert x["size"] == len((texts[x["doc_id"]] or "").split())
        assert 0 <= x["taken"] <= 3 * x["size"]
        sizes[x["source"]] = sizes.get(x["source"], 0) + x["size"]
        taken[x["source"]] = taken.get(x["source"], 0) + x["taken"]
        targets[x["source"]] = x["target"]
    total = sum(sizes.values())
    weights = {"a": 1, "ab": 2, "b": 3, None: 1}
    want = {}
    while True:  # share what the full sources leave by weight until none is over
        open_ = [s for s in sizes if s not in want]
        left = total - sum(want.values())
        over = [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]]
        if not over:
            want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
            break
        want |= {s: 3 * sizes[s] for s in over}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 45 for s in sizes)
    assert sum(taken.values()) <= total
    again = mixing.mix(docs.repartition(7).select("doc_id", "source", "text")).collect()
    assert sorted(again, key=lambda x: x["doc_id"]) == sorted(rows, key=lambda x: x["doc_id"])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(x["copies"] for x in rows)


def test_mix_of_nothing(spark):
    assert mixing.mix(made_up(spark, []).select("doc_id", "source", "text")).count() == 0
    assert mixing.mix(made_up(spark, ["", None]).select("doc_id", "source", "text")).agg(F.sum("taken")).first()[0] == 0


def test_shards_follow_weights_and_only_the_new_one_gains(spark):
    tree = sharding.even_tree(40)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(docs, tree, sharding.with_own_region(tree)).collect()
    assert all(x["size"] == 18 and x["grown_shard"] in (x["shard"], 40) for x in rows)
    by_shard = {}
    for x in rows:
        by_shard.setdefault(x["shard"], []).append(x["slot"])
    assert sorted(by_shard) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) and 380 < len(s) < 620 for s in by_shard.values())
    assert 350 < sum(x["grown_shard"] == 40 for x in rows) < 640


def test_a_changed_weight_moves_rows_only_in_its_subtree(spark):
    tree = sharding.even_tree(16)
    heavier = [s._replace(weight=3.0) if s.shard == 5 else s for s in tree]
    rows = spark.range(20_000).select(sharding.assign(F.col("id"), tree).alias("old"), sharding.assign(F.col("id"), heavier).alias("new")).collect()
    region = {s.shard: s.region for s in tree}
    assert all(region[x["new"]] == region[5] for x in rows if x["old"] != x["new"])
    assert 3 / 18 * 0.9 < sum(x["new"] == 5 for x in rows) / len(rows) < 3 / 18 * 1.1
    assert len({tuple(x) for x in spark.range(1).select(sharding.assign(F.lit(None), tree)).collect()}) == 1


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def slow_dedup(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            plain = " ".join(line.lower().split())
            near = len(plain) >= line_dedup.MIN_CHARS
            if not plain or not any(plain == s or (near and len(s) >= line_dedup.MIN_CHARS and one_edit(plain, s)) for s in seen):
                kept.append(line)
            seen.append(plain)
        out.append("\n".join(kept))
    return out


def test_lines_one_edit_from_an_earlier_one_go(spark):
    r = random.Random(11)
    lines = [prose(i, n)[:n * 5] for i, n in enumerate((4, 5, 30, 26, 51, 52, 77, 120))] + ["a" * 128, "a" * 129, "a" * 256]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(4):
            line = r.choice(lines)
            at = r.choice([0, len(line) - 1, len(line), 127, 128, 129, r.randrange(len(line))])
            kind = r.randrange(5)
            if kind == 1:
                line = line[:at] + "Q" + line[at + 1 :]
            elif kind == 2:
                line = line[:at] + line[at + 1 :]
            elif kind == 3:
                line = line[:at] + "z" + line[at:]
            text.append(line if r.random() < 0.8 else line.upper() + "  ")
        texts.append("\n".join(text + ["", "short line"]))
    docs = made_up(spark, texts)
    got = {x["doc_id"]: x["text"] for x in line_dedup.dedup_lines(docs).collect()}
    assert [got[i] for i in range(len(texts))] == slow_dedup(texts)


def test_short_lines_go_only_if_they_repeat_exactly(spark):
    texts = ["Read more\n\nnineteen characters", "read  more \nRead mare\n \n\t", "nineteen character\nnineteen charactersx\nx", "X\nread more"]
    got = {x["doc_id"]: (x["text"], x["dropped_lines"]) for x in line_dedup.dedup_lines(made_up(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [
        (texts[0], 0), ("Read mare\n \n\t", 1), (texts[2], 0), ("", 2),
    ]


def test_line_dedup_of_odd_rows(spark):
    line = "the same long line again and again"
    docs = made_up(spark, [None, "", line, line, line + "\n" + line])
    twice = docs.unionByName(docs.where("doc_id = 2"))
    out = line_dedup.dedup_documents(twice)
    assert out.columns == docs.columns
    assert sorted((x["doc_id"], x["text"], x["n_chars"]) for x in out.where("doc_id > 0").collect()) == [
        (1, "", 0), (2, line, 34), (2, line, 34), (3, "", 0), (4, "", 0),
    ]
    assert out.where("doc_id = 0").first()["text"] is None
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_line_dedup_of_one_long_list(spark):
    # Every line is one character from others, and the second text repeats half of the first.
    n = 20_000
    entries = [f"entry {i:06d} of one long list" if i % 2 else f"{i * 7919 % 1000003:07d} stands alone {i:x}{i * i:x}" for i in range(n)]
    got = {x["doc_id"]: x for x in line_dedup.dedup_lines(made_up(spark, ["\n".join(entries), "\n".join(entries[: n // 2])])).collect()}
    assert (got[1]["text"], got[1]["dropped_lines"]) == ("", n // 2)
    kept, seen = [], set()
    for line in entries:
        masked = {(i, line[:i] + line[i + 1 :]) for i in range(len(line))}
        shorter = {line[:i] + line[i + 1 :] for i in range(len(line))}
        if not (masked & seen or line in seen or any(("whole", text) in seen for text in shorter)):
            kept.append(line)
        seen |= masked | shorter | {("whole", line)}
    assert got[0]["text"] == "\n".join(kept)


def test_columns_with_clashing_names_are_carried_along(spark):
    names = ["line", "own", "size", "_row", "_own", "place", "_kept", "weight"]
    docs = made_up(spark, [prose(i, 30) for i in range(6)], ("a", "b")).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for out in (line_dedup.dedup_documents(docs), mixing.mixed_documents(docs), simhash.one_per_group(docs)):
        assert out.columns == docs.columns
        assert all(x[n] == f"{n}{x['doc_id']}" for x in out.collect() for n in names)
    mixed = mixing.mix(docs.select("doc_id", "source", "text", "line", "own"))
    assert all(x["line"] == f"line{x['doc_id']}" and x["own"] == f"own{x['doc_id']}" for x in mixed.collect())
