"""The Merkle manifest against a slow tree in plain Python, on made-up rows."""

import hashlib
import random

from pyspark.sql import functions as F

from troika.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(leaves):
    """The top of a list of digests and, for each, its siblings up to there as (left, right)."""
    paths, level, spot = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for path, at in zip(paths, spot):
            run = at - at % 16
            path.append((level[run:at], level[at + 1 : run + 16]))
        level = [h(*level[i : i + 16]) for i in range(0, len(level), 16)]
        spot = [at // 16 for at in spot]
    return level[0], paths


def slow_proofs(rows):
    """``rows`` of (doc_id, source, digest, claimed) to {doc_id: (place, subroot, root, proof, folded)}."""
    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([r[2] for r in by_source[s]]) for s in sources}
    root, over = climb([tops[s][0] for s in sources])
    out = {}
    for source, higher in zip(sources, over):
        subroot, paths = tops[source]
        for place, (row, path) in enumerate(zip(by_source[source], paths)):
            node = row[3] or row[2]
            for left, right in path + higher:
                node = h(*left, node, *right)
            proof = h(*[d for left, right in path + higher for d in left + right])
            out[row[0]] = (place, subroot, root, proof, node)
    return out


def proved(spark, rows):
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string, claimed string")
    return {
        r["doc_id"]: (r["place"], r["subroot"], r["root"], r["proof_sha256"], r["folded_root"])
        for r in manifest.prove(leaves.repartition(5)).collect()
    }


def test_proofs_match_a_slow_tree(spark):
    r = random.Random(2)
    sizes = {"one block": 4096, "more": 4097, "é": 300, "z": 17, "a": 16, None: 1, "": 2, "=": 1}
    rows = []
    for source, size in sizes.items():
        rows += [(r.getrandbits(60), source, h(str(len(rows) + i)), h("x") if i % 5 == 0 else None) for i in range(size)]
    assert proved(spark, rows) == slow_proofs(rows)


def test_a_single_row_is_the_root(spark):
    digest = h("only")
    assert proved(spark, [(5, None, digest, None)]) == {5: (0, digest, digest, h(), digest)}
    assert proved(spark, []) == {}


def test_a_version_copies_only_the_path_above_its_leaf(spark):
    rows = [(i, "s", h(str(i)), h("changed") if i == 300 else None) for i in range(5000)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string, claimed string")
    found = {r["doc_id"]: r for r in manifest.prove(leaves).where("doc_id in (299, 300, 4999)").collect()}
    assert [found[i]["verified"] for i in (299, 300, 4999)] == [True, False, True]
    original, version = found[299]["copied"], found[300]["copied"]
    # 5,000 leaves have four levels above them; both rows share their parents.
    assert len(original) == len(version) == 4
    assert all(a != b for a, b in zip(original, version))
    assert found[4999]["copied"][-1] == original[-1] == found[300]["root"]


def test_repeated_ids_and_null_ids(spark):
    rows = [(1, "s", h("a"), None), (1, "s", h("a"), None), (None, "s", h("b"), None), (1, "s", h("c"), None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, digest string, claimed string").withColumn("place", F.lit("x"))
    got = manifest.prove(leaves).collect()
    assert sorted(r["place"] for r in got) == [0, 1, 2, 3]
    assert all(r["verified"] for r in got)
    assert next(r["place"] for r in got if r["doc_id"] is None) == 0


def test_row_digest_frames_every_value(spark):
    rows = [(7, None, "né"), (-12, "", None)]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    got = [r[0] for r in df.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [h("1:7", "-", "3:né"), h("3:-12", "0:", "-")]
