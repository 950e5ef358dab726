"""Vector operators against brute force on made-up vectors."""

import numpy as np
import pytest

from troika.llm import nearest, vector_join
from troika.llm.staging import stage
from troika.llm.tiles import tiled

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    out = []
    for i in range(1500):
        x = r.normal(size=16)
        if i % 3 == 0 and i > 100:  # close to an earlier one
            x = np.array(out[i - 99][1]) + r.normal(size=16) * 0.12 * r.random()
        out.append((i, np.float32(x).tolist(), 0 if i % 4 else 1))
    out += [(1500 + i, out[7][1], out[7][2]) for i in range(5)]
    out += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0), (2004, out[7][1], None), (2005, [], 1), (2006, [1.0], 1)]
    return out


def usable(rows):
    return [(i, np.array(v, float), label) for i, v, label in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)]


@pytest.mark.parametrize(("per_pivot", "tile"), [(100, 2048), (1000, 64)])
def test_links_match_all_pairs(spark, rows, monkeypatch, per_pivot, tile):
    monkeypatch.setattr(vector_join, "PER_PIVOT", per_pivot)
    monkeypatch.setattr(vector_join, "tiled", lambda *a: tiled(*a, size=tile))
    good = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(rows) if label is not None]
    x, labels, ids = np.stack([g[1] for g in good]), np.array([g[2] for g in good]), np.array([g[0] for g in good])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    reach = ids.copy()
    for _ in range(len(ids)):
        new = np.minimum(reach, np.where(linked, reach, 10**9).min(axis=1))
        if (new == reach).all():
            break
        reach = new
    want = {i: (0, i, True) for i, _, _ in rows} | {int(i): (int(n), int(c), int(i) == int(c)) for i, n, c in zip(ids, linked.sum(axis=1), reach)}
    got = vector_join.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {x["vec_id"]: (x["n_links"], x["component_id"], x["kept"]) for x in got} == want
    assert sum(n for n, _, _ in want.values()) > 100


def test_nearest_found_and_ranked(spark, rows):
    got = nearest.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect()
    good = {i: v for i, v, _ in usable(rows)}
    ids = np.array(sorted(good))
    x = np.stack([good[i] for i in ids])
    hits = 0
    for q in [i for i in ids if i % 20 == 0]:
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        order = [(-r["score"], r["vec_id"]) for r in mine]
        assert order == sorted(order)
        assert all(r["score"] == pytest.approx(float(good[q] @ good[r["vec_id"]])) for r in mine)
        best = [i for i in ids[np.lexsort((ids, -(x @ good[q])))] if i != q][:20]
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 20 * sum(i % 20 == 0 for i in ids)


def test_few_vectors_are_all_returned(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 1.0], None), (3, [0.0, 1.0], 1)], SCHEMA)
    got = nearest.nearest(few, "vec_id = 0").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)]
    assert nearest.nearest(few.limit(0), "vec_id = 0").count() == 0
    assert vector_join.near_duplicate_vectors(few.limit(0)).count() == 0


def test_copies_tie_by_id_and_repeated_or_missing_ids_add_nothing(spark):
    one = [3.0, 4.0, 0.0]
    odd = [(5, one, 0), (5, one, 1), (None, one, 0), (400, None, 0), (401, [0.0, 0.0, 5.0], 0)]
    copies = spark.createDataFrame([(i, one, 0) for i in range(300)] + odd, SCHEMA)
    found = {}
    for r in sorted(nearest.nearest(copies, "vec_id < 300").collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert len(found) == 300
    for query, best in found.items():
        assert best == [(n, i, 25.0) for n, i in enumerate([i for i in range(21) if i != query][:20], 1)]


def test_candidates_are_shuffled_once_to_be_ranked(spark, rows, monkeypatch):
    plans = {}

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, name)

    monkeypatch.setattr(nearest, "stage", planned)
    nearest.nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0")
    assert plans["nearest_found"].count("Exchange hashpartitioning(query_id") == 1


def test_rescaled_copies_link_across_many_pivots(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "PER_PIVOT", 10)
    r = np.random.default_rng(6)
    one = r.normal(size=16)
    copies = [(i, np.float32(one * s).tolist(), 0) for i, s in enumerate(r.uniform(0.5, 2, size=1500))]
    got = vector_join.near_duplicate_vectors(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {(x["n_links"], x["component_id"]) for x in got} == {(1499, 0)}
