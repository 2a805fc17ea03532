"""Operations on embeddings, against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from xshred.llm import cover_tree, lattice
from xshred.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, id int, n_links int"


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies, exact copies, and odd rows."""
    make = np.random.default_rng(4)
    centres = make.normal(size=(40, 24))
    near = [c + make.normal(size=24) * s for c in centres[:20] for s in (0.02, 0.1, 0.2)]
    rows = [r.astype(np.float32).tolist() for r in [*centres, *near, centres[0], centres[0]]]
    return rows + [None, [0.0] * 24, [float("nan")] * 24, [1.0, None], [], [1.0, 2.0]]


def test_links_equal_all_pairs(spark, vectors):
    rows = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    found = sorted(map(tuple, lattice.similar_vectors(rows).collect()))
    x = np.array(vectors[:102], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    assert [r[1] for r in found] == [*(links.sum(1) - 1), *[0] * 6]
    assert all(r[3] == (r[0] == r[2]) and r[2] <= r[0] for r in found)
    assert lattice.similar_vectors(rows.where("false")).count() == 0


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    near = lattice.nearest_points(x)
    others = near[:, None] + lattice.shortest_vectors()
    assert len(lattice.shortest_vectors()) == 240
    assert (((others - x[:, None]) ** 2).sum(2) >= ((near - x) ** 2).sum(1)[:, None] - 1e-9).all()


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "ROW_BLOCK", 400)
    x = np.random.default_rng(2).integers(-9, 9, (1000, 6))
    x[500:600] = x[0]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), (1000, None)], "id long, vector array<long>")
    found = cover_tree.top_products(rows.where("id % 50 = 0"), rows, 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 1000, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(1000) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert list(map(tuple, found)) == want
    assert cover_tree.top_products(rows.where("false"), rows, 7).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 9), (9, 3), (None, 4)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100} and found[9] == found[3] == 3
