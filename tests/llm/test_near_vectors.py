"""Near-duplicate vectors against all exact cosines."""

import numpy as np

from millrace.llm.near_vectors import near_vectors


def all_pairs(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    while True:
        new = np.minimum(label, np.where(linked, label[None], len(label)).min(axis=1))
        if (new == label).all():
            return linked.sum(axis=1), label
        label = new


def test_counts_every_link(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((1500, 48))
    # copies on both sides of the limit, and one crowd of close neighbours
    near = base + rng.uniform(0.25, 0.6, (1500, 1)) * rng.standard_normal((1500, 48))
    crowd = base[0] + 0.3 * rng.standard_normal((1300, 48))
    vectors = np.concatenate([base, near, crowd, base[:40]]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    rows = sorted(near_vectors(table).collect())
    n_links, component = all_pairs(vectors.astype(float), 0.9)
    assert [r["n_links"] for r in rows] == n_links.tolist()
    assert [r["component_id"] for r in rows] == component.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)


def test_odd_vectors(spark):
    # made-up rows: no vector, no direction, values that are no numbers, other lengths, repeats
    nan, inf = float("nan"), float("inf")
    vectors = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1e-200, 0.0]),
               (8, [1e200, 0.0]), (9, [1.0]), (10, [1.0, 1.0]), (11, [1.0, 1.0]), (11, [1.0, 1.0]), (12, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors],
                                  "vec_id long, embedding array<double>, id string, n int")
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in near_vectors(table).collect())
    alone = [(i, 0, i) for i in (1, 2, 3, 4, 5, 6, 9, 12)]
    assert got == sorted(alone + [(7, 1, 7), (8, 1, 7), (10, 2, 10), (11, 2, 10), (11, 2, 10)])
    assert near_vectors(table.where("vec_id > 99")).collect() == []
