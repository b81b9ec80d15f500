"""Vector search against all pairs."""

import numpy as np

from tessera.llm import vector_search


def test_links_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    vectors = [(centres[i % 40] + draw.normal(size=16) * (0.1 + 0.2 * (i % 3))).tolist() for i in range(600)]
    vectors += [vectors[0]] * 30
    rows = list(enumerate(vectors))
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [None] + [1.0] * 15), (1003, [float("nan")] * 16), (1004, [1.0]), (None, vectors[5])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: r for r in vector_search.near_vectors(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    missed = near.sum() - sum(found[i].n_links for i in range(len(rows)))
    assert 0 <= missed <= 0.01 * near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(1000, 1005))
    assert {found[0].component_id} == {found[i].component_id for i in range(600, 630)}


def test_links_inside_a_large_noisy_group(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(6000, 64))
    vectors[::3] = draw.normal(size=64) + 0.27 * draw.normal(size=(2000, 64))
    found = vector_search.near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([r.n_links for r in found.sort("vec_id").collect()])
    assert (links <= near.sum(1)).all()
    assert links.sum() >= 0.99 * near.sum()


def test_a_link_found_from_one_side_counts_for_both(spark):
    draw = np.random.default_rng(7)
    vectors = np.repeat(draw.normal(size=(60, 16)), 20, axis=0) + 0.35 * draw.normal(size=(1200, 16))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_search.near_vectors(df, probes=2).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    quantiser = vector_search.Quantiser.fit(vector_search.unit_rows(vectors), round(1200 ** 0.5), 0.9)
    lists = quantiser.route(vector_search.unit_rows(vectors), 2)
    seen = np.array([[b[0] in a for b in lists] for a in lists])
    assert (seen != seen.T)[near].any()
    assert [links[i] for i in range(1200)] == (near & (seen | seen.T)).sum(1).tolist()


def test_no_usable_vector(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.near_vectors(df).collect()] == [(1, 0, 1, True)]
    assert vector_search.near_vectors(df.where("vec_id > 1")).count() == 0
