"""The most similar documents against all pairs in NumPy."""

import random

import numpy as np
import pytest

from loglens.operators import similarity


@pytest.mark.parametrize("block_size", [2048, 7])
def test_top_similar_matches_all_pairs(spark, block_size):
    pick = random.Random(3)
    vectors = {f"d{i:02}": {f"t{int(60 * pick.random() ** 2)}": pick.randrange(1, 9) for _ in range(pick.randrange(1, 25))} for i in range(30)}
    vectors |= {"copy": vectors["d03"], "alone": {"own": 4}}
    terms = sorted({t for v in vectors.values() for t in v})
    names = sorted(vectors)
    matrix = np.array([[vectors[n].get(t, 0) for t in terms] for n in names], float)
    dots = matrix @ matrix.T
    values = dots / np.sqrt(np.outer(np.diag(dots), np.diag(dots)))
    want = {}
    for i, name in enumerate(names):
        best = sorted((j for j in range(len(names)) if j != i), key=lambda j: (-values[i, j], j))[:4]
        want |= {(name, rank): (names[j], values[i, j]) for rank, j in enumerate(best, 1)}
    rows = [(n, t, w) for n, v in vectors.items() for t, w in v.items()]
    found = similarity.top_similar(spark.createDataFrame(rows, "doc string, term string, weight long"), 4, block_size).collect()
    assert {(r.doc, r.rank): (r.other, r.similarity) for r in found} == want


def test_rare_and_frequent_terms_are_summed_up_alike(monkeypatch):
    pick = np.random.default_rng(5)
    matrices = [pick.integers(1, 9, (n, 40)) * (pick.random((n, 40)) < 0.3) for n in (9, 14)]

    def side(matrix):
        terms = [np.flatnonzero(row) for row in matrix]
        return similarity._Side(similarity.pd.DataFrame({"terms": terms, "weights": [row[t].astype(float) for row, t in zip(matrix, terms)]}))

    for pairs, products in ((0, 4), (0, 1000), (10, 7), (10**6, 4)):
        monkeypatch.setattr(similarity, "_DENSE_PAIRS", pairs)
        monkeypatch.setattr(similarity, "_PRODUCTS", products)
        assert np.array_equal(similarity._dots(*map(side, matrices)), matrices[0] @ matrices[1].T)
