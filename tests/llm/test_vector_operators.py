"""Whitening and near-duplicate search of embeddings against plain numpy versions."""

import numpy as np
import pytest

from terrasift.llm import vectors
from terrasift.llm.similar_vectors import similar_vectors
from terrasift.llm.vectors import usable
from terrasift.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, label int, _key string, copies int, tile int"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")]]


def table(spark, rows):
    """Vectors with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, vector, label, "k", 1, 2) for i, (vector, label) in enumerate(rows)], SCHEMA)


def families(seed, count):
    """Random vectors, copies of them at many distances, and exact copies."""
    draw, made = np.random.default_rng(seed), []
    for _ in range(count):
        one, label = draw.normal(size=8), int(draw.integers(3))
        made += [((one * draw.uniform(0.1, 9) + draw.normal(size=8) * spread).tolist(), label) for spread in (0, 0.02, 0.1, 0.3, 0.6)]
        made.append(made[-1])
    return made


def brute_groups(rows, cosine):
    """(links, smallest id reachable) per row, by comparing all pairs."""
    good = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) and label is not None for v, label in rows]
    links, root = [0] * len(rows), list(range(len(rows)))
    for i, (one, label) in enumerate(rows):
        for k in range(i):
            if good[i] and good[k] and label == rows[k][1]:
                a, b = (np.array(v) / np.abs(v).max() for v in (one, rows[k][0]))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                    links[i] += 1
                    links[k] += 1
                    low, high = sorted((root[i], root[k]))
                    root = [low if r == high else r for r in root]
    return {i: (links[i], root[i], root[i] == i) for i in range(len(rows))}


@pytest.mark.parametrize("tile", [7, 1000])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "PIECE", 2)  # copies in several pieces even for these few rows
    rows = families(tile, 25) + [(vector, 1) for vector in ODD] + [([1.0] * 8, None)] * 2 + [([1.0] * 8, 2)] * 9 + [([1e200] * 8, 2)]
    got = similar_vectors(table(spark, rows), cosine=0.97, tile=tile).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_groups(rows, 0.97)
    assert len(got) == len(rows)


def test_similar_vectors_of_an_empty_table(spark):
    assert similar_vectors(table(spark, [])).count() == 0


@pytest.mark.parametrize("counts", [True, False])
def test_whitened_vectors_have_variance_one(spark, monkeypatch, counts):
    monkeypatch.setattr(vectors, "PIECE", 2)
    rows = [([round(64 * x) + 10**6 for x in vector], 0) for vector, _ in families(5, 20)]
    rows += [rows[0]] * 30
    frame = table(spark, [([float(x) for x in vector], label) for vector, label in rows])
    frame = frame.withColumn("embedding", frame["embedding"].cast("array<bigint>"))
    whitened, fit = whiten(frame, "embedding", components=5, counts=counts)
    got = np.array([row.whitened for row in sorted(whitened.collect(), key=lambda row: row.vec_id)])
    assert whitened.columns == [*frame.columns, "whitened"] and whitened.first()._key == "k"

    held = np.array([vector for vector, _ in rows], float)
    basis = held if counts else np.unique(held, axis=0)
    assert fit.weight == len(basis) and (fit.sums == basis.sum(axis=0)).all() and fit.identity_error < 1e-9
    variances, axes = np.linalg.eigh(np.cov(basis.T, bias=True))
    want = (held - basis.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert np.allclose(fit.explained, variances[::-1][:5] / variances.sum())


def test_whitening_of_odd_tables(spark):
    odd = table(spark, [(vector, 0) for vector in ODD] + [([2.0] * 8, 0)] * 3)
    assert [row.vec_id for row in odd.where(usable("embedding")).orderBy("vec_id").collect()] == [2, 6, 7, 8]
    constant, fit = whiten(odd.where("vec_id > 5"), "embedding")
    assert [row.whitened for row in constant.collect()] == [[], [], []] and fit.weight == 3
    nothing, fit = whiten(odd.where("vec_id < 0"), "embedding")
    assert nothing.count() == 0 and fit.weight == 0
