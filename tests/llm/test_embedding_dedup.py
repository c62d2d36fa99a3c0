from math import inf, nan

import numpy as np

from manyfit.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpus import components, table

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors_at_similarity(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(600, 64))
    dense_cluster = vectors_at_similarity(
        rng, np.tile(rng.normal(size=64), (600, 1)), 0.995
    )
    just_above = vectors_at_similarity(rng, originals[:400], 0.931)
    just_below = vectors_at_similarity(rng, originals[400:], 0.929)
    vectors = np.vstack(
        [originals, just_above, just_below, dense_cluster, dense_cluster[:100]]
    ).astype(np.float32)
    labels = np.arange(len(vectors)) % 2
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = find_near_duplicate_vectors(
        table(spark, rows, SCHEMA), index=PivotIndex(block_rows=128)
    )
    actual = actual.toPandas().set_index("vec_id").sort_index()

    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    expected = components(range(len(normalized)), zip(*np.nonzero(adjacency)))
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all()
    assert actual["n_links"][:400].mean() >= 0.97
    assert list(actual["n_links"][1200:]) == list(adjacency.sum(axis=1)[1200:])
    assert all(
        row.component_id == (expected[row.Index] if row.n_links else row.Index)
        for row in actual.itertuples()
    )
    assert list(actual["kept"]) == list(actual["component_id"] == actual.index)


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e30, 2e30], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0], None),
        (24, [1.0, 2.0], None),
        (25, [1.0, 2.0, 0.0], 1),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, 24, 25, None]
    ]
    expected += [(20, 1, 20, True), (20, 1, 20, True), (21, 1, 20, False)]
    actual = find_near_duplicate_vectors(table(spark, rows, SCHEMA)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], SCHEMA), within=None).count() == 0
    )
