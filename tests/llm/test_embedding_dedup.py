from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa

from ledger_marts.llm import embedding_dedup
from ledger_marts.llm.embedding_dedup import cluster_embeddings
from tests.helpers import collect_rows
from tests.llm.corpus import reference_connected_components, with_clashing_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def create_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", (300, 300))
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(300, 24)) * np.geomspace(4, 0.5, 24)
    assignments = np.concatenate([np.zeros(700, int), rng.integers(300, size=1700)])
    noise_scales = rng.choice([0, 0.3, 0.6], (2400, 1))
    vectors = centroids[assignments] + rng.normal(size=(2400, 24)) * noise_scales
    ids = rng.permutation(2400).tolist()
    labels = rng.choice(3, 2400, p=[0.8, 0.19, 0.01])

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(2400, dtype=bool)
    )
    component_ids = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    expected = [
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(1), strict=True)
    ]
    rows = zip(ids, vectors.tolist(), labels.tolist(), strict=True)
    assert sorted(
        collect_rows(cluster_embeddings(create_embeddings_df(spark, rows)))
    ) == sorted(expected)


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 10)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0], 1),
    ]
    singletons += [
        (34, [1.0] + [0.0] * 5000, 1),
        (None, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    chain = [
        (1, [1e-200, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [0.0, 1e200], 1),
    ]
    actual = collect_rows(
        cluster_embeddings(
            create_embeddings_df(spark, singletons + chain), threshold=0.6
        )
    )
    expected = [(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)]
    assert Counter(actual) == Counter(
        expected + [(i, 0, i, True) for i, _, _ in singletons]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []
