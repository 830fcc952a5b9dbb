"""Exact near-duplicate detection for embeddings, using tiled comparison along principal axes.

After rotation onto the principal axes, unit vectors differ most in their leading coordinates. The
dot product of those coordinates, plus the product of the norms of the rest, is an upper bound on
cosine similarity, so most pairs are pruned early. The same coordinates are used to sort vectors
into tiles, and tile pairs whose bounding boxes are too far apart are never joined. Any rotation
gives the same matches; this one is fastest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_marts.llm.batches import sum_batch_vectors, iter_slices, apply_vectorized
from ledger_marts.llm.forest import union_components
from ledger_marts.operators.graph import find_component_roots
from ledger_marts.operators.running import with_running_aggregates
from ledger_marts.operators.sizing import get_shuffle_partitions
from ledger_marts.sources.folders import materialize, materialize_with_metrics

COSINE_THRESHOLD = 0.93
# Lower and upper bounds on the target tile size, which is roughly the number of vectors per task.
TILE_VECTORS = (256, 8192)
VALUES_PER_TILE = 1 << 20
# Tiles are compared in blocks of this many vectors so that they fit in the CPU cache.
BLOCK_SIZE = 256
BOUNDING_BOX_DIMS = 8
# Tolerance applied to bounds, far larger than any floating-point rounding error.
_EPSILON = 1e-9
_GROUP_KEYS = ["label", "dimension"]


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Cluster same-label vectors whose double-precision cosine similarity reaches ``threshold``.

    Returns each ``vec_id`` with its match count (``n_links``), the minimum id in its connected
    component (``component_id``), and whether it has that id (``kept``). Identical vectors are
    compared once and each task emits only a count and an edge per vector, so duplicate groups are
    never expanded into pairs. Each label, however large, is split into tiles of bounded size.

    A vector has no matches if its label or id is null, if it is null, empty or zero, or if it
    contains a null, NaN or infinity. Vectors of different dimensions never match. Ids are integers;
    rows with the same id are deduplicated to the maximum by label and value. All rows with a null
    id are kept. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    input_df = vectors.select(
        F.col(key).cast("bigint").alias("vec_id"),
        F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")).alias(
            "item"
        ),
    )
    is_valid_sql = """vec_id IS NOT NULL AND item.label IS NOT NULL AND exists(item.vector, x -> x <> 0)
        AND forall(item.vector, x -> abs(x) < double('inf'))"""
    fingerprinted_df = materialize(
        input_df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("item").alias("item"))
        .union(input_df.filter("vec_id IS NULL"))
        .withColumn(
            "fingerprint",
            F.expr(f"IF({is_valid_sql}, unhex(sha2(to_json(item), 256)), NULL)"),
        )
    )
    distinct_df, metrics = materialize_with_metrics(
        fingerprinted_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "item.label", "item.vector")
        .agg(F.expr("min(vec_id) AS node"), F.expr("count(*) AS weight"))
        .withColumn("dimension", F.size("vector")),
        total="count(*)",
    )
    matches_df = materialize(
        _compare_tiles(distinct_df.drop("fingerprint"), metrics["total"], threshold)
    )
    components_df = materialize(
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            find_component_roots(matches_df.selectExpr("node AS src", "root AS dst")),
            "node",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "coalesce(links, 0) + weight - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    invalid_df = fingerprinted_df.filter("fingerprint IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return (
        fingerprinted_df.join(components_df, "fingerprint")
        .select("vec_id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _compare_tiles(distinct_df: DataFrame, size: int, threshold: float) -> DataFrame:
    """Return the match count (``links``) and ``root`` of each matched ``node``, per tile pair."""
    dimension = distinct_df.select(F.mode("dimension")).first()[0] or 1
    modal_dim_df = distinct_df.filter(F.col("dimension") == dimension).select("vector")
    moments = sum_batch_vectors(
        modal_dim_df, partial(_second_moments, dimension), dimension**2
    )
    axes = np.linalg.eigh(moments.reshape(dimension, dimension)).eigenvectors[:, ::-1]
    comparator = _TileComparator(np.ascontiguousarray(axes), threshold)

    # Maximum Euclidean distance between matching unit vectors, along any subset of axes.
    max_distance = math.sqrt(2 - 2 * threshold + _EPSILON)
    projected_df = materialize(
        distinct_df.withColumn(
            "lead", apply_vectorized(comparator.lead, F.col("vector"), "array<double>")
        )
    ).withColumn("grid", F.transform("lead", lambda x: F.floor(2 * x / max_distance)))
    min_tile_size, max_tile_size = TILE_VECTORS
    tile_size = min(
        max(size // get_shuffle_partitions(distinct_df), min_tile_size), max_tile_size
    )
    tile_sql = f"(rank - 1) DIV greatest(1, least({tile_size}, {VALUES_PER_TILE} DIV dimension)) AS tile"
    ranked_df = with_running_aggregates(
        projected_df, _GROUP_KEYS, ["grid", "node"], sums={"rank": F.lit(1)}
    )
    tiled_df = materialize(
        ranked_df.selectExpr(*_GROUP_KEYS, tile_sql, "node", "weight", "vector", "lead")
    )
    return (
        tiled_df.drop("lead")
        .join(
            materialize(_find_candidate_tile_pairs(tiled_df, max_distance)),
            [*_GROUP_KEYS, "tile"],
        )
        .groupBy(*_GROUP_KEYS, "low", "high")
        .applyInArrow(
            lambda tiles: comparator.link(tiles),
            "node bigint, links bigint, root bigint",
        )
    )


def _find_candidate_tile_pairs(tiled_df: DataFrame, max_distance: float) -> DataFrame:
    """Return a row per ``tile`` of each pair ``low`` <= ``high`` with boxes within ``max_distance``."""
    bounds_sql = (
        f"struct(min(lead[{i}]) AS min, max(lead[{i}]) AS max)"
        for i in range(BOUNDING_BOX_DIMS)
    )
    bounding_box = F.array(*map(F.expr, bounds_sql)).alias("box")
    boxes_df = materialize(tiled_df.groupBy(*_GROUP_KEYS, "tile").agg(bounding_box))
    squared_gaps_sql = "zip_with(box, other, (a, b) -> pow(greatest(a.min - b.max, b.min - a.max, 0D), 2))"
    return (
        boxes_df.repartition(get_shuffle_partitions(boxes_df))
        .selectExpr(
            *_GROUP_KEYS,
            "tile AS high",
            "box AS other",
            "explode(sequence(0, tile)) AS low",
        )
        .join(boxes_df.withColumnRenamed("tile", "low"), [*_GROUP_KEYS, "low"])
        .filter(
            F.expr(f"aggregate({squared_gaps_sql}, 0D, (total, gap) -> total + gap)")
            <= max_distance**2
        )
        .selectExpr(
            *_GROUP_KEYS,
            "low",
            "high",
            "explode(array_distinct(array(low, high))) AS tile",
        )
    )


def _to_scaled_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert to float64, scaling rows by powers of two, which is exact and keeps squares in range."""
    values = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(-1, dimension)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _second_moments(dimension: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for batch_slice in iter_slices(batch["vector"]):
        unit_vectors = _l2_normalize(
            _to_scaled_matrix(batch["vector"][batch_slice], dimension)
        )
        yield (unit_vectors.T @ unit_vectors).ravel()


@dataclass(frozen=True)
class _TileComparator:
    """Executor-side tile comparison. Only vectors with the dimension of ``axes`` are rotated."""

    axes: np.ndarray
    threshold: float

    def lead(self, vectors: pa.ListArray) -> pa.Array:
        """Return each vector's first ``BOUNDING_BOX_DIMS`` rotated coordinates, zero-padded."""
        lengths = vectors.value_lengths().to_numpy()
        leading_coords = np.zeros((len(vectors), BOUNDING_BOX_DIMS))
        for dimension in np.unique(lengths):
            rotated = self._turn(
                _to_scaled_matrix(vectors.filter(lengths == dimension), dimension)
            )
            leading_coords[lengths == dimension, :dimension] = rotated[
                :, :BOUNDING_BOX_DIMS
            ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * BOUNDING_BOX_DIMS, leading_coords.ravel()
        )

    def link(self, tiles: pa.Table) -> pa.Table:
        """Compute match counts and component roots within one tile or between two tiles."""
        table = tiles.sort_by("node").combine_chunks()
        node_ids, weights, tile_ids = (
            table[name].to_numpy() for name in ("node", "weight", "tile")
        )
        matrix = _to_scaled_matrix(
            table["vector"].chunk(0), table["dimension"][0].as_py()
        )
        rotated = self._turn(matrix)
        suffix_norms = np.sqrt(
            np.cumsum(np.pad(rotated**2, ((0, 0), (0, 1)))[:, ::-1], 1)
        )[:, ::-1]
        tile_rows = [
            np.flatnonzero(tile_ids == tile_id)
            for tile_id in (tile_ids.min(), tile_ids.max())
        ]
        is_same_tile = tile_rows[0][0] == tile_rows[1][0]
        match_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left_block, right_block in product(
            *(
                np.split(idx, range(BLOCK_SIZE, len(idx), BLOCK_SIZE))
                for idx in tile_rows
            )
        ):
            if is_same_tile and left_block[0] > right_block[0]:
                continue
            left, right, cosine = self._survivors(
                rotated, suffix_norms, left_block, right_block
            )
            # Rotation adds rounding error, so recompute borderline pairs from unrotated values.
            for i in np.flatnonzero(cosine < self.threshold + _EPSILON):
                a, b = matrix[left[i]], matrix[right[i]]
                cosine[i] = a @ b / math.sqrt((a @ a) * (b @ b))
            is_match = (cosine >= self.threshold) & ((left < right) | ~is_same_tile)
            left, right = left[is_match], right[is_match]
            np.add.at(match_counts, left, weights[right])
            np.add.at(match_counts, right, weights[left])
            union_components(roots, left, right)
        return pa.table(
            {"node": node_ids, "links": match_counts, "root": node_ids[roots]}
        ).filter(match_counts > 0)

    def _turn(self, matrix: np.ndarray) -> np.ndarray:
        return (
            _l2_normalize(matrix) @ self.axes
            if matrix.shape[1] == len(self.axes)
            else _l2_normalize(matrix)
        )

    def _survivors(
        self,
        rotated: np.ndarray,
        suffix_norms: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs from two blocks that may meet the threshold, with their cosines.

        Dot products are accumulated a quarter of the axes at a time. A vector is pruned once the
        upper bounds of all its pairs fall below the threshold.
        """
        partial_sums = np.zeros((len(left), len(right)))
        for start, end in pairwise(
            np.unique(np.linspace(0, rotated.shape[1], 5, dtype=int))
        ):
            partial_sums += rotated[left, start:end] @ rotated[right, start:end].T
            upper_bounds = partial_sums + np.outer(
                suffix_norms[left, end], suffix_norms[right, end]
            )
            is_candidate = upper_bounds >= self.threshold - _EPSILON
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            partial_sums = partial_sums[rows][:, columns]
            if not partial_sums.size:
                break
        rows, columns = np.nonzero(partial_sums >= self.threshold - _EPSILON)
        return left[rows], right[columns], partial_sums[rows, columns]
