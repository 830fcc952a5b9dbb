"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A document with n shingles can only match documents containing T = ceil(threshold * n) of them,
which is a T-occurrence search on an inverted index. Posting lists are split into short and long
lists at two levels.

Across the cluster, prefix filtering builds only the short lists, from each document's rarest
shingles. Matching documents must co-occur in these lists, so they determine which texts need to be
shuffled, and into which *cell* (group of candidate matches). Within a cell, a task builds the full
index for a tile of documents and runs DivideSkip to compute exact overlaps.

Documents with identical shingle sets are searched once. Null and blank texts have no shingles and
never match, nor do rows with a null id. Ids are integers; rows with the same id are treated as one
document that can match through any of its texts. The threshold is inclusive. Texts are never
truncated, other columns cannot cause name collisions, and empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledger_marts.llm.batches import sum_batch_vectors, iter_slices, apply_vectorized
from ledger_marts.llm.divide_skip import InvertedIndex
from ledger_marts.llm.forest import union_components
from ledger_marts.llm.key_filter import split_by_bloom_filter
from ledger_marts.llm.shingles import ascii_lowercase_words, build_shingle_sets
from ledger_marts.llm.words import sanitize_text
from ledger_marts.operators.graph import find_component_roots
from ledger_marts.operators.lookup import lookup_join
from ledger_marts.operators.sizing import get_shuffle_partitions
from ledger_marts.sources.folders import materialize, materialize_with_metrics

# Number of hash buckets for word counts, independent of corpus size.
WORD_COUNT_BUCKETS = 1 << 19
# Lower and upper bounds on the target tile size, which is roughly the candidate count per task.
TILE_DOCUMENTS = (64, 512)
SHINGLES_PER_TILE = 750_000
# Extend the prefix by one in this many shingles, so matches must share multiple prefix shingles.
_SURPLUS = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the Jaccard ``threshold`` at which documents match."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"needs a positive width and a threshold in (0, 1]: {self}"
            )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, union_size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap of matching sets whose union has at least this size."""
        return -(-union_size * self._ratio.numerator // self._ratio.denominator)

    def least_shared(self, size: int, other_size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap required for shingle sets of these sizes to match."""
        return -(
            -(size + other_size)
            * self._ratio.numerator
            // sum(self._ratio.as_integer_ratio())
        )

    def listed(self, size: int) -> int:
        """Return the prefix length: how many of a document's rarest shingles to index globally."""
        return min(size, size - self.least_overlap(size) + 1 + size // _SURPLUS)

    def least_meetings(self, size: int) -> int:
        """Return the prefix overlap guaranteed with even the smallest possible matching document."""
        return 1 + self.least_overlap(size) // _SURPLUS


def find_jaccard_components(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Tasks emit one edge per document instead of all pairs. In a cell with many tiles, each tile is
    first compared with the anchor tile, which contains the cell's most representative document.
    Documents in the largest resulting component need no comparison with each other, so a huge group
    of near-duplicates takes linear time. The rest are then compared with the entire cell.
    """
    jaccard_join = _JaccardJoin(docs_df, similarity, key, text)
    anchor_pair_sql = (
        "explode(IF(tile = 0, sequence(1, greatest(tiles - 1, 1)), array(tile)))"
    )
    anchor_results_df, metrics = materialize_with_metrics(
        jaccard_join.candidates()
        .withColumn("meeting", F.expr(anchor_pair_sql))
        .groupBy("cell", "meeting")
        .applyInArrow(
            lambda tiles: _compare_with_anchor(tiles, similarity),
            "cell bigint, node bigint, root bigint, tiles int, text string",
        ),
        unfinished="count(text)",
    )
    edges_df = jaccard_join.copies.union(anchor_results_df.select("node", "root"))
    if metrics["unfinished"]:
        remaining_pairs = _group_tile_pairs(
            _retile_by_largest_component(anchor_results_df.filter("text IS NOT NULL"))
        )
        remaining_edges_df = remaining_pairs.applyInArrow(
            lambda tiles: _span(tiles, similarity), "node bigint, root bigint"
        )
        edges_df = edges_df.union(materialize(remaining_edges_df))
    roots_df = find_component_roots(edges_df.toDF("src", "dst"))
    return jaccard_join.profiles.join(roots_df, "node", "left").selectExpr(
        "node AS doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"
    )


def find_jaccard_pairs(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return matching pairs as ``left_id`` < ``right_id`` with their ``jaccard`` similarity.

    Documents with identical shingle sets are represented by their minimum id; the others are
    paired only with that representative.
    """
    jaccard_join = _JaccardJoin(docs_df, similarity, key, text)
    pairs_df = _group_tile_pairs(
        jaccard_join.candidates().withColumn("open_tiles", F.col("tiles"))
    ).applyInArrow(
        lambda tiles: _find_similar_pairs(tiles, similarity),
        "left_id bigint, right_id bigint, jaccard double",
    )
    duplicates_df = jaccard_join.copies.selectExpr("root", "node", "1D")
    return pairs_df.union(duplicates_df).filter("left_id < right_id").distinct()


def deduplicate_by_jaccard(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row, with the minimum id, per :func:`find_jaccard_components` component.

    All rows with a null id are kept. Only rows that might be dropped are shuffled.
    """
    duplicate_ids_df = materialize(
        find_jaccard_components(docs_df, similarity, key, text)
        .filter("doc_id IS NOT NULL")
        .groupBy(
            F.col("doc_id").alias("node"), F.expr("doc_id <> component_id AS goes")
        )
        .count()
        .filter("goes OR count > 1")
    )
    keyed_df = docs_df.select(
        F.col(key).cast("bigint").alias("node"), F.struct("*").alias("document")
    )
    candidates_df, passthrough_df = split_by_bloom_filter(
        keyed_df.filter("node IS NOT NULL"), duplicate_ids_df, "node"
    )
    deduplicated_df = (
        candidates_df.groupBy("node")
        .agg(
            F.max_by("document", F.xxhash64(F.col("document")[text])).alias("document")
        )
        .join(duplicate_ids_df.filter("goes"), "node", "left_anti")
    )
    return (
        passthrough_df.union(deduplicated_df)
        .union(keyed_df.filter("node IS NULL"))
        .select("document.*")
    )


class _JaccardJoin:
    """Profile documents, group exact duplicates and generate candidates for comparison.

    Join inputs are materialized first so that Spark can split skewed partitions.
    """

    def __init__(
        self, docs_df: DataFrame, similarity: SimilarityConfig, key: str, text: str
    ) -> None:
        self._texts = docs_df.select(
            F.col(key).cast("bigint").alias("node"), sanitize_text(text).alias("text")
        )
        word_counts = sum_batch_vectors(
            self._texts.select("text"), _count_words, WORD_COUNT_BUCKETS
        )
        profile = apply_vectorized(
            partial(
                _profile_texts, similarity, np.log2(word_counts + 1).astype(np.uint8)
            ),
            F.col("text"),
            "size bigint, meetings int, fingerprint binary, rarest array<bigint>",
        )
        profiled_df = self._texts.select("node", profile.alias("profile"))
        self.profiles = materialize(profiled_df.select("node", "profile.*"))
        self._linkable = self.profiles.filter("size > 0 AND node IS NOT NULL")
        self._classes = materialize(
            self._linkable.groupBy("fingerprint")
            .agg(F.expr("min(node) AS root"), F.expr("count(*) AS members"))
            .filter("members > 1")
        )
        members_df = self._linkable.select("fingerprint", "node").join(
            self._classes, "fingerprint"
        )
        self.copies = materialize(
            members_df.filter("node <> root").select("node", "root")
        )

    def candidates(self) -> DataFrame:
        """Return the ``text`` of each ``node`` per ``cell``, assigned to one of the cell's tiles."""
        members_df, metrics = materialize_with_metrics(
            self._cell_members(), total="count(*)"
        )
        min_tile_size, max_tile_size = TILE_DOCUMENTS
        tile_size = min(
            max(metrics["total"] // get_shuffle_partitions(members_df), min_tile_size),
            max_tile_size,
        )
        tile_count_sql = f"int(ceil(greatest(count(*) / {tile_size}, sum(size) / {SHINGLES_PER_TILE}))) AS tiles"
        anchor_node = F.max_by("node", "company").alias("typical")
        cells_df = materialize(
            members_df.groupBy("cell").agg(F.expr(tile_count_sql), anchor_node)
        )
        candidate_texts_df, _ = split_by_bloom_filter(self._texts, members_df, "node")
        return (
            lookup_join(members_df, cells_df, ["cell"], "inner")
            .join(
                candidate_texts_df.groupBy("node").agg(
                    F.collect_set("text").alias("texts")
                ),
                "node",
            )
            .withColumn(
                "tile", F.expr("IF(node = typical, 0, pmod(hash(node), tiles))")
            )
            .selectExpr("cell", "node", "explode(texts) AS text", "tiles", "tile")
        )

    def _cell_members(self) -> DataFrame:
        """Assign documents to cells, colocating each short posting list so no match is missed.

        Any cell id would be correct. Using the minimum document id within two posting-list hops
        sends most lists of a near-duplicate group to one cell, so each text is shuffled about once.
        """
        possible_duplicates_df, unique_df = split_by_bloom_filter(
            self._linkable, self._classes, "fingerprint"
        )
        with_roots_df = possible_duplicates_df.join(
            self._classes, "fingerprint", "left"
        )
        representatives_df = with_roots_df.filter("root IS NULL OR root = node").select(
            *unique_df.columns
        )
        postings_df = unique_df.union(representatives_df).selectExpr(
            "explode(rarest) AS shingle", "node", "size", "meetings"
        )
        shared_postings_df = materialize(
            postings_df.join(
                _aggregate_shared_shingles(postings_df, "min(node) AS head"), "shingle"
            )
            .groupBy("node", "size", "meetings")
            .agg(
                F.min("head").alias("nearby"),
                F.sum("length").alias("company"),
                F.collect_set("shingle").alias("shingles"),
            )
            .filter("size(shingles) >= meetings")
            .selectExpr(
                "explode(shingles) AS shingle", "node", "size", "nearby", "company"
            )
        )
        cells_df = _aggregate_shared_shingles(shared_postings_df, "min(nearby) AS cell")
        return (
            shared_postings_df.join(cells_df, "shingle")
            .select("cell", "node", "size", "company")
            .distinct()
        )


def _aggregate_shared_shingles(postings_df: DataFrame, agg_sql: str) -> DataFrame:
    """Compute ``agg_sql`` and the list ``length`` for each ``shingle`` with multiple postings."""
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.expr(agg_sql), F.count("*").alias("length")
    )
    return materialize(shingle_stats_df.filter("length > 1"))


def _retile_by_largest_component(df: DataFrame) -> DataFrame:
    """Retile each cell, placing its largest component after the ``open_tiles`` holding the rest."""
    component_sizes_df = df.groupBy("cell", "root").count()
    cells_df = component_sizes_df.groupBy("cell").agg(
        F.expr("max_by(root, count) AS largest"),
        F.expr("max(count) / sum(count) AS share"),
    )
    open_tile_sql = "pmod(hash(node, 1), open_tiles)"
    closed_tile_sql = "open_tiles + pmod(hash(node, 1), ceil(tiles * share))"
    return (
        lookup_join(df, materialize(cells_df.filter("share < 1")), ["cell"], "inner")
        .withColumn("open_tiles", F.expr("ceil(tiles * (1 - share))"))
        .withColumn(
            "tile", F.expr(f"IF(root = largest, {closed_tile_sql}, {open_tile_sql})")
        )
        .withColumn("tiles", F.expr("open_tiles + ceil(tiles * share)"))
    )


def _group_tile_pairs(df: DataFrame) -> GroupedData:
    """Group by tile pair, pairing each of a cell's ``open_tiles`` with itself and all other tiles."""
    other_tile = F.expr(
        "explode(sequence(0, IF(tile < open_tiles, tiles, open_tiles) - 1)) AS other"
    )
    return (
        df.select("cell", "node", "text", "tile", other_tile)
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .groupBy("cell", "low", "high")
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for batch_slice in iter_slices(batch["text"]):
        buckets = (
            ascii_lowercase_words(batch["text"][batch_slice]).hashes()
            % WORD_COUNT_BUCKETS
        )
        yield np.bincount(buckets.astype(np.int64), minlength=WORD_COUNT_BUCKETS)


def _profile_texts(
    similarity: SimilarityConfig, log_word_counts: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, similarity.width, log_word_counts)
    columns = {
        "size": [len(shingles) for shingles in shingle_sets],
        "meetings": [
            similarity.least_meetings(len(shingles)) for shingles in shingle_sets
        ],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "rarest": [
            ordered[: similarity.listed(len(ordered))].view(np.int64)
            for ordered in shingle_sets
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _search(
    texts: pa.ChunkedArray, num_indexed: int, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Match later texts against the first ``num_indexed``, yielding index pairs and similarities.

    If all texts are indexed, each is matched against the texts before it.
    """
    text_array = texts.combine_chunks()
    shingle_sets = [
        shingles
        for batch_slice in iter_slices(text_array)
        for shingles in build_shingle_sets(text_array[batch_slice], similarity.width)
    ]
    index = InvertedIndex(shingle_sets[:num_indexed])
    sorted_sizes = np.sort(index.sizes)
    for query_idx in range(num_indexed % len(shingle_sets), len(shingle_sets)):
        size = len(shingle_sets[query_idx])
        # The smallest set that is large enough to match gives a lower bound on the overlap.
        min_size_idx = sorted_sizes.searchsorted(similarity.least_overlap(size))
        min_overlap = similarity.least_shared(
            size, sorted_sizes.take(min_size_idx, mode="clip")
        )
        candidates, overlaps = index.search(
            shingle_sets[query_idx], min_overlap, query_idx
        )
        is_match = overlaps >= similarity.least_shared(size, index.sizes[candidates])
        jaccard = overlaps / (size + index.sizes[candidates] - overlaps)
        yield np.full(is_match.sum(), query_idx), candidates[is_match], jaccard[
            is_match
        ]


def _sort_by_tile(tiles: pa.Table) -> tuple[pa.Table, int]:
    """Return one or two tiles sorted by tile and node, along with the first tile's row count."""
    sorted_table = tiles.sort_by([("tile", "ascending"), ("node", "ascending")])
    tile_ids = sorted_table["tile"].to_numpy()
    return sorted_table, int((tile_ids == tile_ids[0]).sum())


def _find_roots(
    table: pa.Table, num_indexed: int, similarity: SimilarityConfig
) -> pa.ChunkedArray:
    roots = np.arange(len(table))
    for left, right, _ in _search(table["text"], num_indexed, similarity):
        union_components(roots, left, right)
    return table["node"].take(roots)


def _compare_with_anchor(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find connected components in the union of a tile and the anchor tile.

    Roots come from the anchor where possible, so they are consistent across tasks. This fully
    resolves cells with up to two tiles. Larger cells emit each text once for the next pass.
    """
    table, _ = _sort_by_tile(tiles)
    tile_ids, tile_counts, pair_ids = (
        table[name].to_numpy() for name in ("tile", "tiles", "meeting")
    )
    omit_text = (tile_counts <= 2) | ((tile_ids == 0) & (pair_ids > 1))
    columns = {
        "cell": table["cell"],
        "node": table["node"],
        "root": _find_roots(table, len(table), similarity),
        "tiles": table["tiles"],
        "text": table["text"].take(pa.array(np.arange(len(table)), mask=omit_text)),
    }
    return pa.table(columns)


def _span(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    table, num_indexed = _sort_by_tile(tiles)
    edges = pa.table(
        {"node": table["node"], "root": _find_roots(table, num_indexed, similarity)}
    )
    return edges.filter(edges["node"].to_numpy() != edges["root"].to_numpy())


def _find_similar_pairs(tiles: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    table, num_indexed = _sort_by_tile(tiles)
    matches = zip(*_search(table["text"], num_indexed, similarity), strict=True)
    left, right, jaccard = map(np.concatenate, matches)
    node_pairs = table["node"].to_numpy()[[left, right]]
    return pa.table(
        {
            "left_id": node_pairs.min(axis=0),
            "right_id": node_pairs.max(axis=0),
            "jaccard": jaccard,
        }
    )
