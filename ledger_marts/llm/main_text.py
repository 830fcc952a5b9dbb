"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). A bidirectional LSTM classifies each block using the whole page as context. No manual labels
are needed: they are derived from pages whose markup identifies the article, and the training set is
augmented with synthetic layouts that have little or no semantic markup.
"""

import html as markup
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_marts.llm.batches import configure_session, apply_vectorized
from ledger_marts.llm.bilstm import BiLstm
from ledger_marts.llm.block_vectors import FEATURE_DIM, PageOutline, build_block_vectors
from ledger_marts.llm.html_blocks import Page
from ledger_marts.llm.page_layouts import SyntheticLayout
from ledger_marts.llm.words import sanitize_text
from ledger_marts.sources.folders import materialize_with_metrics

MAX_TRAINING_PAGES = 256
TRAINING_LAYOUTS = 2048
# For training, longer pages are truncated to their first and last blocks, where the boilerplate is.
# Inference uses all blocks.
MAX_TRAINING_BLOCKS = 80


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier with a few thousand weights, serialized with each task."""

    network: BiLstm

    def main_text(self, html_col: Column | str) -> Column:
        """Return a page's main content blocks, in order and joined by spaces.

        Each page is processed independently and in full, regardless of length or malformed markup.
        Null or empty pages, and pages without an article, yield an empty string. Blocks exactly on
        the decision boundary are excluded. Duplicate rows get identical results, no other column is
        read, and empty input produces empty output.
        """
        return apply_vectorized(self._extract, sanitize_text(html_col), "string")

    def _extract(self, html_batch: pa.Array) -> pa.Array:
        pages = [Page(html) for html in html_batch.to_pylist()]
        lengths = [len(page.blocks) for page in pages]
        is_main = (
            self.network.logits(
                build_block_vectors(list(map(PageOutline, pages))), lengths
            )
            > 0
        )
        page_masks = np.split(is_main, np.cumsum(lengths)[:-1])
        texts = (
            " ".join(block.text for block in compress(page.blocks, mask))
            for page, mask in zip(pages, page_masks, strict=True)
        )
        return pa.array(texts, pa.string())


def train_block_labeller(
    pages_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES, html_col: str = "html"
) -> BlockLabeller:
    """Train a labeller on at most ``max_pages`` distinct pages, sampled by content hash.

    Parsing and layout augmentation run on the executors. The driver collects only the vectors of
    about ``max_pages`` plus ``TRAINING_LAYOUTS`` bounded-length sequences, tens of megabytes at
    most. Only ``html_col`` is read. With no training text, the network keeps its initial weights.
    """
    hashed_df = pages_df.select(sanitize_text(html_col).alias("html")).withColumn(
        "draw", F.xxhash64("html")
    )
    sampled_hashes_df, metrics = materialize_with_metrics(
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_pages),
        pages="count(*)",
    )
    sample_df = hashed_df.join(
        F.broadcast(sampled_hashes_df), "draw", "left_semi"
    ).distinct()
    sample_df = sample_df.repartition(
        min(pages_df.sparkSession.sparkContext.defaultParallelism, max_pages)
    )
    configure_session(pages_df.sparkSession)
    num_layouts = -(-TRAINING_LAYOUTS // max(metrics["pages"], 1))
    examples_df = sample_df.mapInArrow(
        partial(_generate_training_examples, num_layouts),
        "vectors binary, labels binary",
    )
    # Sort so that the model does not depend on task completion order.
    rows = sorted(examples_df.collect())
    sequences = [
        np.frombuffer(row.vectors, np.float16).reshape(-1, FEATURE_DIM) for row in rows
    ]
    labels = [np.frombuffer(row.labels, bool) for row in rows]
    return BlockLabeller(BiLstm(FEATURE_DIM).fit(sequences, labels))


def _generate_training_examples(
    num_layouts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            for outline, labels in _generate_labelled_outlines(
                Page(row["html"]), num_layouts, Random(row["draw"])
            ):
                middle = slice(MAX_TRAINING_BLOCKS // 2, -MAX_TRAINING_BLOCKS // 2)
                vectors = np.delete(
                    build_block_vectors([outline]), middle, axis=0
                ).astype(np.float16)
                truncated_labels = np.delete(labels, middle)
                yield pa.record_batch(
                    {
                        "vectors": [vectors.tobytes()],
                        "labels": [truncated_labels.tobytes()],
                    }
                )


def _generate_labelled_outlines(
    page: Page, num_layouts: int, rng: Random
) -> Iterator[tuple[PageOutline, list[bool]]]:
    """Yield the page if its markup identifies the article, then synthetic layouts of its text."""
    if not page.blocks:
        return
    if (outline := PageOutline(page)).markup_is_sure():
        yield outline, outline.main_by_markup()
    words = markup.escape(" ".join(block.text for block in page.blocks)).split()
    for _ in range(num_layouts):
        layout = SyntheticLayout(words, rng)
        yield PageOutline(Page(layout.html)), layout.labels
