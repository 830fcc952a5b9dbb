"""Block classifier features: a tag-path vector and a hashed bag of words for each block."""

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa

from ledger_marts.llm.html_blocks import (
    BLOCK_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Page,
)
from ledger_marts.llm.shingles import ascii_lowercase_words

NAME_BUCKETS, WORD_BUCKETS = 16, 32
_TAG_BITS = {tag: 1 << slot for slot, tag in enumerate(BLOCK_TAGS)}
_PATH_SLOTS = len(BLOCK_TAGS) + NAME_BUCKETS
_NUM_SCALAR_FEATURES = 16
FEATURE_DIM = _NUM_SCALAR_FEATURES + _PATH_SLOTS + len(BLOCK_TAGS) + WORD_BUCKETS

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))


class PageOutline:
    """Structural features of a page's DOM elements, indexed by element number.

    ``framed``: the element is within boilerplate. ``marked``: it is within the largest article or,
    failing that, the largest element marked as content. ``dense``: it is within the element with
    the most text directly beneath it. ``prose``: its character count, less boilerplate and links.
    """

    def __init__(self, page: Page) -> None:
        self.page = page
        self.parents = [
            element.parent.number if element.parent else 0 for element in page.elements
        ]
        text_sizes = [0.0] * len(page.elements)
        for block in page.blocks:
            text_sizes[block.element.number] += len(block.text) * (
                1 - block.linked_share
            )
        self._titles = self._sum_up([element.tag == "h1" for element in page.elements])
        self.framed = self._find_frame(self._sum_up(text_sizes))
        text_sizes = [
            0.0 if is_boilerplate else size
            for size, is_boilerplate in zip(text_sizes, self.framed, strict=True)
        ]
        self.prose = self._sum_up(text_sizes)
        self.marked = self._within_best(self._content_marks(), self.prose)
        self.says_where = any(self.marked)
        density_scores = [size / 2 for size in text_sizes]
        for parent, size in zip(self.parents, text_sizes, strict=True):
            density_scores[parent] += size
            density_scores[self.parents[parent]] += size / 2 if parent else 0
        self.dense = self._within_best(range(len(text_sizes)), density_scores)

    def markup_is_sure(self) -> bool:
        """Check whether the marked content is an article or only the densest text and headings.

        Generic content containers often include comments and sidebars as well.
        """
        if not self.says_where:
            return False
        main_blocks = compress(self.page.blocks, self.main_by_markup())
        return self.page.elements[self.marked.index(True)].tag == "article" or all(
            self.dense[block.element.number] or block.element.tag in _HEADING_TAGS
            for block in main_blocks
        )

    def main_by_markup(self) -> list[bool]:
        """Flag main-content blocks based on markup; all False if the page has no content markup."""
        return [
            self.marked[block.element.number]
            and not self.framed[block.element.number]
            and (block.linked_share < 0.8 or block.element.tag in ("p", *_HEADING_TAGS))
            for block in self.page.blocks
        ]

    def _sum_up(self, values: list) -> list:
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.parents[index]] += totals[index]
        return totals

    def _find_frame(self, sizes: list[float]) -> list[bool]:
        """Flag boilerplate, except main-content wrappers (however named) and article headlines."""
        elements = self.page.elements
        main_counts = self._sum_up([element.tag == "main" for element in elements])
        is_boilerplate, in_article, in_header = (
            [False] * len(elements) for _ in range(3)
        )
        for element, parent in zip(elements, self.parents, strict=True):
            index, tag = element.number, element.tag
            markers = (BOILERPLATE_WORDS & element.words) | (BOILERPLATE_TAGS & {tag})
            has_most_text = sizes[index] > 0.6 * sizes[0] and "header" not in markers
            if main_counts[index] or (
                self._titles[index] and (has_most_text or tag == "article")
            ):
                markers = frozenset()
            is_article_header = (
                in_article[parent]
                and markers == {"header"}
                and not is_boilerplate[parent]
            )
            in_article[index] = in_article[parent] or tag in ("article", "main")
            in_header[index] = is_article_header or (in_header[parent] and not markers)
            is_headline = in_header[index] and tag in _HEADING_TAGS
            is_boilerplate[index] = (
                is_boilerplate[parent] or bool(markers)
            ) and not is_headline
        return is_boilerplate

    def _content_marks(self) -> list[int]:
        """Return indices of non-boilerplate, non-teaser articles, or else of content containers."""
        candidates = [
            element for element in self.page.elements if not self.framed[element.number]
        ]
        containers = [
            e.number for e in candidates if e.tag == "main" or e.words & CONTENT_WORDS
        ]
        min_size = max((self.prose[index] for index in containers), default=0) / 4
        articles = [
            element.number for element in candidates if element.tag == "article"
        ]
        return [
            i for i in articles if self._titles[i] or self.prose[i] >= min_size
        ] or containers

    def _within_best(
        self, candidates: list[int] | range, scores: list[float]
    ) -> list[bool]:
        """Flag the top-scoring candidate's subtree; containing an ``h1`` triples the score."""
        best = max(
            candidates,
            key=lambda i: scores[i] * (3 if self._titles[i] else 1),
            default=None,
        )
        in_subtree = [False] * len(self.parents)
        for index, parent in enumerate(self.parents):
            in_subtree[index] = index == best or in_subtree[parent]
        return in_subtree


def build_block_vectors(outlines: list[PageOutline]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURE_DIM`` features per block, in input order."""
    scalars = []
    path_masks = []
    leaf_masks = []
    texts = []
    for outline in outlines:
        element_masks = [0] * len(outline.parents)
        for element, parent in zip(outline.page.elements, outline.parents, strict=True):
            element_masks[element.number] = element_masks[parent] | _TAG_BITS.get(
                element.tag, 0
            )
            for word in element.words:
                bucket = zlib.crc32(word.encode()) % NAME_BUCKETS
                element_masks[element.number] |= 1 << (len(BLOCK_TAGS) + bucket)
        total_chars = outline.prose[0] + 1
        for block in outline.page.blocks:
            index = block.element.number
            parent = outline.parents[index]
            region_flags = (
                outline.framed[index],
                outline.marked[index],
                outline.dense[index],
            )
            text_ratios = (
                outline.prose[i] / total_chars
                for i in (index, parent, outline.parents[parent])
            )
            depth_flags = (
                levels > threshold
                for levels in (block.ups, block.downs)
                for threshold in range(3)
            )
            text_stats = len(block.text), block.linked_share, block.text[-1] in ".!?"
            scalars.append(
                (
                    *text_stats,
                    *region_flags,
                    outline.says_where,
                    *text_ratios,
                    *depth_flags,
                )
            )
            path_masks.append(
                element_masks[parent] | element_masks[index] & -1 << len(BLOCK_TAGS)
            )
            leaf_masks.append(_TAG_BITS.get(block.element.tag, 0))
            texts.append(block.text)
    scalars = np.array(scalars, np.float32).reshape(-1, _NUM_SCALAR_FEATURES)
    scalars[:, 0] = np.log(scalars[:, 0]).clip(max=8) / 4
    tags = _unpack_bits(path_masks, _PATH_SLOTS), _unpack_bits(
        leaf_masks, len(BLOCK_TAGS)
    )
    return np.hstack(
        [2 * scalars, *tags, _hashed_bag_of_words(texts)],
        dtype=np.float32,
        casting="unsafe",
    )


def _unpack_bits(masks: list[int], num_bits: int) -> np.ndarray:
    mask_bytes = np.array(masks, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(mask_bytes, axis=1, count=num_bits, bitorder="little")


def _hashed_bag_of_words(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's words in each hash bucket."""
    words = ascii_lowercase_words(pa.array(texts, pa.string()))
    flat_indices = words.owners() * WORD_BUCKETS + (
        words.hashes() % WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return bucket_counts / words.counts.clip(1)[:, None]
