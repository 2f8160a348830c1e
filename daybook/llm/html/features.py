"""Per-block input features for the labeller: tag path, hashed words and numeric features."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import log1p
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import arrays
from daybook.llm.html.blocks import Element, Page
from daybook.llm.html.regions import Region, block_regions

PATH_BUCKETS = 4096
WORD_BITS = 13

# A path is encoded as its three innermost tags, their sequence, and the nearest attribute tokens.
PATH_NAMES = 4
PATH_SLOTS = 4 + PATH_NAMES
NUM_NUMERIC_FEATURES = len(Region._fields) + 15

# Explicit boilerplate markup is the strongest signal, so this feature is scaled up.
BOILERPLATE_SCALE = 5


class Features(NamedTuple):
    """Features for a batch of pages, one row per block. ``words`` is flat, split by ``n_words``."""

    paths: np.ndarray
    measures: np.ndarray
    words: np.ndarray
    n_words: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def join(cls, batches: Sequence["Features"]) -> "Features":
        """Concatenate ``batches`` into a single batch, preserving page order."""
        return cls(*map(np.concatenate, zip(*batches)))


@lru_cache(maxsize=16_384)
def _path_buckets(tags: tuple[str, ...], names: tuple[str, ...]) -> tuple[int, ...]:
    tag_tokens = [f"{height}:{tag}" for height, tag in enumerate(tags)]
    slots = [*tag_tokens, "<".join(tags), *names, *[""] * (PATH_NAMES - len(names))]
    return tuple(crc32(slot.encode()) % PATH_BUCKETS for slot in slots)


def _count_tag_transitions(source: Element, target: Element) -> tuple[int, int]:
    """Count the elements closed and opened between two blocks."""
    closed = opened = 0
    while source is not target:
        if source.depth >= target.depth:
            source, closed = source.parent, closed + 1
        else:
            target, opened = target.parent, opened + 1
    return closed, opened


def _extract_block_features(page: Page) -> Iterator[tuple[tuple, tuple]]:
    """Yield the path hash buckets and numeric features for each block."""
    root = prev = page.elements[0]
    regions = block_regions(page)
    has_article = any(
        region.lead_article and not region.furniture for region in regions
    )
    has_content_markup = any(
        region.named_content and not region.furniture for region in regions
    )
    for (text, element, link_chars), region in zip(page.blocks, regions):
        parent = element.parent or root
        grandparent = parent.parent or root
        names = (element.names + parent.names + grandparent.names)[:PATH_NAMES]
        closed, opened = _count_tag_transitions(prev, element)
        matches_prev = element.tag == prev.tag and element.names == prev.names
        prev = element
        numeric_features = (
            BOILERPLATE_SCALE * region.furniture,
            *region[1:],
            has_article,
            has_content_markup,
            root.has_title,
            parent.has_title,
            log1p(len(text)) / 5,
            text[-1] in ".!?。",
            "©" in text,
            matches_prev,
            link_chars / len(text),
            parent.link_chars / parent.chars,
            len(text) / parent.chars,
            parent.chars / root.chars,
            parent.prose / root.chars,
            min(closed, 4) / 2,
            min(opened, 4) / 2,
        )
        yield _path_buckets(
            (element.tag, parent.tag, grandparent.tag), names
        ), numeric_features


def _word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket (from its first eight bytes) and the word count per text."""
    words = arrays.split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    data, offsets = arrays.flatten_bytes(words.values)
    excess_bits = 8 * (8 - np.minimum(np.diff(offsets), 8)).astype(np.uint64)
    hashes = arrays.mix_hashes(
        arrays.read_uint64_windows(data)[offsets[:-1]] << excess_bits
    )
    return (hashes >> (64 - WORD_BITS)).view(np.int64), np.diff(words.offsets)


def extract_page_features(pages: Sequence[Page]) -> Features:
    """Extract features for every block in ``pages``."""
    feature_rows = [row for page in pages for row in _extract_block_features(page)]
    return Features(
        np.array([path for path, _ in feature_rows], np.int64).reshape(-1, PATH_SLOTS),
        np.array([numeric for _, numeric in feature_rows], np.float32).reshape(
            -1, NUM_NUMERIC_FEATURES
        ),
        *_word_buckets([block.text for page in pages for block in page.blocks]),
        np.array([len(page.blocks) for page in pages], np.int64),
    )
