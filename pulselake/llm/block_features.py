"""Input features for the block labeller: hashed tag-path tokens, hashed text words, and dense features."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np

from pulselake.llm.html_blocks import Block, iter_path_spans

NUM_HASH_BUCKETS = 1 << 15
NUM_DENSE_FEATURES = 9


class HashedBags(NamedTuple):
    """Non-empty bags of hash bucket indices, stored as one flat array plus the size of each bag."""

    buckets: np.ndarray
    sizes: np.ndarray


class PathFeatures(NamedTuple):
    """Bags of tag-path tokens. Each row of `spans` holds a bag index and the (start, stop) range of its blocks."""

    bags: HashedBags
    spans: np.ndarray


class BlockFeatures(NamedTuple):
    """Block features for a batch of pages, concatenated in page order."""

    block_counts: np.ndarray
    paths: PathFeatures
    words: HashedBags
    measures: np.ndarray


def extract_features(pages: Sequence[list[Block]]) -> BlockFeatures:
    blocks = list(chain.from_iterable(pages))
    words = (
        " ".join(chain.from_iterable(block.words for block in blocks))
        .encode()
        .lower()
        .split(b" ")
    )
    return BlockFeatures(
        np.array(list(map(len, pages)), np.int64),
        _build_path_features(blocks),
        _build_bags(map(crc32, words), (len(block.words) for block in blocks)),
        np.array(
            [
                dense_row
                for page in pages
                for dense_row in _compute_dense_features(page)
            ],
            np.float32,
        ),
    )


def concat_features(batches: Sequence[BlockFeatures]) -> BlockFeatures:
    block_counts, paths, words, dense_features = zip(*batches)
    bags, spans = zip(*paths)
    sizes = np.array(
        [
            (len(batch.paths.bags.sizes), len(batch.measures), len(batch.measures))
            for batch in batches
        ]
    )
    offsets = np.repeat(np.cumsum(sizes, axis=0) - sizes, list(map(len, spans)), axis=0)
    bags, words = (
        HashedBags(*map(np.concatenate, zip(*bag_group))) for bag_group in (bags, words)
    )
    paths = PathFeatures(bags, np.concatenate(spans) + offsets)
    return BlockFeatures(
        np.concatenate(block_counts), paths, words, np.concatenate(dense_features)
    )


def _build_path_features(blocks: Sequence[Block]) -> PathFeatures:
    """Hash the tokens of each block's element (level 0), parent (1) and full path (2), using the level as the seed."""
    bag_ids, bag_id_cache, spans = {}, {}, []

    def add_span(level: int, tokens: tuple[str, ...], start: int, stop: int) -> None:
        if tokens:
            # Look up by object identity first, to avoid rehashing a very long token tuple for every block.
            if (key := (level, id(tokens))) not in bag_id_cache:
                bag_id_cache[key] = bag_ids.setdefault((level, tokens), len(bag_ids))
            spans.extend((bag_id_cache[key], start, stop))

    for position, block in enumerate(blocks):
        add_span(0, block.element.own, position, position + 1)
        add_span(1, block.element.parent, position, position + 1)
    for span in iter_path_spans(blocks):
        add_span(2, *span)
    hashes = (
        crc32(token.encode(), level) for level, tokens in bag_ids for token in tokens
    )
    return PathFeatures(
        _build_bags(hashes, (len(tokens) for _, tokens in bag_ids)),
        np.array(spans, np.int64).reshape(-1, 3),
    )


def _build_bags(hashes: Iterable[int], sizes: Iterable[int]) -> HashedBags:
    return HashedBags(
        np.fromiter(hashes, np.int64) % NUM_HASH_BUCKETS, np.fromiter(sizes, np.int64)
    )


def _compute_dense_features(page: list[Block]) -> Iterable[tuple]:
    non_link_words_by_parent = Counter()
    for words, link_words, element in page:
        non_link_words_by_parent[element.parent_number] += max(
            len(words) - link_words, 0
        )
    max_non_link_words = max(non_link_words_by_parent.values(), default=0) or 1
    for prev_block, (words, link_words, element) in zip(page[:1] + page, page):
        prev_element = prev_block.element
        yield (
            math.log(len(words)) / 3 - 1,
            min(link_words / len(words), 1),
            words[-1][-1] in ".!?",
            non_link_words_by_parent[element.parent_number] / max_non_link_words,
            element.parent_number == prev_element.parent_number,
            element.parent_number > prev_element.number,
            element.parent_number < prev_element.parent_number,
            math.tanh(element.depth - prev_element.depth),
            element.own == prev_element.own,
        )
