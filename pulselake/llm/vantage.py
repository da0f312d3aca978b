"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under Hamming distance.

A node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, two
fingerprints within `radius` of each other differ by at most `radius` in that distance. So each fingerprint is assigned
to one primary branch (`Branch.home`) and is replicated to the other (`Branch.visitors`) only if it lies within `radius`
of the boundary. A pair only needs to be compared once, so only the outer fingerprint is replicated.

The same traversal partitions fingerprints into shards (upper tree levels) and searches within a shard (lower levels).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 32
_COMPARISON_BATCH_SIZE = 1 << 15


class Split(NamedTuple):
    vantage: np.uint64
    median: int


class Branch(NamedTuple):
    # The root is 1, and the children of n are 2n (inner) and 2n + 1 (outer).
    node: int
    home: np.ndarray
    visitors: np.ndarray


def hamming_distances(fingerprints: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ others)


def fit_splits(sample: np.ndarray, leaf_size: int) -> dict[int, Split]:
    """Fit a tree to a `sample` of distinct fingerprints, with at most `leaf_size` per leaf. Returns splits by node."""
    splits = {}

    def fit_split(branch: Branch) -> Split | None:
        if len(branch.home) > leaf_size:
            splits[branch.node] = _find_best_split(branch.home)
        return splits.get(branch.node)

    list(route_to_leaves(sample, sample[:0], 0, fit_split))
    return splits


def route_to_leaves(
    primaries: np.ndarray,
    replicas: np.ndarray,
    radius: int,
    get_split: Callable[[Branch], Split | None],
) -> Iterator[Branch]:
    """Route fingerprints to the leaves of the tree defined by `get_split`, pruning unreachable branches."""
    stack = [Branch(1, primaries, replicas)]
    while stack:
        node, primaries, replicas = branch = stack.pop()
        if len(primaries) + len(replicas) == 0:
            continue
        if (split := get_split(branch)) is None:
            yield branch
            continue
        primary_dist = hamming_distances(primaries, split.vantage)
        replica_dist = hamming_distances(replicas, split.vantage)
        is_inner = primary_dist <= split.median
        max_dist = split.median + radius
        inner_replicas = np.concatenate(
            [
                replicas[replica_dist <= max_dist],
                primaries[~is_inner & (primary_dist <= max_dist)],
            ]
        )
        stack.append(Branch(2 * node, primaries[is_inner], inner_replicas))
        stack.append(
            Branch(
                2 * node + 1,
                primaries[~is_inner],
                replicas[replica_dist > split.median - radius],
            )
        )


def find_near_pairs(
    primaries: np.ndarray, replicas: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all pairs within `radius` that include a primary fingerprint, in bounded batches of shape (2, n).

    `primaries` must be distinct.
    """

    def split_if_large(branch: Branch) -> Split | None:
        return _find_best_split(branch.home) if len(branch.home) > _LEAF_SIZE else None

    for _, leaf_primaries, leaf_replicas in route_to_leaves(
        primaries, replicas, radius, split_if_large
    ):
        candidates = np.concatenate([leaf_primaries, leaf_replicas])
        batch_size = _COMPARISON_BATCH_SIZE // max(len(leaf_primaries), 1)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            left, right = np.divmod(
                np.flatnonzero(
                    hamming_distances(leaf_primaries[:, None], batch) <= radius
                ),
                len(batch),
            )
            if len(left):
                pairs = np.stack([leaf_primaries[left], batch[right]])
                yield pairs[:, pairs[0] != pairs[1]]


def _find_best_split(fingerprints: np.ndarray) -> Split:
    """Return the most balanced split around one of at least two distinct fingerprints. Neither side is empty."""
    vantage = fingerprints[len(fingerprints) // 2]
    cumulative_counts = np.cumsum(
        np.bincount(hamming_distances(fingerprints, vantage))
    )[:-1]
    return Split(
        vantage, int(np.abs(2 * cumulative_counts - len(fingerprints)).argmin())
    )
