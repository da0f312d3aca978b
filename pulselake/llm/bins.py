"""Bin packing within one partition: best-fit decreasing, and a lower bound that can prove a packing optimal."""

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items are placed longest first, each into the fullest bin it fits in."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of the mask is set while at least one bin has exactly r free space.
    free_space_mask, bin_count, assignments = 0, 0, []
    for length in lengths[order].tolist():
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual-feasible functions (Fekete and Schepers, 2001).

    A dual-feasible function transforms lengths so that any items that fit in one bin still do, so the transformed
    total gives a valid bound. Each rounding function is composed with each threshold e: items shorter than e count
    as zero, and items longer than capacity - e count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    dual_feasible_functions = [sizes] + [
        np.where(
            (k + 1) * sizes % capacity == 0,
            k * sizes,
            (k + 1) * sizes // capacity * capacity,
        )
        for k in _ROUNDING_STEPS
    ]
    thresholds = np.arange(1, max(capacity // 2, 1) + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for transformed_sizes in dual_feasible_functions:
        cumulative_totals = np.cumsum(transformed_sizes * counts)
        medium_item_totals = (
            cumulative_totals[capacity - thresholds] - cumulative_totals[thresholds - 1]
        )
        best_bound = max(
            best_bound,
            int(
                (
                    large_item_counts
                    - (-medium_item_totals // transformed_sizes[capacity])
                ).max()
            ),
        )
    return best_bound


def repack(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: the current packing, a repack of the underfilled bins, or a full repack."""
    in_underfilled_bin = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    repacked_ids = bin_ids.copy()
    repacked_ids[in_underfilled_bin] = len(bin_ids) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    return min(
        bin_ids,
        renumber_bins(repacked_ids),
        best_fit_decreasing(lengths, capacity),
        key=np.max,
    )


def renumber_bins(bin_ids: np.ndarray) -> np.ndarray:
    return np.unique(bin_ids, return_inverse=True)[1]
