"""Best-fit decreasing bin packing, with a lower bound for measuring the optimality gap."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_MAX_STEP_FUNCTIONS = 20
_MAX_THRESHOLDS = 128


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, packing longest first into the fullest bin with space."""
    assignments = np.empty(len(lengths), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r of the mask is set while some bin has a remaining capacity of exactly r.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        assignments[item_index] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function resizes items so that any set that fits in a bin still fits, so the
    resized total also gives a lower bound. This uses the compositions from Fekete and Schepers,
    "New Classes of Fast Lower Bounds for Bin Packing Problems" (2001): sizes below a threshold map
    to 0, sizes above ``capacity - threshold`` map to ``capacity``, and a step function then rounds
    the results down.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.linspace(0, (capacity + 1) // 2, _MAX_THRESHOLDS, dtype=np.int64)[
        :, None
    ]
    resized = np.where(
        sizes > capacity - thresholds, capacity, sizes * (sizes >= thresholds)
    )
    bound = _ceil_div((resized @ counts).max(), capacity)
    for steps in range(1, _MAX_STEP_FUNCTIONS + 1):
        quotient, remainder = np.divmod(resized * (steps + 1), capacity)
        rounded = np.where(remainder == 0, resized * steps, quotient * capacity)
        bound = max(bound, _ceil_div((rounded @ counts).max(), steps * capacity))
    return bound


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-int(numerator) // denominator)
