"""Robust corpus statistics that no single source or near-duplicate cluster can dominate.

A cell holds the texts of one source in one length class. A near-duplicate cluster affects the cells
of one or two classes, and a source one cell per class, so the remaining cells can outweigh either.
"""

from __future__ import annotations

import numpy as np

# Enough length classes to outweigh a near-duplicate cluster that spans two of them.
N_NEIGHBORS = 7


def estimate_center(
    values: np.ndarray, sizes: np.ndarray, sources: np.ndarray, classes: np.ndarray
) -> float:
    """Return the median of three medians of the cell values, weighted by text, source and class."""
    weightings = (
        sizes,
        _compute_weights(sizes, sources),
        _compute_weights(sizes, classes),
    )
    return np.median([weighted_median(values, weights) for weights in weightings])


def estimate_trend(
    values: np.ndarray, sizes: np.ndarray, classes: np.ndarray, cap: int
) -> np.ndarray:
    """Estimate each cell's value from neighboring classes, for a metric that plateaus with length.

    Fits a repeated median regression (Siegel, Biometrika 1982) on the inverse square root of the
    length. Each class is weighted by its text count, up to a maximum of `cap`.
    """
    class_ids, inverse = np.unique(classes, return_inverse=True)
    medians = np.array(
        [
            weighted_median(values[classes == k], np.sqrt(sizes[classes == k]))
            for k in class_ids
        ]
    )
    weights = np.minimum(np.bincount(inverse, sizes), cap)
    x = 2 ** (-class_ids / 4)

    def estimate_slope(i: int, others: np.ndarray) -> float:
        return weighted_median(
            (medians[others] - medians[i]) / (x[others] - x[i]), weights[others]
        )

    def predict(idx: int) -> float:
        neighbors = find_nearest_classes(class_ids, class_ids[idx])
        slopes = np.array(
            [estimate_slope(i, neighbors[neighbors != i]) for i in neighbors]
        )
        slope = min(weighted_median(slopes, weights[neighbors]), 0)
        return weighted_median(
            medians[neighbors] + slope * (x[idx] - x[neighbors]), weights[neighbors]
        )

    if len(class_ids) == 1:
        return medians[inverse]
    return np.array([predict(idx) for idx in range(len(class_ids))])[inverse]


def find_nearest_classes(classes: np.ndarray, target_class: int) -> np.ndarray:
    """Return the indices of the `N_NEIGHBORS` nearest classes, sorted by distance and then length."""
    return np.lexsort((classes, np.abs(classes - target_class)))[:N_NEIGHBORS]


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the smallest value whose cumulative weight reaches half of the total."""
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def _compute_weights(sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Weight each group by sqrt(group size), split across its cells in proportion to sqrt(cell size)."""
    inverse = np.unique(groups, return_inverse=True)[1]
    roots = np.sqrt(sizes)
    return (
        roots
        * (np.sqrt(np.bincount(inverse, sizes)) / np.bincount(inverse, roots))[inverse]
    )
