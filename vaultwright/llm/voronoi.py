"""Voronoi partitioning by Jaccard distance, applied at every level of the metric join.

Each set's home region is that of its nearest pivot. If two sets are within `radius` of each other
but have different home regions, the triangle inequality puts each at most two radii further from
the other's pivot than from its own. Replicating the sets in that window to the other region, in
one direction only, co-locates every pair within `radius` (Jacox and Samet, ACM TODS 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vaultwright.llm.ragged import Ragged

SAMPLE_SIZE = 16
# Split only if the resulting regions contain at most this fraction of the parent's pairs.
MIN_SPLIT_BENEFIT_THRESHOLD = 0.75
# Larger than a distance's rounding error, but smaller than its gap to a whole percentage.
TOLERANCE = 1e-12


class SetSpace:
    """Non-empty sets, dictionary-encoded so that distances take one table lookup per element."""

    def __init__(self, sets: Ragged) -> None:
        elements, element_ids = np.unique(sets.values, return_inverse=True)
        self.sets = Ragged(element_ids, sets.bounds)
        self._marks = np.zeros(len(elements), bool)

    def distances(self, pivot: int, others: Ragged) -> np.ndarray:
        """Return the exact Jaccard distance from `pivot` to each of the given rows of `sets`."""
        pivot_set = self.sets[pivot]
        self._marks[pivot_set] = True
        intersection_sizes = others.count(self._marks.take(others.values))
        self._marks[pivot_set] = False
        return 1 - intersection_sizes / (
            len(pivot_set) + others.lengths - intersection_sizes
        )


@dataclass(frozen=True)
class Split:
    """An assignment of sets to regions. Region 0 holds the outliers that are far from every pivot.

    Attributes:
        homes: each set's home region.
        holds: a region-by-set mask, true if the set is assigned to the region or is in its window.
    """

    homes: np.ndarray
    holds: np.ndarray


def split(distances: np.ndarray, radius: float) -> Split:
    """Partition sets by their distances from the first few, which serve as a sample.

    The pivots are the most central sets in the sample that are more than one window width apart.
    """
    sample_distances = distances[:, : len(distances)]
    pivots: list[int] = []
    for candidate in np.argsort(sample_distances.sum(axis=1), kind="stable"):
        if (sample_distances[candidate, pivots] > 2 * radius).all():
            pivots.append(candidate)

    # Region 0 acts as a virtual pivot at this distance from every set, bounding all other regions.
    cutoff = 2 * (1 - radius) / 3
    pivot_dists = np.vstack([np.full(distances.shape[1], cutoff), distances[pivots]])
    homes = pivot_dists.argmin(axis=0)
    window = (
        np.minimum(pivot_dists.min(axis=0) + 2 * radius, cutoff + radius) + TOLERANCE
    )
    return Split(
        homes, (pivot_dists <= window) & (np.arange(len(pivot_dists))[:, None] >= homes)
    )


def merge_classes(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the clusters containing `members` in place, keeping the smallest label."""
    merge_mask = np.zeros(len(labels), bool)
    merge_mask[labels[members]] = True
    labels[merge_mask[labels]] = merge_mask.argmax()


def cluster_region(sets: Ragged, radius: float) -> np.ndarray:
    """Link sets within `radius` and label each with the lowest index in its connected component."""
    space = SetSpace(sets)
    labels = np.arange(len(sets))
    pending = [np.arange(len(sets))]
    while pending:
        members = pending.pop()
        distances = _compare_with_sample(space, members, labels, radius)
        if distances is None:
            continue
        region_masks = split(distances, radius).holds[:, SAMPLE_SIZE:]
        members, distances = members[SAMPLE_SIZE:], distances[:, SAMPLE_SIZE:]
        if (region_masks.sum(axis=1) ** 2).sum() <= MIN_SPLIT_BENEFIT_THRESHOLD * len(
            members
        ) ** 2:
            pending += [members[mask] for mask in region_masks if mask.sum() > 1]
        else:
            _compare_remaining_pairs(space, members, distances, labels, radius)
    return labels


def _compare_with_sample(
    space: SetSpace, members: np.ndarray, labels: np.ndarray, radius: float
) -> np.ndarray | None:
    """Link each sample set to its neighbors. Return the distances, or None if no work remains."""
    member_sets = space.sets.take(members)
    distances = []
    for pivot in members[:SAMPLE_SIZE]:
        distances.append(space.distances(pivot, member_sets))
        merge_classes(labels, members[distances[-1] <= radius + TOLERANCE])
        if (labels[members] == labels[pivot]).all():
            return None
    return np.array(distances) if len(members) > SAMPLE_SIZE + 1 else None


def _compare_remaining_pairs(
    space: SetSpace,
    members: np.ndarray,
    distances: np.ndarray,
    labels: np.ndarray,
    radius: float,
) -> None:
    """Link unconnected pairs within `radius`, pruning candidates by the triangle inequality."""
    for i, member in enumerate(members):
        unconnected = i + np.flatnonzero(labels[members[i:]] != labels[member])
        lower_bounds = np.abs(distances[:, unconnected] - distances[:, [i]]).max(axis=0)
        candidates = members[unconnected[lower_bounds <= radius + TOLERANCE]]
        is_neighbor = (
            space.distances(member, space.sets.take(candidates)) <= radius + TOLERANCE
        )
        merge_classes(labels, np.append(candidates[is_neighbor], member))
