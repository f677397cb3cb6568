"""Voronoi partitioning of sets by Jaccard distance, within a single task.

See Jacox and Samet, "Metric space similarity joins" (2008). A set's primary region is that of its nearest pivot. By
the triangle inequality, a set within ``radius`` of a member of another region is at most ``2 * radius`` farther from
that region's pivot than from its own. Sets inside that window are replicated to the region, but only if it has a
lower index, and two replicas are never compared. Each candidate pair is therefore evaluated in exactly one region.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickerlake.llm import arrays
from tickerlake.llm.arrays import Groups, HashSet

# Widens every window by far more than the rounding error of a distance. The final match test uses integer arithmetic.
_TOLERANCE = 1e-9

_MATRIX_CELLS = 4 << 20


class Sets(NamedTuple):
    """Non-empty sets of sorted hashes, stored as a ragged array."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: arrays.ArrowColumn) -> "Sets":
        return cls(*arrays.from_binary(column, np.uint64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.values[arrays.ranges(self.offsets[indices], sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    def distances_to(self, pivots: "Sets") -> np.ndarray:
        """Return the Jaccard distance matrix, with one row per set and one column per pivot."""
        matches = (
            HashSet(pivot).find(self.values)[0]
            for pivot in np.split(pivots.values, pivots.offsets[1:-1])
        )
        intersections = np.column_stack(
            [np.diff(np.searchsorted(positions, self.offsets)) for positions in matches]
        )
        return 1 - intersections / (self.sizes[:, None] + pivots.sizes - intersections)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying membership matrices."""
        num_sets = len(self.sizes)
        elements = Groups.of(self.values)
        common = np.flatnonzero(elements.sizes > 1)
        starts = elements.offsets[common]
        lengths = elements.sizes[common]
        set_ids = arrays.offsets_to_row_indices(self.offsets)[elements.order]
        intersections = np.zeros((num_sets, num_sets), np.int64)
        for chunk in arrays.slice_by_weight(
            np.full(len(common), num_sets), _MATRIX_CELLS
        ):
            membership = np.zeros((chunk.stop - chunk.start, num_sets), np.float32)
            rows = np.repeat(np.arange(len(membership)), lengths[chunk])
            membership[rows, set_ids[arrays.ranges(starts[chunk], lengths[chunk])]] = 1
            intersections += (membership.T @ membership).astype(np.int64)
        np.fill_diagonal(intersections, self.sizes)
        return intersections, self.sizes[:, None] + self.sizes - intersections


class RegionAssignment(NamedTuple):
    """Set ``rows[i]`` is assigned to region ``cells[i]``, at ``distances[i]`` from pivot ``pivots[i]``.

    ``guests[i]`` is true for a replica outside the set's primary region.
    """

    rows: np.ndarray
    cells: np.ndarray
    guests: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class Space:
    """Matches sets with at least ``percent`` per cent Jaccard similarity. The other fields only affect performance."""

    percent: int = 75
    pivots: int = 16
    sample_size: int = 48
    leaf_size: int = 64

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 per cent")

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100 + _TOLERANCE

    @property
    def sure_radius(self) -> float:
        """The distance within which sets are guaranteed to match, regardless of rounding error."""
        return self.radius - 2 * _TOLERANCE

    def choose_pivots(self, sample: Sets) -> np.ndarray:
        """Return the indices of the most central sample sets that lie outside each other's windows."""
        similarity = np.divide(*sample.overlaps())
        selected = []
        for candidate in np.argsort(-similarity.sum(axis=1), kind="stable"):
            if (1 - similarity[candidate, selected] > 2 * self.radius).all():
                selected.append(candidate)
        return np.array(selected[: self.pivots])

    def place(self, sets: Sets, pivots: Sets) -> RegionAssignment:
        """Assign each set to its primary region and to any regions that need a replica of it.

        Unrelated texts are equidistant from all pivots, so sets beyond ``2 * radius`` of every pivot go to a final
        outlier region, with distances measured from the first pivot. This bounds the other regions and their windows.
        """
        distances = sets.distances_to(pivots)
        num_pivots = distances.shape[1]
        min_distances = distances.min(axis=1)
        primary = np.where(
            min_distances > 2 * self.radius, num_pivots, distances.argmin(axis=1)
        )
        window = np.minimum(min_distances, self.radius) + 2 * self.radius + _TOLERANCE
        replica_rows, replica_cells = np.nonzero(
            (distances <= window[:, None]) & (np.arange(num_pivots) < primary[:, None])
        )
        rows = np.append(np.arange(len(primary)), replica_rows)
        cells = np.append(primary, replica_cells)
        return RegionAssignment(
            rows,
            cells,
            cells != primary[rows],
            cells % num_pivots,
            distances[rows, cells % num_pivots],
        )

    def links(
        self, sets: Sets, candidate_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each matching pair in the symmetric ``candidate_mask`` once, splitting regions while it saves work."""
        regions = [(np.arange(len(candidate_mask)), candidate_mask)]
        while regions:
            members, region_mask = regions.pop()
            if not region_mask.any():
                continue
            region_sets = sets.take(members)
            if subregions := self._split(region_sets, region_mask):
                regions.extend(
                    (members[rows], subregion_mask)
                    for rows, subregion_mask in subregions
                )
            else:
                intersections, unions = region_sets.overlaps()
                left, right = np.nonzero(
                    np.triu(
                        region_mask & (100 * intersections >= self.percent * unions), 1
                    )
                )
                yield members[left], members[right]

    def _split(
        self, sets: Sets, candidate_mask: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each subregion's members and candidate mask, or ``[]`` if the sets are few or tightly clustered."""
        if len(candidate_mask) <= self.leaf_size:
            return []
        sample = sets.take(
            np.arange(
                0, len(candidate_mask), -(-len(candidate_mask) // self.sample_size)
            )
        )
        assignment = self.place(sets, sample.take(self.choose_pivots(sample)))
        if np.square(np.bincount(assignment.cells)).sum() > 0.8 * candidate_mask.size:
            return []
        subregions = []
        for cell in np.unique(assignment.cells):
            rows = assignment.rows[assignment.cells == cell]
            is_replica = assignment.guests[assignment.cells == cell]
            subregions.append(
                (
                    rows,
                    candidate_mask[np.ix_(rows, rows)]
                    & ~np.outer(is_replica, is_replica),
                )
            )
        return subregions
