"""DartMinHash (Christiani, 2020): MinHash signatures for weighted sets, with cost that scales with their sparse size.

Each element defines a weight-rank plane populated with hash-generated points ("darts"), one per unit area on
average. A dart hits a set if its weight coordinate is below the set's weight for that element. Two sets therefore
share only the darts below the smaller of their weights, and their minimum-rank darts match with probability equal to
their weighted Jaccard similarity. Each dart is also hashed to one signature bucket, which keeps its minimum rank.

Each plane is split into regions that double in size along both axes, and each region into unit-area cells whose darts
are seeded by the cell hash. Only cells that extend below a set's weight and rank limit are visited.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from duebook.llm.arrays import mix64, parent_indices, concat_ranges, hash_to_uniform

# CDF of the number of darts per cell, which is Poisson-distributed with mean 1.
POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(18)])


def compute_dart_signatures(
    elements: np.ndarray, weights: np.ndarray, lengths: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of `num_hashes` values for each non-empty set of distinct 64-bit elements with positive weights."""
    set_ids = parent_indices(lengths)
    # This many darts fill every bucket about 90% of the time. Sets with empty buckets retry with a doubled limit.
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2.3) / np.bincount(set_ids, weights)
    )
    min_ranks = np.full((len(lengths), num_hashes), np.inf)
    pending = np.arange(len(elements))
    while len(pending):
        pending_set_ids = set_ids[pending]
        for hit_idx, ranks, dart_hashes in _iter_dart_hits(
            elements[pending], weights[pending], rank_limits[pending_set_ids]
        ):
            np.minimum.at(
                min_ranks.ravel(),
                pending_set_ids[hit_idx] * num_hashes
                + (dart_hashes % num_hashes).view(np.int64),
                ranks,
            )
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_ids])
        rank_limits = 2 * rank_limits
    # A rank has 53 random bits, so it also identifies its dart.
    return min_ranks.view(np.uint64)


def _iter_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element indices, ranks, hashes) per region for the darts within each element's weight and rank limit."""
    within_weight_idx = np.arange(len(elements))
    for weight_level in count():
        within_weight_idx = active_idx = within_weight_idx[
            weights[within_weight_idx] > 2**weight_level - 1
        ]
        if not len(within_weight_idx):
            return
        for rank_level in count():
            active_idx = active_idx[rank_limits[active_idx] > 2**rank_level - 1]
            if not len(active_idx):
                break
            # The extent of each element in this region, measured in cells.
            cell_height = 2.0 ** (rank_level - weight_level)
            weight_extents = np.minimum(
                (weights[active_idx] - (2**weight_level - 1)) * cell_height,
                2**rank_level,
            )
            rank_extents = np.minimum(
                (rank_limits[active_idx] - (2**rank_level - 1)) / cell_height,
                2**weight_level,
            )
            region_hashes = mix64(
                elements[active_idx]
                ^ mix64(np.array([weight_level << 32 | rank_level]))
            )
            hit_idx, rank_coords, dart_hashes = _generate_darts_in_bounds(
                region_hashes, weight_extents, rank_extents
            )
            yield active_idx[
                hit_idx
            ], 2**rank_level - 1 + rank_coords * cell_height, dart_hashes


def _generate_darts_in_bounds(
    region_hashes: np.ndarray, weight_extents: np.ndarray, rank_extents: np.ndarray
) -> tuple[np.ndarray, ...]:
    column_counts = np.ceil(weight_extents).astype(np.int64)
    cell_counts = column_counts * np.ceil(rank_extents).astype(np.int64)
    region_idx = parent_indices(cell_counts)
    row, column = np.divmod(concat_ranges(0, cell_counts), column_counts[region_idx])
    cell_hashes = mix64(
        region_hashes[region_idx] + (row << 32 | column).view(np.uint64)
    )
    dart_counts = np.searchsorted(POISSON_CDF, hash_to_uniform(cell_hashes))
    cell_idx = parent_indices(dart_counts)
    region_idx = region_idx[cell_idx]
    dart_hashes = mix64(
        cell_hashes[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    weight_coords = column[cell_idx] + hash_to_uniform(dart_hashes)
    rank_coords = row[cell_idx] + hash_to_uniform(mix64(dart_hashes))
    in_bounds = np.flatnonzero(
        (weight_coords < weight_extents[region_idx])
        & (rank_coords < rank_extents[region_idx])
    )
    return region_idx[in_bounds], rank_coords[in_bounds], dart_hashes[in_bounds]
