"""Prune alternatives that cannot rank in the top k for any weights within bounds, in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_INITIAL_PIVOTS = 8
_MAX_PIVOTS_PER_BATCH = 64
_PIVOTS_PER_RANK = 32

# Another pruning pass costs about as much as scoring the shortlist for this many decision makers.
_SMALL_GROUP_SIZE = 32

# A score difference below this fraction of the score may be floating-point error.
_RELATIVE_MARGIN = 1e-12


class WeightBounds(NamedTuple):
    """Minimum and maximum weight of each criterion across a group of decision makers."""

    low: np.ndarray
    high: np.ndarray


class DominanceFilter:
    """Filter out alternatives dominated by at least ``k`` others for all weights within bounds.

    Dominance does not depend on the remaining alternatives, so the filter can run on any subset of
    a table. It keeps the highest-scoring alternatives seen so far as pivots, so it becomes more
    selective with each batch.
    """

    def __init__(self, bounds: WeightBounds, k: int) -> None:
        self.box, self.k = bounds, k
        self.ids = np.empty(0, np.int64)
        self.shares = np.empty((0, len(bounds.low)))

    def survivors(self, ids: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Return the indices of the alternatives that pass the filter. The batch must be new."""
        pool_ids = np.concatenate([self.ids, ids])
        pool_shares = np.concatenate([self.shares, shares])
        pivot_indices = np.lexsort(
            [pool_ids, -(pool_shares @ (self.box.low + self.box.high))]
        )
        pivot_indices = pivot_indices[: _PIVOTS_PER_RANK * self.k]
        self.ids, self.shares = pool_ids[pivot_indices], pool_shares[pivot_indices]

        candidates = np.arange(len(ids))
        n_dominators = np.zeros(len(ids), int)
        start, end = 0, _INITIAL_PIVOTS
        while start < len(self.ids):
            n_dominators += self._defeats(
                slice(start, end), ids[candidates], shares[candidates]
            )
            candidates = candidates[n_dominators < self.k]
            n_dominators = n_dominators[n_dominators < self.k]
            start = end
            end = end + min(end, _MAX_PIVOTS_PER_BATCH)
        return candidates

    def _defeats(
        self, pivots: slice, ids: np.ndarray, shares: np.ndarray
    ) -> np.ndarray:
        diffs = self.shares[pivots, None, :] - shares
        min_margin = diffs @ self.box.low + np.minimum(diffs, 0) @ (
            self.box.high - self.box.low
        )
        strictly_dominates = min_margin > _RELATIVE_MARGIN * (
            abs(shares) @ self.box.high
        )
        wins_tiebreak = (diffs >= 0).all(axis=2) & (self.ids[pivots, None] < ids)
        return (strictly_dominates | wins_tiebreak).sum(axis=0)


def generate_shortlists(
    weights: np.ndarray, ids: np.ndarray, shares: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of ``weights`` row indices, each with its top-k candidate rows of ``shares``.

    Each group is split at the median of the weight with the widest range until the group or its
    shortlist is small enough.
    """
    stack = [(np.arange(len(weights)), np.arange(len(ids)))]
    while stack:
        group, shortlist = stack.pop()
        bounds = WeightBounds(weights[group].min(axis=0), weights[group].max(axis=0))
        shortlist = shortlist[
            DominanceFilter(bounds, k).survivors(ids[shortlist], shares[shortlist])
        ]
        if len(group) <= _SMALL_GROUP_SIZE or len(shortlist) <= 2 * k:
            yield group, shortlist
        else:
            sorted_group = group[
                np.argsort(weights[group, np.argmax(bounds.high - bounds.low)])
            ]
            stack += [(half, shortlist) for half in np.array_split(sorted_group, 2)]
