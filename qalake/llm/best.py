"""The best rows found so far for each of many searches, kept in numpy arrays."""

from __future__ import annotations

import numpy as np

LOWEST = -(2**63) + 1
HIGHEST = 2**63 - 1


class Best:
    """The `k` highest scores of each search; of equal scores those of smaller ids.

    `least` is a score for each search that at least `k` rows of the whole input are known to reach:
    rows below it are never taken.
    """

    def __init__(self, least: np.ndarray, k: int):
        self.least = least.astype(np.int64)
        self.scores = np.full((len(least), k), LOWEST)
        self.ids = np.full((len(least), k), HIGHEST)

    def floors(self, which=slice(None)) -> np.ndarray:
        """The score that a further row must reach."""
        return np.maximum(self.scores[which, -1], self.least[which])

    def offer(self, scores: np.ndarray, ids: np.ndarray, at: int = 0) -> None:
        """Take the better ones of a matrix of scores: a row for each search from `at` on, a column for each id."""
        which = slice(at, at + len(scores))
        last, last_id = self.scores[which, -1:], self.ids[which, -1:]
        better = (scores >= self.least[which, None]) & ((scores > last) | ((scores == last) & (ids < last_id)))
        rows, columns = np.nonzero(better)
        if not len(rows):
            return
        changed, place = np.unique(rows, return_inverse=True)
        k = self.scores.shape[1]
        search = np.concatenate([np.repeat(np.arange(len(changed)), k), place])
        all_scores = np.concatenate([self.scores[at + changed].ravel(), scores[rows, columns]])
        all_ids = np.concatenate([self.ids[at + changed].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, search))
        top = order[np.searchsorted(search[order], np.arange(len(changed)))[:, None] + np.arange(k)]
        self.scores[at + changed], self.ids[at + changed] = all_scores[top], all_ids[top]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, id and score of all rows taken."""
        rows, columns = np.nonzero(self.scores > LOWEST)
        return rows, self.ids[rows, columns], self.scores[rows, columns]


def exact_products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """`a @ b.T` of whole numbers, none of whose sums exceeds `bound`, without rounding.

    Up to 2^53 floating point is exact and fast; sums beyond 64 bits end at the largest 64-bit number.
    """
    if bound < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if bound < 2**62:
        return a.astype(np.int64) @ b.T.astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), LOWEST, HIGHEST).astype(np.int64)
