"""Task-local routines for top-n dot product search: batched scoring and bounding box pruning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SCORES_PER_BATCH = 1 << 18
_MIN_QUERY_BATCH_SIZE = 16
_MAX_RUN_LENGTH = 16
_FLOAT_MIN = np.finfo(float).min
_FLOAT_TINY = np.finfo(float).tiny


class Matches(NamedTuple):
    """Parallel arrays with one element per match; `query` and `candidate` are row indices."""

    query: np.ndarray = np.zeros(0, np.int64)
    candidate: np.ndarray = np.zeros(0, np.int64)
    rank: np.ndarray = np.zeros(0, np.int32)
    score: np.ndarray = np.zeros(0)


@dataclass(frozen=True)
class SearchParams:
    """Parameters for a top-`n` search over vectors of dimension `size`.

    If `decimals` is set, scores are rounded to that precision before comparison. `unit` indicates
    that all vectors have norm 1 or 0.
    """

    n: int
    size: int
    decimals: int | None = None
    unit: bool = False

    @property
    def slack(self) -> float:
        """The maximum difference between two scores that can tie after rounding."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def best(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        own: np.ndarray | None = None,
        floors: np.ndarray | None = None,
    ) -> Matches:
        """Return the top candidates for each query, breaking ties by lowest row index.

        `own` gives each query's own candidate row, which is excluded. `floors` gives its minimum score.
        """
        eligible = _limit_duplicates(candidates, self.n + 1)
        run_length = int(np.clip(len(eligible) // (8 * self.n), 1, _MAX_RUN_LENGTH))
        padded_candidates = np.pad(
            candidates[eligible].T, ((0, 0), (0, -len(eligible) % run_length))
        )
        buffer = np.empty(
            (
                min(len(queries), _query_batch_size(len(eligible))),
                padded_candidates.shape[1],
            )
        )
        results = [Matches()]
        for batch in _query_batch_slices(len(queries), len(eligible)):
            scores = np.matmul(
                queries[batch], padded_candidates, out=buffer[: len(queries[batch])]
            )
            scores[:, len(eligible) :] = -np.inf
            # All candidates tie for a zero query vector, so only the first n + 1 can match.
            scores[~queries[batch].any(axis=1), self.n + 1 :] = -np.inf
            if own is not None:
                _mask_excluded(scores, eligible, own[batch])
            matches = self._ranked(
                scores, run_length, _FLOAT_MIN if floors is None else floors[batch]
            )
            results.append(
                matches._replace(
                    query=matches.query + batch.start,
                    candidate=eligible[matches.candidate],
                )
            )
        return Matches(*map(np.concatenate, zip(*results)))

    def _ranked(
        self, scores: np.ndarray, run_length: int, floors: np.ndarray | float
    ) -> Matches:
        """Select each row's top n scores, sorting only those that can qualify.

        Each row is split into strided runs. The n-th largest run maximum is a lower bound on the
        row's top n scores, so runs with a smaller maximum are pruned.
        """
        runs = scores.reshape(len(scores), run_length, -1)
        maxima = runs.max(axis=1)
        nth = max(maxima.shape[1] - self.n, 0)
        thresholds = (
            np.maximum(np.partition(maxima, nth, axis=1)[:, nth], floors).clip(
                min=_FLOAT_MIN
            )
            - self.slack
        )
        query, run = np.divmod(
            np.flatnonzero(maxima >= thresholds[:, None]), maxima.shape[1]
        )
        selected, run_offset = np.divmod(
            np.flatnonzero(runs[query, :, run] >= thresholds[query, None]), run_length
        )
        query = query[selected]
        candidate = run_offset * maxima.shape[1] + run[selected]

        score = scores[query, candidate]
        score = (score if self.decimals is None else score.round(self.decimals)) + 0.0
        rank = (np.arange(1, len(query) + 1) - np.searchsorted(query, query)).astype(
            np.int32
        )
        top = np.lexsort((candidate, -score, query))[rank <= self.n]
        return Matches(query[top], candidate[top], rank[rank <= self.n], score[top])

    def reachable(
        self,
        queries: np.ndarray,
        floors: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        radius: np.ndarray,
    ) -> np.ndarray:
        """Return a query-by-box mask of bounding boxes that could hold a vector meeting the query's minimum score.

        A box spans `low` to `high`, and its `radius` r bounds the norm of its vectors. With the query
        q scaled to norm r, any x in the box satisfies 2 q.x = r^2 + |x|^2 - |q - x|^2 <= 2 r^2 - distance(q, box)^2.
        """
        radius = np.maximum(radius, _FLOAT_TINY)
        low, high = (low / radius[:, None]).T, (high / radius[:, None]).T
        norms = np.hypot.reduce(queries, axis=1, keepdims=True, initial=0)
        directions = queries / np.maximum(norms, _FLOAT_TINY)
        masks = []
        for batch in _query_batch_slices(len(queries), len(radius)):
            squared_distance = sum(
                np.maximum(np.maximum(lo - x[:, None], x[:, None] - hi), 0) ** 2
                for x, lo, hi in zip(directions[batch].T, low, high)
            )
            upper_bound = norms[batch] * radius * (1 + 1e-12 - squared_distance / 2)
            masks.append(upper_bound >= floors[batch, None] - self.slack)
        return np.vstack(masks)


def _query_batch_size(n_candidates: int) -> int:
    return max(_MIN_QUERY_BATCH_SIZE, _SCORES_PER_BATCH // n_candidates)


def _query_batch_slices(n_queries: int, n_candidates: int) -> Iterator[slice]:
    batch_size = _query_batch_size(n_candidates)
    return (
        slice(start, start + batch_size) for start in range(0, n_queries, batch_size)
    )


def _limit_duplicates(vectors: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted row indices of each vector's first `n` occurrences; later ones lose every tie-break."""
    _, group_ids = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    occurrence = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return np.sort(order[occurrence < n])


def _mask_excluded(
    scores: np.ndarray, candidates: np.ndarray, excluded: np.ndarray
) -> None:
    """Set the score of each row's `excluded` candidate to -inf, if it is in the sorted `candidates`."""
    columns = np.minimum(np.searchsorted(candidates, excluded), len(candidates) - 1)
    rows = np.flatnonzero(candidates[columns] == excluded)
    scores[rows, columns[rows]] = -np.inf
