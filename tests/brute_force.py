"""Brute-force reference implementations in plain Python and dense NumPy."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from covisit.functions.store_format import KEY_PREFIX
from covisit.settings import DayWindow

Item = tuple[int, int]


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def extract_log_visits(
    log: Iterable[tuple], window: DayWindow | None = None
) -> set[tuple[str, int, int]]:
    visits = set()
    for user, city_id, project_id, day, *_ in log:
        if None in (user, city_id, project_id) or (
            window and not window.first <= day <= window.last
        ):
            continue
        raw_ids = (city_id, project_id[6:])
        if project_id[:1] == "1" and all(
            re.fullmatch("[0-9]+", n) and int(n) < 2**31 for n in raw_ids
        ):
            visits.add((user, *map(int, raw_ids)))
    return visits


def parse_records(lines: Iterable[tuple]) -> list[tuple]:
    records = []
    for day, line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict):
            fields = (record.get(name) for name in ("userId", "cityId", "projectId"))
            values = (
                x if x is None or isinstance(x, str) else json.dumps(x, separators=",:")
                for x in fields
            )
            records.append((*values, day))
    return records


def tokenize_line(line: str) -> list[str]:
    tokens = line.split(" ")
    while line and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def decode_store(rows: Iterable) -> dict[Item, list[tuple[int, float]]]:
    """Decode store rows into `(project, score)` lists, asserting their exact serialized format."""
    recs_by_item = {}
    for row in rows:
        city, project = map(int, row.store_key.removeprefix(KEY_PREFIX).split("^"))
        entry_pattern = (
            rf'\{{"item":\{{"cityid":{city},"projectId":"\d+"\}},"value":[-\d.E]+\}}'
        )
        assert re.fullmatch(
            rf"\[({entry_pattern}(,{entry_pattern})*)?\]", row.store_value
        )
        assert (city, project) not in recs_by_item
        recs_by_item[city, project] = [
            (int(e["item"]["projectId"]), e["value"])
            for e in json.loads(row.store_value)
        ]
    return recs_by_item


class ReferenceSite:
    """Reference similarities, recommendations and metrics computed from a set of visits."""

    def __init__(self, visits: Iterable[tuple[str, int, int]]):
        self.visits = set(visits)
        self.audience: dict[Item, set[str]] = defaultdict(set)
        for user, city, project in self.visits:
            self.audience[city, project].add(user)
        self.items = sorted(self.audience)
        self.users = sorted({visit[0] for visit in self.visits})

    @classmethod
    def of(cls, data_dir: str, window: DayWindow | None = None) -> ReferenceSite:
        return cls(extract_log_visits(read_table_rows(data_dir, "access_log"), window))

    @cached_property
    def pair_counts(self) -> Counter:
        baskets = defaultdict(list)
        for user, *item in sorted(self.visits):
            baskets[user].append(item)
        return Counter(
            (*a, *b) for basket in baskets.values() for a, b in combinations(basket, 2)
        )

    @cached_property
    def paired(self) -> set[Item]:
        return {item for pair in self.pair_counts for item in (pair[:2], pair[2:])}

    @cached_property
    def matrix(self) -> np.ndarray:
        return np.array(
            [
                [user in self.audience[item] for item in self.items]
                for user in self.users
            ],
            float,
        )

    @cached_property
    def svd(self) -> tuple[np.ndarray, np.ndarray]:
        """The singular values, zero-padded to one per item, and the right singular vectors as columns."""
        _, values, vectors = np.linalg.svd(
            self.matrix, full_matrices=len(self.users) < len(self.items)
        )
        return np.pad(values, (0, len(vectors) - len(values))), vectors.T

    def factors(self, rank: int = 9) -> dict[Item, np.ndarray]:
        return dict(zip(self.items, self.svd[1][:, :rank]))

    def jaccard(self, a: Item, b: Item) -> float:
        return len(self.audience[a] & self.audience[b]) / len(
            self.audience[a] | self.audience[b]
        )

    def covisit_list(
        self, a: Item, n: int = 10, among: Iterable[Item] | None = None
    ) -> list[tuple[int, float]]:
        candidates = (
            b
            for b in (self.items if among is None else among)
            if b[0] == a[0] and b != a
        )
        scored = ((b[1], self.jaccard(a, b)) for b in candidates)
        return sorted(
            (entry for entry in scored if entry[1]),
            key=lambda entry: (-entry[1], entry[0]),
        )[:n]

    def hybrid_lists(self, rank: int = 9, unit: bool = False) -> dict[Item, list[int]]:
        factors = self.factors(rank)
        norms = {item: np.linalg.norm(x) for item, x in factors.items()}
        factors = {
            b: 0 * x if norms[b] < 1e-12 else x / norms[b] ** unit
            for b, x in factors.items()
        }
        recs_by_item = {}
        for a in self.paired:
            candidates = (
                (b, self.jaccard(a, b)) for b in self.items if b[0] == a[0] and b != a
            )
            ranked = sorted(
                (-j, 0 if j else -float(f"{factors[a] @ factors[b]:.9e}"), b[1])
                for b, j in candidates
            )
            recs_by_item[a] = [project for *_, project in ranked[:10]]
        return recs_by_item

    def two_hop_lists(self) -> dict[Item, list[int]]:
        one_hop = {item: dict(self.covisit_list(item)) for item in self.items}
        recs_by_item = {}
        for a in self.items:
            two_hop = Counter()
            for via, first_score in one_hop[a].items():
                two_hop.update(
                    {
                        b: first_score * second_score
                        for b, second_score in one_hop[a[0], via].items()
                    }
                )
            backfill = sorted(
                two_hop.keys() - {a[1], *one_hop[a]},
                key=lambda b: (-round(two_hop[b], 12), b),
            )
            recs_by_item[a] = [*one_hop[a], *backfill][:10]
        return recs_by_item

    def accuracy_of(
        self, recs_by_item: dict[Item, list[int]], k: int = 10
    ) -> dict[str, float]:
        """Evaluate the top-k recommendations against this site's visits."""
        cases = self.cases()
        top_k = {item: recs_by_item.get(item, [])[:k] for item in self.items}
        hit_ranks = [
            top_k[item].index(target) + 1
            for item, target in cases.elements()
            if target in top_k[item]
        ]
        n_slots = sum(
            len(self.audience[item]) * len(top_k[item]) for item in self.items
        )
        recall = len(hit_ranks) / cases.total()
        precision = len(hit_ranks) / n_slots
        return {
            "n_cases": cases.total(),
            "n_hits": len(hit_ranks),
            "n_slots": n_slots,
            "hit_rate": recall,
            "mrr": sum(1 / rank for rank in hit_ranks) / cases.total(),
            "precision": precision,
            "f1": 2 * precision * recall / (precision + recall),
        }

    def components(self) -> list[tuple]:
        """Return each item with the minimum item and size of its connected component."""
        members = {item: {item} for item in self.items}
        for pair in self.pair_counts:
            smaller, larger = sorted((members[pair[:2]], members[pair[2:]]), key=len)
            if smaller is not larger:
                larger |= smaller
                members.update(dict.fromkeys(smaller, larger))
        return [(*item, *min(members[item]), len(members[item])) for item in self.items]

    def pagerank(self) -> np.ndarray:
        """Return the random walk's stationary distribution, scaled by the number of items."""
        n = len(self.items)
        item_index = {item: i for i, item in enumerate(self.items)}
        transitions = np.zeros((n, n))
        for item in self.items:
            entries = self.covisit_list(item)
            for project, jaccard in entries:
                transitions[item_index[item], item_index[item[0], project]] = (
                    0.85 * jaccard / sum(j for _, j in entries)
                )
        transitions += (1 - transitions.sum(axis=1, keepdims=True)) / n
        return np.linalg.matrix_power(transitions, 256).sum(axis=0)

    def cases(self) -> Counter:
        """Count the shared visitors of each `(item, other project in the same city)` pair."""
        same_city = {
            pair: n for pair, n in self.pair_counts.items() if pair[0] == pair[2]
        }
        return Counter(
            {
                ((c, x), y): n
                for (c, a, _, b), n in same_city.items()
                for x, y in ((a, b), (b, a))
            }
        )

    def check_strong_pairs(self, rows: list[tuple]) -> None:
        """Assert that `(*pair, estimate)` rows have close estimates and high recall for similarity >= 0.25."""
        exact = {pair: self.jaccard(pair[:2], pair[2:]) for pair in self.pair_counts}
        estimates = {row[:4]: row[4] for row in rows}
        assert len(estimates) == len(rows)
        assert (
            {pair for pair, jaccard in exact.items() if jaccard == 1}
            <= estimates.keys()
            <= exact.keys()
        )
        assert (
            np.mean(
                [
                    pair in estimates
                    for pair, jaccard in exact.items()
                    if jaccard >= 0.25
                ]
            )
            >= 0.9
        )
        assert all(
            exact[pair] >= 0.1 and abs(estimate - exact[pair]) <= 0.15
            for pair, estimate in estimates.items()
        )

    def check_singular_vectors(self, factors: np.ndarray) -> None:
        """Assert that the columns are orthonormal singular vectors for the leading singular values."""
        rank = min(9, len(self.items))
        eigvals = self.svd[0][:rank] ** 2
        np.testing.assert_allclose(factors.T @ factors, np.eye(rank), atol=1e-9)
        np.testing.assert_allclose(
            self.matrix.T @ (self.matrix @ factors),
            factors * eigvals,
            atol=1e-9 * eigvals[0],
        )

    def check_implicit_factors(self, users: np.ndarray, items: np.ndarray) -> None:
        """Assert that neither truncated SVD nor refitting one side lowers the weighted loss beyond a tolerance."""
        visited = self.matrix
        weights = 1 + 10 * self.matrix

        def loss(scores: np.ndarray) -> float:
            return (weights * (visited - scores) ** 2).sum()

        def refit(targets: np.ndarray, fixed: np.ndarray) -> np.ndarray:
            sqrt_weights = np.sqrt(1 + 10 * targets)
            return np.array(
                [
                    np.linalg.lstsq(fixed * w[:, None], y * w)[0]
                    for y, w in zip(targets, sqrt_weights)
                ]
            )

        leading = self.svd[1][:, :9]
        baselines = (
            visited @ leading @ leading.T,
            refit(visited, items) @ items.T,
            users @ refit(visited.T, users).T,
        )
        assert loss(users @ items.T) <= min(map(loss, baselines)) + 0.01 * loss(
            0 * visited
        )

    def check_list(
        self, item, recs, scores=None, *, n=10, rank=9, unit=False, among=None
    ) -> None:
        """Assert that `recs` match the item's hybrid recommendations, allowing near-tied factor scores in any order."""
        among = [
            b
            for b in (self.items if among is None else among)
            if b[0] == item[0] and b != item
        ]
        covisited = [project for project, _ in self.covisit_list(item, n, among)]
        assert list(recs[: len(covisited)]) == covisited
        assert len(set(recs)) == len(recs) == min(n, len(among))
        assert set(recs) <= {b[1] for b in among}

        factors = {b: x for b, x in self.factors(rank).items() if b[0] == item[0]}
        tolerance = {"rel": 1e-6, "abs": 1e-10}
        if unit:
            factors = {
                b: x / np.linalg.norm(x)
                for b, x in factors.items()
                if np.linalg.norm(x) >= 1e-8
            }
            tolerance = {"abs": 1e-5}
        if item not in factors:
            return
        expected = {b[1]: factors[item] @ factors[b] for b in among if b in factors}
        backfill_scores = [
            expected[project]
            for project in recs[len(covisited) :]
            if project in expected
        ]
        best_scores = sorted(
            (score for project, score in expected.items() if project not in covisited),
            reverse=True,
        )
        assert backfill_scores == pytest.approx(
            best_scores[: len(backfill_scores)], **tolerance
        )
        for project, score in zip(recs, scores or []):
            assert score == pytest.approx(expected.get(project, score), **tolerance)
