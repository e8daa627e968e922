"""Exact search for the largest integer inner products with an M-tree.

Nodes are pages of entries. An entry of an inner page has a centre, the radius that covers
everything below it and its centre's distance from the parent's; an entry of a leaf page is a
vector with its distance from the page's centre. A query opens pages in the order of the
nearest point they could hold and ends when no page can hold a better one. The stored
distances rule out most entries by the triangle inequality before any distance is computed.

As in the graph search, one more component makes all stored vectors equally long, which turns
the largest product into the smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shards import Answer, Copies, is_finite, joined, top_matches

PAGE = 128
FANOUT = 32
STEPS = 256
ROWS_PER_SHARD = 250_000


@dataclass
class Page:
    entries: np.ndarray  # of a leaf: rows; of an inner page: rows that are the centres
    from_centre: np.ndarray
    radius: np.ndarray | None = None
    below: list[Page] | None = None


class MetricTree:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray, top: int):
        self.top = top
        self.copies = Copies(np.floor(STEPS * vectors.astype("float64")), ids)
        self.exact = self.copies.vectors
        self.lengths = np.square(self.exact).sum(1)
        self.longest = self.lengths.max()
        self.points = np.c_[self.exact, np.sqrt(self.longest - self.lengths)]
        if self.longest >= 2**52:  # products no longer fit a double exactly
            self.exact = self.exact.astype("int64")
        self.random = np.random.default_rng(0)
        everything = np.arange(len(self.points))
        self.root = self._page(everything, self._distances(everything, 0))

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.square(self.points[rows] - self.points[centre]).sum(1))

    def _page(self, rows: np.ndarray, from_centre: np.ndarray) -> Page:
        if len(rows) <= PAGE:
            return Page(rows, from_centre)
        # Rows are distinct, so each centre keeps at least itself and every page below is smaller.
        centres = self.random.choice(len(rows), min(FANOUT, len(rows) // (PAGE // 2)), replace=False)
        nearest, part = np.full(len(rows), np.inf), np.zeros(len(rows), int)
        for k, centre in enumerate(centres):
            distances = self._distances(rows, rows[centre])
            part[distances < nearest] = k
            nearest = np.minimum(nearest, distances)
        below = [part == k for k in range(len(centres))]
        return Page(
            rows[centres],
            from_centre[centres],
            np.array([nearest[own].max() for own in below]),
            [self._page(rows[own], nearest[own]) for own in below],
        )

    def _search(self, query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        point, length = np.r_[query, 0.0], float(query @ query)
        exact = query.astype(self.exact.dtype)
        # Rounding may not rule out an entry that ties with the worst one kept.
        slack = 1e-6 * (np.sqrt(length) + np.sqrt(self.longest)) + 1e-9
        distance = lambda rows: np.sqrt(np.square(self.points[rows] - point).sum(1))
        ids, scores, worst = np.empty(0, "int64"), np.empty(0, exact.dtype), np.inf
        order = count()
        pages = [(0.0, next(order), float(distance(np.array([0]))[0]), self.root)]
        while pages:
            bound, _, to_centre, page = heappop(pages)
            if bound > worst:
                break
            gap = np.abs(to_centre - page.from_centre)
            if page.below is None:
                rows = page.entries[gap <= worst]
                products = self.exact[rows] @ exact
                if len(ids) == self.top:
                    rows, products = rows[products >= scores[-1]], products[products >= scores[-1]]
                more, found = self.copies.best(products, rows, self.top, own)
                ids, scores = np.r_[ids, more], np.r_[scores, found]
                best = np.lexsort((ids, -scores))[: self.top]
                ids, scores = ids[best], scores[best]
                if len(ids) == self.top:
                    worst = np.sqrt(max(length + self.longest - 2.0 * float(scores[-1]), 0.0)) + slack
            else:
                near = np.flatnonzero(gap - page.radius <= worst)
                distances = distance(page.entries[near])
                for k, d in zip(near.tolist(), distances.tolist(), strict=True):
                    if (least := max(d - page.radius[k], 0.0)) <= worst:
                        heappush(pages, (least, next(order), d, page.below[k]))
        return ids, scores

    def __call__(self, queries: np.ndarray, ids: np.ndarray) -> Answer:
        steps = np.floor(STEPS * queries.astype("float64"))
        row, found, scores = joined([self._search(q, own) for q, own in zip(steps, ids, strict=True)])
        return row, found, scores.astype("int64")


def largest_products(
    vectors: DataFrame, every: int, top: int = 5, least_shards: int = 12, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``top`` largest inner products for each row whose id
    is divisible by ``every``, each component x taken as floor(256 x). Vectors that are null,
    empty or hold null, NaN or infinite components neither ask nor are found."""
    build = lambda values, ids: MetricTree(values, ids, top)
    return top_matches(
        vectors.where(is_finite(vector)), F.col(key) % every == 0, top, build, "long", ROWS_PER_SHARD, least_shards, key, vector
    )
