"""Approximate nearest neighbours by inner product in a robust-pruned directed graph.

Points join the graph in blocks. A greedy beam search over the graph so far proposes each
point's neighbours; pruning then keeps a candidate only if no kept one is much closer to it
than the point is, with the distance relaxed by ``ALPHA``. That leaves edges in many
directions, long ones too, so a beam search reaches the neighbourhood of any query in few
steps. Scores are recomputed in double precision from the original vectors.

The larger a shard, the wider a beam it takes to find the same share of neighbours. So each
shard first looks up some of its own points, compares the answers with all products and doubles
the beam until ``RECALL`` of the nearest are found. Vectors of very uneven length can defeat the
graph: where the widest beam isn't enough, the shard's queries are compared with all its points.

The largest inner product becomes the smallest distance when every vector gets one more
component that brings it to the length of the longest one, and queries get a zero there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shards import Answer, Copies, is_finite, joined, top_matches

ALPHA = 1.2
DEGREE = 24
BEAM = 64
ENTRIES = 16
BLOCK = 256
RECALL = 0.95
TRIALS = 128
WIDEST_BEAM = 1024
ROWS_PER_SHARD = 50_000


class GraphIndex:
    """The graph over one shard, asked for the ``top`` nearest of a block of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, top: int, beam: int = BEAM):
        self.copies = Copies(vectors, ids)
        self.top, self.beam = top, max(beam, top + 1)
        self.exact = self.copies.vectors.astype("float64")
        lengths = np.square(self.exact).sum(1)
        rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        scale = np.sqrt(lengths.max()) or 1.0
        order = np.random.default_rng(0).permutation(len(lengths))
        self.exact, self.groups = self.exact[order], order
        self.points = (np.c_[self.exact, rest[order]] / scale).astype("float32")
        self.edges = np.full((len(order), DEGREE), -1, "int32")
        self._grow()
        self.reach = self._reach()

    def _reach(self) -> int | None:
        """The beam that finds ``RECALL`` of the ``top`` nearest to sampled points, if any does."""
        n, beam = len(self.points), self.beam
        trials = np.linspace(0, n - 1, min(n, TRIALS)).astype(int)
        queries = self._unit(self.exact[trials])
        nearest = np.argsort(-(queries @ self.points.T), axis=1)[:, : self.top]
        while beam <= WIDEST_BEAM:
            found, _, _ = self._walk(queries, n, beam)
            if np.mean([np.isin(a, b).mean() for a, b in zip(nearest, found, strict=True)]) >= RECALL:
                return beam
            beam *= 2
        return None

    @staticmethod
    def _unit(exact: np.ndarray) -> np.ndarray:
        """Queries as points: of length 1, with a zero where points are brought to one length."""
        lengths = np.sqrt(np.square(exact).sum(1, keepdims=True))
        return np.c_[exact / np.where(lengths > 0, lengths, 1), np.zeros(len(exact))].astype("float32")

    def _grow(self) -> None:
        n = len(self.points)
        done = min(n, 2 * BLOCK)
        near = 1 - self.points[:done] @ self.points[:done].T
        np.fill_diagonal(near, np.inf)
        nearest = np.argsort(near, axis=1)[:, : self.beam]
        self._connect(np.arange(done), nearest)
        while done < n:
            new = np.arange(done, min(n, done + BLOCK))
            beam, _, path = self._walk(self.points[new], done, self.beam)
            self._connect(new, np.c_[beam, path])
            done += len(new)

    def _connect(self, new: np.ndarray, candidates: np.ndarray) -> None:
        """Gives the new points edges to the pruned candidates, and those edges back."""
        for a in range(0, len(new), BLOCK):
            self.edges[new[a : a + BLOCK]] = self._prune(new[a : a + BLOCK], candidates[a : a + BLOCK])
        source = np.repeat(new, DEGREE)
        target = self.edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        targets, start, count = np.unique(target[order], return_index=True, return_counts=True)
        for a in range(0, len(targets), BLOCK):
            some, most = slice(a, a + BLOCK), count[a : a + BLOCK].max()
            place = np.arange(most)
            back = source[order][np.minimum(start[some, None] + place, len(order) - 1)]
            back = np.where(place < count[some, None], back, -1)
            self.edges[targets[some]] = self._prune(targets[some], np.c_[self.edges[targets[some]], back])

    def _prune(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        points = self.points[candidates]
        # All points have length 1 or less, so 1 - product orders them as distance does.
        far = 1 - np.einsum("bcd,bd->bc", points, self.points[of])
        far[(candidates < 0) | (candidates == of[:, None])] = np.inf
        if candidates.shape[1] > 2 * self.beam:
            keep = np.argpartition(far, 2 * self.beam, axis=1)[:, : 2 * self.beam]
            far, candidates = np.take_along_axis(far, keep, 1), np.take_along_axis(candidates, keep, 1)
            points = self.points[candidates]
        between = 1 - points @ points.transpose(0, 2, 1)
        kept = np.full((len(of), DEGREE), -1, "int32")
        row = np.arange(len(of))
        for k in range(DEGREE):
            best = far.argmin(1)
            alive = np.isfinite(far[row, best])
            if not alive.any():
                break
            kept[alive, k] = candidates[row, best][alive]
            far[(ALPHA**2 * between[row, best] <= far) & alive[:, None]] = np.inf
            far[row, best] = np.inf
        return kept

    def _walk(self, queries: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Beam search for all queries at once among the first ``size`` points: the nearest
        points found, their distances, and the first points passed on the way."""
        b, row = len(queries), np.arange(len(queries))[:, None]
        start = np.arange(min(ENTRIES, size, width))
        seen = np.zeros((b, size), bool)
        seen[:, start] = True
        beam = np.full((b, width), -1, "int32")
        far = np.full((b, width), np.inf, "float32")
        beam[:, : len(start)], far[:, : len(start)] = start, 1 - queries @ self.points[start].T
        open_ = np.isfinite(far)
        path = []
        while True:
            best = np.where(open_, far, np.inf).argmin(1)[:, None]
            going = np.flatnonzero(np.take_along_axis(open_, best, 1)[:, 0])
            if not len(going):
                break
            at = np.where(np.take_along_axis(open_, best, 1), np.take_along_axis(beam, best, 1), -1)
            np.put_along_axis(open_, best, False, 1)
            if len(path) < ENTRIES:
                path.append(at)
            near = self.edges[at[going, 0]]
            new = (near >= 0) & ~seen[going[:, None], near]
            seen[going[:, None], np.where(new, near, start[0])] = True
            distance = 1 - np.einsum("brd,bd->br", self.points[near], queries[going])
            distance[~new] = np.inf
            both = np.c_[far[going], distance]
            order = np.argpartition(both, width - 1, axis=1)[:, : width]
            far[going] = np.take_along_axis(both, order, 1)
            beam[going] = np.take_along_axis(np.c_[beam[going], near], order, 1)
            open_[going] = np.take_along_axis(np.c_[open_[going], new], order, 1)
        return beam, far, np.concatenate(path, 1)

    def __call__(self, queries: np.ndarray, ids: np.ndarray) -> Answer:
        exact = queries.astype("float64")
        unit = self._unit(exact)
        answers = []
        for a in range(0, len(unit), BLOCK):
            if self.reach:
                beam, far, _ = self._walk(unit[a : a + BLOCK], len(self.points), self.reach)
            else:
                far = 1 - unit[a : a + BLOCK] @ self.points.T
                beam = np.argpartition(far, min(self.beam, far.shape[1]) - 1, axis=1)[:, : self.beam]
                far = np.take_along_axis(far, beam, 1)
            for i, (found, distance) in enumerate(zip(beam, far, strict=True), a):
                found = found[np.isfinite(distance)]
                answers.append(self.copies.best(self.exact[found] @ exact[i], self.groups[found], self.top, ids[i]))
        return joined(answers)


def nearest_by_graph(
    vectors: DataFrame, every: int, top: int = 20, least_shards: int = 12, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id, score: the ``top`` nearest rows found for each row whose id is
    divisible by ``every``. Vectors that are null, empty, zero or hold null, NaN or infinite
    components neither ask nor are found."""
    valid = vectors.where(is_finite(vector) & F.exists(vector, lambda x: x != 0))
    build = lambda values, ids: GraphIndex(values, ids, top)
    return top_matches(
        valid, F.col(key) % every == 0, top, build, "double", ROWS_PER_SHARD, least_shards, key, vector
    )
