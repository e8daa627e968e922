"""Stretches of a text that repeat a passage over and over: runs of words with a small period.

A run is a stretch of words that equals itself shifted by its period and can't be extended.
Each text is searched in its own row, in three steps:

1. Stretches whose groups of a few words don't recur near by can't lie in a run. This leaves
   little of ordinary texts; the rest of the work is done on what is left.
2. A suffix automaton holds every group of words in the stretch. Its suffix links form a tree,
   kept as a link-cut tree whose preferred paths hold the groups that last ended at the same
   word. Appending a word accesses its node: the path to the root is recoloured segment by
   segment, and each segment tells which groups ended where before.
3. Where the distance between the previous and the new end is no longer than the group, two
   copies lie side by side: a square, which is extended to its run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.arrow_rows import batches_of, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")

Run = tuple[int, int, int]  # first word, number of words, period


class SuffixAutomaton:
    """States for all groups of words; state 1 is the empty group. ``longest`` is the length of a
    state's longest group, ``link`` the state of the longest suffix that also ends elsewhere."""

    def __init__(self, words: Sequence[int]):
        self.longest, self.link, self.ends = [0, 0], [0, 0], []
        steps: list[dict[int, int]] = [{}, {}]
        last = 1
        for word in words:
            new = self._state(self.longest[last] + 1, 1)
            steps.append({})
            at = last
            while at and word not in steps[at]:
                steps[at][word] = new
                at = self.link[at]
            if at:
                old = steps[at][word]
                if self.longest[old] == self.longest[at] + 1:
                    self.link[new] = old
                else:
                    shorter = self._state(self.longest[at] + 1, self.link[old])
                    steps.append(steps[old].copy())
                    self.link[old] = self.link[new] = shorter
                    while at and steps[at].get(word) == old:
                        steps[at][word] = shorter
                        at = self.link[at]
            self.ends.append(new)
            last = new

    def _state(self, longest: int, link: int) -> int:
        self.longest.append(longest)
        self.link.append(link)
        return len(self.longest) - 1


class LastEnds:
    """A link-cut tree over the suffix links. Each preferred path is a splay tree, ordered from
    the root of the tree down, whose root knows the word at which all its groups last ended."""

    def __init__(self, parent: list[int]):
        self.parent = parent.copy()
        self.left, self.right = [0] * len(parent), [0] * len(parent)
        self.ended = [-1] * len(parent)

    def _splay(self, x: int) -> None:
        left, right, parent = self.left, self.right, self.parent
        while True:
            p = parent[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = parent[p]
            inside = g and (left[g] == p or right[g] == p)
            if inside and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif inside:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        left, right, parent = self.left, self.right, self.parent
        p = parent[x]
        g = parent[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            parent[inner] = p
        parent[p], parent[x] = x, g
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        else:
            self.ended[x] = self.ended[p]

    def access(self, x: int, now: int) -> list[tuple[int, int]]:
        """Marks all groups from ``x`` to the root as ending at ``now``. Returns, longest groups
        first, (deepest state, previous end) of each segment that was marked alike."""
        left, right, parent, ended = self.left, self.right, self.parent, self.ended
        segments, below, start = [], 0, x
        while x:
            self._splay(x)
            segments.append((x, ended[x]))
            if right[x]:
                ended[right[x]] = ended[x]
            right[x] = below
            below, x = x, parent[x]
        self._splay(start)
        ended[start] = now
        return segments


def runs_in(words: Sequence[int], min_length: int, min_repeats: int) -> Iterator[Run]:
    """The runs among ``words``, in order of their first square's end."""
    automaton = SuffixAutomaton(words)
    longest, tree = automaton.longest, LastEnds(automaton.link)
    done: dict[int, int] = {}  # last word of the latest run by period
    for i, state in enumerate(automaton.ends):
        segments = tree.access(state, i)
        for (deepest, end), (shorter, _) in zip(segments, [*segments[1:], (0, -1)], strict=True):
            period = i - end
            # Shorter groups than the segment's ended later, and at a smaller distance.
            if end < 0 or not longest[shorter] < period <= longest[deepest] or done.get(period, -1) >= i:
                continue
            first, last = i - 2 * period + 1, i
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            done[period] = last
            if last - first + 1 >= max(min_length, min_repeats * period):
                yield first, last - first + 1, period


def repetitive_stretches(words: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int]]:
    """(first, end) of stretches outside which no run has a word.

    A run of period q holds every group of ``width`` of its words again at distance q, and is
    ``min_repeats`` * q words long. So groups whose like is further away than that share of the
    stretch around them don't count, which may break up the stretch and rule out more."""
    width = min(max(min_length, min_repeats * q) - 2 * q + 1 for q in range(1, min_length + 1))
    groups = len(words) - width + 1
    if len(words) < min_length or groups < 2:
        return []
    mixed = words.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.zeros(groups, "u8")
    for k in range(width):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[k : k + groups]
    order = np.argsort(hashes, kind="stable")
    gaps = np.where(np.diff(hashes[order]) == 0, np.diff(order), len(words))
    near = np.empty(groups, "i8")
    near[order] = np.minimum(np.append(gaps, len(words)), np.append(len(words), gaps))
    kept = near * min_repeats <= len(words)
    while kept.any():
        covered = np.zeros(len(words) + 1, "i8")
        np.add.at(covered, np.flatnonzero(kept), 1)
        np.add.at(covered, np.flatnonzero(kept) + width, -1)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0, [0]))))
        first, end = edges[::2], edges[1::2]
        length = np.repeat(end - first, end - first)
        around = np.zeros(len(words), "i8")
        around[np.repeat(first - np.cumsum(end - first) + (end - first), end - first) + np.arange(len(length))] = length
        still = kept & (near * min_repeats <= around[:groups]) & (around[:groups] >= min_length)
        if (still == kept).all():
            return list(zip(first.tolist(), end.tolist(), strict=True))
        kept = still
    return []


def find_runs(words: list[str], min_length: int = 6, min_repeats: int = 4) -> list[Run]:
    """All runs of ``words`` with at least ``min_length`` words and ``min_repeats`` (over 2) periods,
    by first word and period. The period is the smallest that the run has."""
    table: dict[str, int] = defaultdict(int)
    table.default_factory = table.__len__
    numbers = np.fromiter(map(table.__getitem__, words), "i8", len(words))
    found = []
    for first, end in repetitive_stretches(numbers, min_length, min_repeats):
        stretch = numbers[first:end].tolist()
        found += [(first + start, length, q) for start, length, q in runs_in(stretch, min_length, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[Run]) -> str:
    """The text with one copy left of what each run repeats, its words joined by single spaces."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return " ".join(word for word, keep in zip(words, kept.tolist(), strict=True) if keep)


def with_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, runs (start, length and period in words, by start and period) and
    collapsed (the text with one copy left of each repeated passage).

    Null text counts as empty: no runs, an empty text. Repeated rows each give a row; other
    columns are ignored. A worker needs about a kilobyte for each word of a repetitive stretch."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([(key, to_arrow_type(docs.schema[key].dataType)), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for row_key, value in rows_of(batches):
                words = WORD.findall(value or "")
                runs = find_runs(words, min_length, min_repeats)
                yield row_key, [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], collapse(words, runs)

        return batches_of(found(), schema)

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        search, f"`{key}` {key_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
