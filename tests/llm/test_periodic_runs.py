"""Periodic runs against a search of every period at every place."""

import random

import pytest

from ledgerlens.llm.periodic_runs import collapse, find_runs, runs_in, with_runs


def by_brute_force(words, min_length, min_repeats):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            if end > start and length >= max(min_length, min_repeats * q):
                runs.setdefault((start, length), q)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def texts(dice, count):
    for _ in range(count):
        words = []
        while len(words) < dice.randint(5, 90):
            part = dice.choices("abc"[: dice.randint(1, 3)], k=dice.randint(1, 7))
            words += part * dice.choice([1, 1, 2, 4, 5, 9])
            words += words[-dice.randint(1, 9) :][: dice.randint(0, 5)]
        yield words


def test_runs_equal_brute_force():
    for words in texts(random.Random(3), 1500):
        assert find_runs(words) == by_brute_force(words, 6, 4)


def test_squares_extend_to_all_runs_of_two_periods():
    for words in texts(random.Random(4), 500):
        numbers = [ord(w) for w in words]
        assert sorted(runs_in(numbers, 2, 2), key=lambda r: (r[0], r[2])) == by_brute_force(words, 2, 2)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(3, 3), (10, 3), (6, 5), (1, 4)])
def test_other_limits(min_length, min_repeats):
    for words in texts(random.Random(min_length), 300):
        assert find_runs(words, min_length, min_repeats) == by_brute_force(words, min_length, min_repeats)


def test_collapsing_keeps_one_copy():
    words = "x y a b a b a b a b z".split()
    assert collapse(words, find_runs(words)) == "x y a b z"


def test_rows(spark):
    rows = [(1, None, ""), (2, "", ""), (3, "a " * 5, ""), (4, " a\n" * 6, ""), (4, " a\n" * 6, ""), (None, "a b c " * 4000, "")]
    got = with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got)
    assert found == [
        (0, [(0, 12000, 3)], "a b c"), (1, [], ""), (2, [], ""), (3, [], "a a a a a"), (4, [(0, 6, 1)], "a"), (4, [(0, 6, 1)], "a"),
    ]
    assert with_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
