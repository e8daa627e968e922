"""Near words against a comparison of every pair, and the forms that follow from them."""

import random

import pytest

from ledgerlens.llm.spelling import count_words, near_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def vocabulary(dice, count, letters, longest):
    words = set()
    while len(words) < count:
        word = "".join(dice.choices(letters, k=dice.randint(6, longest)))
        words.add(word)
        at = dice.randrange(len(word))
        words.add(word[:at] + dice.choice(["", dice.choice(letters), word[at] + dice.choice(letters)]) + word[at + 1 :])
    return sorted(w for w in words if len(w) >= 6)


@pytest.mark.parametrize(("letters", "longest", "indexed"), [("ab", 9, 50_000), ("ab", 9, 20), ("abcdefé", 14, 50_000), ("a", 60, 7)])
def test_near_words_equal_all_pairs(spark, letters, longest, indexed):
    words = vocabulary(random.Random(longest), 50 if letters == "a" else 400, letters, longest)
    rows = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")
    got = sorted(tuple(r) for r in near_words(rows, indexed_words=indexed).collect())
    assert got == sorted((a, b, k) for a in words for k, b in enumerate(words) if one_apart(a, b))


def test_counts_lower_only_plain_letters(spark):
    text = "École ÉCOLE école Straßen-straßen x1straßen STRASSEN"
    docs = spark.createDataFrame([(text, "a"), (None, "b"), ("", "c"), (text, "d")], "text string, word string")
    got = {r["word"]: r["n"] for r in count_words(docs, min_length=5, min_count=2).collect()}
    assert got == {"École": 4, "école": 2, "straßen": 6, "strassen": 2}


def test_forms_lead_to_roots(spark):
    counts = {"letters": 5000, "leters": 900, "letterz": 5, "leterz": 100, "eterz": 9, "leterzz": 20, "lettersx": 1001, "apart": 7}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in spelling_variants(rows, min_length=5).collect()}
    assert got == {
        "letters": (None, "letters", 3, None),
        "leters": ("letters", "letters", 2, 5000),
        "letterz": ("letters", "letters", 2, 5000),
        "leterz": ("leters", "letters", 4, 900),
        "eterz": ("leterz", "letters", 1, 100),
        "leterzz": ("leterz", "letters", 1, 100),
        "lettersx": (None, "lettersx", 1, None),
        "apart": (None, "apart", 0, None),
    }


def test_ties_go_to_the_smallest_word(spark):
    rows = spark.createDataFrame([("marble", 1), ("marbles", 9), ("barble", 9), ("marbla", 8)], "word string, n long")
    got = {r["word"]: r["form"] for r in spelling_variants(rows).collect()}
    assert got["marble"] == "barble"


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(count_words(docs)).collect() == []
