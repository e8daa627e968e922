"""Groups of spelling variants in a corpus: frequent words and the rarer forms one letter away.

Words that differ by one letter agree in their first or in their second half. So every word is
searched twice: its first half exactly and the rest with one error, and the same from its end.
Words that can meet share their first (or last) few letters. Each such group of words goes to
one shard, which builds an FM-index of its words and looks them all up in it together; a large
group is cut into several indexes, and its words ask each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import ranges
from ledgerlens.workspace import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
INDEXED_WORDS = 50_000


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5, text: str = "text") -> DataFrame:
    """word and n: the runs of Latin letters in all texts, A-Z in lower case, that are at least
    ``min_length`` long and occur at least ``min_count`` times. Null text holds no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    long_enough = runs.where(F.length("run") >= min_length)
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return long_enough.groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """An FM-index of distinct words, each followed by a delimiter, that reads patterns from
    their first letter on: it holds the words backwards.

    Rows are the suffixes of that text in order; the delimiters come first. ``steps`` lists the
    letter before each suffix with the suffix's row, sorted, so that the rows of a pattern with
    one more letter are found by binary search."""

    def __init__(self, letters: np.ndarray, starts: np.ndarray):
        """``letters``: all words side by side, as numbers from 1 on; ``starts``: where each
        begins, and the end."""
        words = len(starts) - 1
        lengths = np.diff(starts)
        size = len(letters) + words
        ends = np.cumsum(lengths + 1) - 1  # of each word backwards, where its delimiter stands
        text = np.zeros(size, "i8")
        text[np.delete(np.arange(size), ends)] = letters[ranges(starts[:-1], lengths, backwards=True)]
        # Delimiters differ from each other here, so every suffix is told apart by its own word.
        rank = np.where(text > 0, text + words, 0)
        rank[ends] = np.arange(1, words + 1)
        reach = 1
        while True:
            after = np.zeros(size, "i8")
            after[:-reach] = rank[reach:]
            pair = rank * (max(size, int(rank.max())) + 2) + after
            order = np.argsort(pair, kind="stable")
            rank = np.empty(size, "i8")
            rank[order] = np.cumsum(np.concatenate(([1], np.diff(pair[order]) != 0)))
            if rank[order[-1]] == size:
                break
            reach *= 2
        self.rows, self.words = size, words
        self.before = text[order - 1]
        self.before[order == 0] = 0
        self.steps = np.sort(self.before * (size + 1) + np.arange(size))
        self.word_at = np.searchsorted(ends, order)

    def step(self, letter: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [first, end) of patterns after reading one more letter."""
        at = letter * (self.rows + 1)
        return np.searchsorted(self.steps, at + first), np.searchsorted(self.steps, at + end)

    def next_letters(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in the input, letter): with which letters the patterns of these rows go on.
        The rows given are distinct patterns of one length, so they don't overlap."""
        place = np.repeat(np.arange(len(first)), end - first)
        letter = self.before[ranges(first, end - first)]
        found = np.unique(place[letter > 0] << 32 | letter[letter > 0])
        return found >> 32, found & 0xFFFFFFFF

    def whole(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The word that equals each pattern, or -1."""
        a, b = self.step(np.zeros(len(first), "i8"), first, end)
        row = self.steps[np.minimum(a, self.rows - 1)]
        return np.where(a < b, self.word_at[np.minimum(row, self.rows - 1)], -1)


def one_error_away(index: WordIndex, letters: np.ndarray, starts: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asking word, indexed word) pairs: indexed words that equal an asking one up to its first
    ``exact`` letters or further and differ by one letter more, less or replaced after that.

    All words are read together, one letter at a time. Each is followed by the rows it still
    matches: one range without an error, and ranges after each possible error."""
    begins, lengths = starts[:-1], np.diff(starts)
    asking = np.arange(len(lengths))
    first, end = np.zeros(len(lengths), "i8"), np.full(len(lengths), index.words, "i8")
    wrong = np.empty((3, 0), "i8")  # asking word, first row, end row
    pairs = []
    for at in range(int(lengths.max(initial=0)) + 1):
        may_err = np.flatnonzero(exact[asking] <= at)
        who = asking[may_err]
        # Words with equal beginnings share a range, whose next letters are looked up once.
        pattern, of = np.unique(first[may_err], return_inverse=True)
        pattern_end = np.empty(len(pattern), "i8")
        pattern_end[of] = end[may_err]
        place, letter = index.next_letters(pattern, pattern_end)
        next_first, next_end = index.step(letter, pattern[place], pattern_end[place])
        offered = np.searchsorted(place, np.arange(len(pattern) + 1))
        each = np.diff(offered)[of]
        choice, asks = ranges(offered[:-1][of], each), np.repeat(who, each)
        own = np.where(at < lengths[asks], letters[np.minimum(begins[asks] + at, len(letters) - 1)], 0)
        other = letter[choice] != own
        changed = np.stack([asks[other], next_first[choice[other]], next_end[choice[other]]])
        missing = np.stack([who, first[may_err], end[may_err]])

        wrong = np.concatenate([wrong, changed], axis=1)  # one letter more than the asking word
        ended = lengths[wrong[0]] == at
        hit = index.whole(wrong[1, ended], wrong[2, ended])
        pairs.append(np.stack([wrong[0, ended], hit])[:, hit >= 0])

        wrong = wrong[:, ~ended]
        wrong = np.stack([wrong[0], *index.step(letters[begins[wrong[0]] + at], wrong[1], wrong[2])])
        wrong = np.concatenate([wrong, changed, missing], axis=1)  # a letter replaced, a letter less
        wrong = np.unique(wrong[:, (wrong[1] < wrong[2]) & (lengths[wrong[0]] > at)], axis=1)

        goes_on = lengths[asking] > at
        asking, first, end = asking[goes_on], first[goes_on], end[goes_on]
        first, end = index.step(letters[begins[asking] + at], first, end)
        asking, first, end = asking[first < end], first[first < end], end[first < end]
        if not len(asking) and not wrong.size:
            break
    found = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return found[0], found[1]


def _as_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *map(len, words)])
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("i8"), starts


def near_words(words: DataFrame, min_length: int = 6, indexed_words: int = INDEXED_WORDS) -> DataFrame:
    """word, near, near_n: all pairs of ``words`` (distinct; word and n, none shorter than
    ``min_length``) that differ by exactly one inserted, deleted or replaced code point."""
    spark = words.sparkSession
    shared = max(1, min_length // 2)
    half = F.floor(F.length("word") / 2)
    side = lambda backwards, spelt, exact: F.struct(F.lit(backwards).alias("backwards"), spelt.alias("spelt"), exact.alias("exact"))
    sides = F.array(side(False, F.col("word"), half), side(True, F.reverse("word"), F.length("word") - half))
    sided = words.select("n", F.inline(sides)).withColumn("head", F.substring("spelt", 1, shared))
    heads = sided.groupBy("backwards", "head").agg(F.ceil(F.count(F.lit(1)) / indexed_words).alias("indexes"))
    sided = sided.join(heads, ["backwards", "head"])
    own = F.pmod(F.xxhash64("spelt"), "indexes")
    # A word is stored in one index of its group and asks all of them.
    rows = sided.withColumn("index", F.explode(F.sequence(F.lit(0), F.col("indexes") - 1))).withColumn("stored", F.col("index") == own)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (backwards, _, _), group in _groups(batches):
            spelt = group["spelt"].to_pylist()
            letters, starts = _as_letters(spelt)
            stored = np.flatnonzero(group["stored"].to_numpy())
            if not len(stored):
                continue
            own_letters, own_starts = _as_letters([spelt[i] for i in stored])
            index = WordIndex(own_letters, own_starts)
            asking, found = one_error_away(index, letters, starts, group["exact"].to_numpy())
            names = pa.array([w[::-1] for w in spelt] if backwards else spelt)
            found = stored[found]
            table = pa.table({"word": names.take(pa.array(asking)), "near": names.take(pa.array(found)), "near_n": group["n"].take(pa.array(found))})
            yield from table.combine_chunks().to_batches(max_chunksize=50_000)

    found = (
        rows.select("backwards", "head", "index", "spelt", "exact", "n", "stored")
        .repartition(shards, "backwards", "head", "index")
        .sortWithinPartitions("backwards", "head", "index")
        .mapInArrow(search, "word string, near string, near_n long")
    )
    # An error in the middle is found from both ends.
    return found.distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Sorted rows by their first three columns."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
        start = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start]:
                if held and keys[start] != now:
                    yield now, pa.Table.from_batches(held)
                    held = []
                now = keys[start]
                held.append(batch.slice(start, i - start))
                start = i
    if held:
        yield now, pa.Table.from_batches(held)


def spelling_variants(words: DataFrame, min_length: int = 6, times: int = 5) -> DataFrame:
    """``words`` (distinct; word and n) with form, root, n_near and form_n.

    A word's form is the most frequent of its near words (ties: the smallest), if it occurs at
    least ``times`` as often as the word, else null; form_n is how often it occurs. Its root is
    reached by following forms to the last, itself if it has none. n_near counts near words."""
    words = checkpointed(words.select("word", "n"))
    best = near_words(words, min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    forms = checkpointed(
        words.join(best, "word", "left")
        .withColumn("form", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.near")))
        .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n"))
    )
    # Each form is ``times`` as frequent as the last, which bounds the way to a root; each round
    # doubles how far a root lies from its word.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log(1 + log(most, times), 2))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"))
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
