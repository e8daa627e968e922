"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of 0.75 or more;
a group is whatever links connect. The join treats sets by size:

* Small sets are joined on fixed-size subsets. Sizes n and m need an overlap of 3(n + m)/7, so
  two sets link exactly if they share a subset of that many shingles. No text is compared.
* Large sets go into inverted lists, at first only with a part of their shingles: the first ones
  in hash order, enough for a linked pair to share a fifth of a set in them. A set that shares
  fewer with all others together drops out, whatever passages it quotes. The rest are listed
  whole. In order of rarity, a linked pair shares one of the first few shingles. How far two such
  sets differ at least follows from the shingles that nobody else has (a set's own) and from
  parities: where one set has an odd number of shingles in a bucket of the hash range and the
  other an even one, they differ.

The size between the two is the one with the lowest cost for the sizes found.

Documents with the same set count as one. Groups of copies are tied first to the one with the
fewest shingles of its own, which is closest to the others; pairs that are still in different
groups and can be similar are then compared one by one, so no link is lost and no group is
expanded into all of its pairs. Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_rows import batches_of, few_at_a_time, rows_of
from ledgerlens.workspace import checkpointed

WORDS = 5
LARGEST_SMALL_SET = 12
# Cost of a shingle in an inverted list against that of a subset: it is also ordered by rarity,
# paired, and its texts may be compared.
LIST_COST = 10
PIECE_BYTES = 1 << 20
PARITY_LONGS = 8  # of 64 buckets each
FILTER_BITS = 1 << 26


_SPACES = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# A random number for each byte, the same for a letter of A-Z and its lower case.
_BYTES = np.random.default_rng(5).integers(0, 1 << 64, 256, "uint64")[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word in order: the sum of its bytes' numbers times powers."""
    if not text:
        return np.zeros(0, "uint64")
    data = np.frombuffer(text, "uint8")
    inside = np.r_[False, ~_IS_SPACE[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.zeros(0, "uint64")
    powers = np.cumprod(np.full(length.max(), _BASE))
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    return np.add.reduceat(_BYTES[data[inside[1:-1]]] * powers[place], first)


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of whole words: hashing takes many times a piece's room."""
    start = 0
    while start < len(text):
        space = _SPACES.search(text, start + PIECE_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's 5-word shingles, A-Z in lower case. Fewer words
    than that make one shingle; no words make none."""
    hashes = [_word_hashes(piece) for piece in _pieces((text or "").encode(errors="surrogatepass"))]
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, "uint64")
    if not len(hashes):
        return hashes
    width = min(WORDS, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.full(count, width, "uint64")
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _BASE + hashes[k : k + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


def needed_overlap(n: int, m: int) -> int:
    return -(-3 * (n + m) // 7)


def partner_sizes(n: int) -> range:
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def boundary(sizes: Mapping[int, int]) -> int:
    """The largest size to join on subsets, by the cost for ``sizes`` (size -> sets)."""

    def cost(limit: int) -> int:
        subsets = sum(sizes.get(n, 0) * comb(n, needed_overlap(n, m)) for n in range(1, limit + 1) for m in partner_sizes(n))
        lists = sum(k * (n // 4 + n // 5 + 1) for n, k in sizes.items() if n >= ceil(0.75 * (limit + 1)))
        return subsets + LIST_COST * lists

    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def _spare(n: Column) -> Column:
    """Shared shingles of a linked pair among the listed ones, at least, by the smaller size."""
    return F.floor(n / 5) + 1


def _profiles(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text_hash, n, set, small) of every row; small holds the shingles of a set that may be
    joined on subsets."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for i, value, text_hash in rows_of(batches):
                found = shingles(value)
                n = len(found)
                known = n > 0 and i is not None
                small = found.tobytes() if known and n <= LARGEST_SMALL_SET else None
                yield i, text_hash, n, _set_hash(found) if known else None, small

        numbers = [(name, pa.int64()) for name in ("id", "text_hash", "n", "set")]
        yield from batches_of(rows(), pa.schema([*numbers, ("small", pa.binary())]))

    rows = docs.select(F.col(key).cast("long"), text, F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(profile, "id long, text_hash long, n long, set long, small binary")


def _set_hash(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _listed(docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """(shingle, set, n) of the first shingles in hash order of every set of ``least`` or more."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shingle", "set", "n"]
        for batch in few_at_a_time(batches):
            found = [shingles(value) for value in batch.column(0).to_pylist()]
            found = [s for s in found if len(s) >= least]
            if not found:
                continue
            firsts = [s[: len(s) // 4 + len(s) // 5 + 1] for s in found]
            repeats = [len(f) for f in firsts]
            columns = [
                np.concatenate(firsts).view("int64"),
                np.repeat(np.array([_set_hash(s) for s in found], "int64"), repeats),
                np.repeat(np.array([len(s) for s in found], "int32"), repeats),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.where(F.col(key).isNotNull()).select(text).mapInArrow(lists, "shingle long, set long, n int")


def _small_links(profiles: DataFrame, limit: int) -> DataFrame:
    """Links between sets of up to ``limit`` shingles, from shared subsets."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for own, small in rows_of(batches):
                found = np.frombuffer(small, "uint64").tolist()
                n = len(found)
                for m in partner_sizes(n):
                    for subset in combinations(found, needed_overlap(n, m)):
                        sizes = (min(n, m), max(n, m))
                        digest = xxhash.xxh3_64_intdigest(np.array([*sizes, *subset], "uint64").tobytes())
                        yield digest - (1 << 63), n > m, own

        yield from batches_of(rows(), pa.schema([("subset", pa.int64()), ("larger", pa.bool_()), ("set", pa.int64())]))

    small = profiles.where(F.col("small").isNotNull() & (F.col("n") <= limit)).select("set", "small")
    shared = small.mapInArrow(subsets, "subset long, larger boolean, set long")
    # Any of the smaller sets links with all others on the list.
    first = F.min(F.struct("larger", "set")).over(Window.partitionBy("subset"))
    return (
        shared.withColumn("first", first)
        .where(~F.col("first.larger") & (F.col("first.set") != F.col("set")))
        .select(F.col("set").alias("a"), F.col("first.set").alias("b"))
        .distinct()
    )


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose id isn't ``wanted``, so that their texts aren't shuffled.

    The wanted ids set bits in a filter of 8 MB at most. With more ids than bits it lets all
    rows pass; the join that follows decides."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    parts = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    parts = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    shared = docs.sparkSession.sparkContext.broadcast({r["bucket"]: bytes(r["bits"]) for r in parts})

    def passes(buckets: pd.Series, positions: pd.Series) -> pd.Series:
        bits = shared.value
        return pd.Series(
            [b in bits and bool(bits[b][p >> 3] >> (p & 7) & 1) for b, p in zip(buckets, positions, strict=True)], dtype=bool
        )

    return docs.where(F.pandas_udf(passes, "boolean")(F.bitmap_bucket_number(place), F.bitmap_bit_position(place)))


def _texts(sets: DataFrame, docs: DataFrame, owners: DataFrame, key: str, text: str) -> DataFrame:
    """(set, text) of one document for each of the ``sets``, by ``owners`` (set, id)."""
    wanted = checkpointed(owners.join(sets, "set")).toDF("set", "id")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return _only(rows, wanted).join(wanted, "id").select("set", "text")


def _parities() -> Column:
    """Whether a set has an odd number of shingles in each bucket, a bit a bucket."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("shingle").bitwiseAND(63).cast("int"))
    part = F.shiftright("shingle", 6).bitwiseAND(PARITY_LONGS - 1)
    whole_set = Window.partitionBy("set")
    return F.array(*[F.coalesce(F.bit_xor(F.when(part == i, bit)).over(whole_set), F.lit(0)) for i in range(PARITY_LONGS)])


def _can_link(a: str, b: str) -> Column:
    """Whether two sets (n, own and odd after the prefixes ``a`` and ``b``) may be similar enough."""
    n, m = F.col(f"{a}n"), F.col(f"{b}n")
    parities = [F.bit_count(F.get(f"{a}odd", F.lit(i)).bitwiseXOR(F.get(f"{b}odd", F.lit(i)))) for i in range(PARITY_LONGS)]
    differ = sum(parities, F.col(f"{a}own") + F.col(f"{b}own"))
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & (differ <= n + m - 2 * F.ceil(3 * (n + m) / 7))


def _whole_lists(texts: DataFrame) -> DataFrame:
    """(shingle, set, n) of all shingles of ``texts`` (set, text)."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, value in rows_of(batches):
            found = shingles(value)
            # Rows that share an id may hold other texts.
            if _set_hash(found) == own:
                columns = [found.view("int64"), np.full(len(found), own), np.full(len(found), len(found), "int32")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shingle", "set", "n"])

    return texts.mapInArrow(lists, "shingle long, set long, n int")


def _similar_pairs(pairs: DataFrame, docs: DataFrame, owners: DataFrame, key: str, text: str) -> DataFrame:
    """The ``pairs`` (a, b) of sets that link, by the whole texts of one document of each."""
    texts = _texts(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), docs, owners, key, text)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = lru_cache(maxsize=64)(shingles)
        for batch in few_at_a_time(batches):
            a, b, text_a, text_b = (c.to_pylist() for c in batch.columns)
            # Rows that share an id may hold other texts; only those of the pair's sets count.
            good = [
                _set_hash(x) == i and _set_hash(y) == j and are_similar(x, y)
                for i, j, x, y in zip(a, b, map(cached, text_a), map(cached, text_b), strict=True)
            ]
            yield pa.RecordBatch.from_pydict({"a": batch.column(0).filter(pa.array(good)), "b": batch.column(1).filter(pa.array(good))})

    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the ``links`` (a, b): the smallest node it is connected
    with. Each round ties neighbours to the smallest node in sight, from both sides."""
    edges = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    least = F.min("v").over(Window.partitionBy("u"))
    state = lambda e: e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before = state(edges)
    while before[0]:
        both = edges.unionAll(edges.select("v", "u"))
        large = both.withColumn("m", F.least("u", least)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = large.distinct().withColumn("m", least)
        edges = checkpointed(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        )
        if (after := state(edges)) == before:
            break
        before = after
    return edges.toDF("node", "root")


def _members(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, text_hash, n, root) of every row; rows of one group have the same root, and rows that
    link with nothing because they have no shingles or no id have none."""
    profiles = checkpointed(_profiles(docs, key, text))
    sizes = profiles.where(F.col("n").between(1, 2 * LARGEST_SMALL_SET)).groupBy("n").count()
    limit = boundary({r["n"]: r["count"] for r in sizes.collect()})
    same_list, same_set = Window.partitionBy("shingle"), Window.partitionBy("set")

    listed = _listed(docs, key, text, ceil(0.75 * (limit + 1)))
    shared = listed.withColumn("other", F.min("set").over(same_list) != F.max("set").over(same_list)).where("other")
    alive = shared.groupBy("set", "n").agg(F.countDistinct("shingle").alias("shared"))
    alive = alive.where(F.col("shared") >= _spare(F.ceil(F.col("n") * 0.75))).select("set")
    owners = checkpointed(profiles.join(alive, "set").groupBy("set").agg(F.min("id").alias("id"))).toDF("set", "id")

    whole = _whole_lists(_texts(owners.select("set"), docs, owners, key, text)).repartition("shingle").distinct()
    whole = whole.withColumn("common", F.count("*").over(same_list)).where("common > 1")
    # Shingles that only this set has come first in the order of rarity and lead nowhere.
    place = F.col("own") + F.row_number().over(same_set.orderBy("common", "shingle"))
    rare = (
        whole.withColumn("own", F.col("n") - F.count("*").over(same_set))
        .withColumn("place", place)
        .withColumn("odd", _parities())
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 0.75) + 1)
    )
    columns = ["set", "n", "own", "odd", "shingle"]
    rare = checkpointed(rare.select(*columns)).toDF(*columns)

    to_hub = (
        rare.withColumn("hub", F.min(F.struct("own", "set", "n", "odd")).over(same_list))
        .where((F.col("hub.set") != F.col("set")) & _can_link("", "hub."))
        .groupBy("set", "hub.set")
        .count()
        .toDF("a", "b", "shared")
        .groupBy("a")
        .agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    )
    links = _similar_pairs(checkpointed(to_hub).toDF("a", "b"), docs, owners, key, text)
    if limit:
        links = links.unionAll(_small_links(profiles, limit))
    links = checkpointed(links).toDF("a", "b")

    # What is left: pairs that share a rare shingle and aren't in one group yet. Linked sets of n
    # and m shingles differ in (n + m)/7 at most, so what their own shingles exceed n/7 and m/7 by
    # adds up to nothing or less. Sets that no other on the list makes up for aren't paired:
    # a passage that many otherwise different texts quote gives no pairs.
    no_other = F.min("root").over(same_list) == F.max("root").over(same_list)
    grouped = (
        rare.join(connected(links).toDF("set", "root"), "set", "left")
        .withColumn("root", F.coalesce("root", "set"))
        .withColumn("excess", 7 * F.col("own") - F.col("n"))
        .withColumn("alone", no_other | (F.col("excess") + F.min("excess").over(same_list) > 0))
        .where("not alone")
    )
    columns += ["root", "excess"]
    grouped = checkpointed(grouped.select(*columns)).toDF(*columns)
    a, b = grouped.where("excess <= 0").alias("a"), grouped.alias("b")
    in_order = F.struct("a.excess", "a.set") < F.struct("b.excess", "b.set")
    apart = (
        a.join(b, F.col("a.shingle") == F.col("b.shingle"))
        .where(in_order & (F.col("a.root") != F.col("b.root")) & _can_link("a.", "b."))
        .select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
        .distinct()
    )
    late = _similar_pairs(checkpointed(apart).toDF("a", "b"), docs, owners, key, text)
    roots = connected(links.unionAll(late)).toDF("set", "root")

    members = profiles.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    return members.select("id", "text_hash", "n", "root")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, n_shingles and component_id, the smallest id that links
    reach from it, itself included.

    Null and blank texts have no shingles and link with nothing, nor do rows with a null id,
    whose component is null. Repeated rows each give a row. Other columns are ignored."""
    members = _members(docs, key, text)
    smallest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return members.join(smallest.toDF("root", "component_id"), "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def later_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, text_hash) of all texts but the first of each group, by id and then by hash.

    An id alone doesn't name a text: rows that share one may hold other texts, in other groups.
    text_hash is Spark's xxhash64 of the text."""
    members = _members(docs, key, text)
    place = F.struct("id", "text_hash")
    first = members.where("root is not null").groupBy("root").agg(F.min(place).alias("first"))
    later = members.join(first.toDF("root", "first"), "root").where(place > F.col("first"))
    return later.select(F.col("id").alias(key), "text_hash").distinct()
