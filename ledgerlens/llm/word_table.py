"""Token ids of whole texts by a table of distinct words, and texts from token ids.

Byte-level BPE never merges across the start of a word, so a text's ids are its words' ids
side by side. ``encode`` therefore runs the tokenizer once for each distinct word of the corpus:

1. Texts are read in blocks of a few million characters. A block numbers its distinct words and
   writes each text as a list of these numbers.
2. The blocks' words are spread by their hash. All occurrences of a word meet in one task,
   which encodes it once.
3. The ids go back to the blocks and take the places of the word numbers.

Only word numbers and distinct words are shuffled, packed; texts are not. ``decode`` joins ids
to the bytes they stand for: a table as long as the vocabulary, so it is broadcast.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.arrays import ranges
from ledgerlens.llm.arrow_rows import batches_of, rows_of
from ledgerlens.llm.tokens import text_encoder, vocabulary_bytes

BLOCK_CHARACTERS = 24_000_000

# A word with the white space before it, or white space at the end. Python also counts four
# control characters as white space, which byte-level BPE does not: texts with them are rare
# and take the slower pattern.
_WORD = re.compile(r"\s*\S+|\s+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")
_WORD_OR_CONTROL = re.compile(r"(?:(?![\x1c-\x1f])\s)*(?:\S|[\x1c-\x1f])+|\s+")


def words_of(text: str) -> list[str]:
    """``text`` cut before each run of white space."""
    return (_WORD_OR_CONTROL if _CONTROLS.search(text) else _WORD).findall(text)


def _pack(values: list[int] | list[str] | bytes) -> bytes:
    if isinstance(values, list):
        words = values and isinstance(values[0], str)
        values = json.dumps(values, ensure_ascii=False).encode() if words else np.array(values, "<u4").tobytes()
    return zstandard.compress(values)


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<u4")


class _BlockIds:
    """The ids of a block's words, side by side, by the words' numbers."""

    def __init__(self, parts: list[tuple[bytes, bytes, bytes]]):
        numbers, lengths, ids = ([_numbers(p[k]) for p in parts] or [np.empty(0, "<u4")] for k in range(3))
        order = np.argsort(np.concatenate(numbers))
        lengths = np.concatenate(lengths).astype("i8")
        self.ids, self.first, self.length = np.concatenate(ids), (np.cumsum(lengths) - lengths)[order], lengths[order]

    def decoded(self, pieces: dict[int, bytes]) -> list[bytes]:
        """What each word's ids stand for, by the words' numbers."""
        ends = (self.first + self.length).tolist()
        found = list(map(pieces.__getitem__, self.ids.tolist()))
        return [b"".join(found[a:b]) for a, b in zip(self.first.tolist(), ends, strict=True)]

    def of(self, numbers: np.ndarray) -> bytes:
        pieces = (numbers[k : k + 1_000_000] for k in range(0, len(numbers), 1_000_000))
        return b"".join(self.ids[ranges(self.first[n], self.length[n])].tobytes() for n in pieces)


def _blocks(rows: Iterator[tuple], characters: int, with_texts: bool) -> Iterator[tuple[int, list[tuple], list[str]]]:
    """(block, [(key, packed word numbers)], words by number); the texts only if asked for. The
    block's name follows from its place and words, so texts read in another order can't take the
    ids of other words."""
    place, count, rows = TaskContext.get().partitionId(), 0, iter(rows)
    while first := next(rows, None):
        size, texts, table = 0, [], defaultdict(int)
        table.default_factory = table.__len__
        for key, text in chain((first,), rows):
            words = words_of(text or "")
            if with_texts:
                texts.append((key, _pack(list(map(table.__getitem__, words)))))
            else:
                table |= dict.fromkeys(words)
            size += len(text or "")
            if size >= characters:
                break
        words = list(table)
        del table
        name = blake2b(f"{place} {count} ".encode() + "\n".join(words).encode(), digest_size=8)
        yield int.from_bytes(name.digest(), "little", signed=True), texts, words
        count += 1


def encode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id", block_characters: int = BLOCK_CHARACTERS,
    and_decode: bool = False,
) -> DataFrame:
    """``key`` and ids (little-endian unsigned 32-bit integers) of every row's whole text, as the
    tokenizer library gives them without added special tokens. With ``and_decode`` also decoded:
    the text that the ids stand for, as ``decode`` gives it, for which each distinct word's ids
    are joined to their bytes once a block.

    The file must hold a byte-level BPE vocabulary. Null text counts as empty and gives no ids.
    Repeated rows each give a row; other columns are ignored. ``docs`` is read twice and must
    give its rows in the same order, as files and written tables do; if it doesn't, the job
    fails."""
    spark = docs.sparkSession
    content = Path(tokenizer_file).read_bytes()
    if not text_encoder(content).cuts:
        raise ValueError(f"{tokenizer_file} holds no byte-level BPE vocabulary")
    shared = spark.sparkContext.broadcast(content)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_type = docs.schema[key].dataType.simpleString()
    arrow_key = to_arrow_type(docs.schema[key].dataType)
    rows = docs.select(F.col(key), F.col(text))

    def block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("numbers", pa.binary()), ("words", pa.binary())])

        def spread() -> Iterator[tuple]:
            for block, _, words in _blocks(rows_of(batches), block_characters, False):
                by_part: dict[int, list[int]] = defaultdict(list)
                for number, word in enumerate(words):
                    by_part[zlib.crc32(word.encode()) % parts].append(number)
                for part, numbers in by_part.items():
                    yield part, block, _pack(numbers), _pack([words[n] for n in numbers])
                del words, by_part  # before the next block is read

        return batches_of(spread(), schema)

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        known: dict[str, bytes] = {}

        def ids_of(word: str) -> bytes:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = encoder.ids(word).tobytes()
            return ids

        def encoded() -> Iterator[tuple]:
            for _, block, numbers, words in rows_of(batches):
                ids = [ids_of(w) for w in json.loads(zstandard.decompress(words))]
                yield block, numbers, _pack([len(i) // 4 for i in ids]), _pack(b"".join(ids))

        schema = pa.schema([("block", pa.int64()), ("numbers", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary())])
        return batches_of(encoded(), schema)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("key", arrow_key), ("numbers", pa.binary())])
        blocks = _blocks(rows_of(batches), block_characters, True)
        return batches_of(((block, *text) for block, texts, _ in blocks for text in texts), schema)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed() -> Iterator[tuple]:
            at, parts, table, words = None, [], None, []
            pieces = _pieces(shared.value) if and_decode else {}
            for block, is_text, row_key, numbers, lengths, ids in rows_of(batches):
                if block != at:
                    at, parts, table = block, [], None
                if not is_text:
                    parts.append((numbers, lengths, ids))
                    continue
                if table is None:
                    table, parts = _BlockIds(parts), []
                    words = table.decoded(pieces) if and_decode else []
                numbers = _numbers(numbers)
                text = b"".join(map(words.__getitem__, numbers.tolist())).decode("utf-8", "replace") if and_decode else None
                yield row_key, table.of(numbers), *[text] * and_decode

        return batches_of(placed(), pa.schema([(key, arrow_key), ("ids", pa.binary()), *[("decoded", pa.string())] * and_decode]))

    word_ids = (
        rows.mapInArrow(block_words, "part int, block long, numbers binary, words binary")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(encode_once, "block long, numbers binary, lengths binary, ids binary")
    )
    texts = rows.mapInArrow(numbered, f"block long, key {key_type}, numbers binary")
    nothing = F.lit(None).cast("binary")
    both = texts.select("block", F.lit(True).alias("is_text"), "key", "numbers", nothing.alias("lengths"), nothing.alias("ids")).unionAll(
        word_ids.select("block", F.lit(False), F.lit(None).cast(key_type), "numbers", "lengths", "ids")
    )
    # A block's words come before its texts.
    return (
        both.repartition(parts, "block")
        .sortWithinPartitions("block", "is_text")
        .mapInArrow(replace, f"`{key}` {key_type}, ids binary" + ", decoded string" * and_decode)
    )


@lru_cache(maxsize=1)
def _pieces(content: bytes) -> dict[int, bytes]:
    return vocabulary_bytes(content)


def decode(sequences: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``sequences`` with the text that its ``ids`` stand for, special tokens spelled out. Bytes
    that are no UTF-8 become replacement characters; null ids give null."""
    shared = sequences.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(shared.value)

        def text_of(sequence: bytes) -> str:
            return b"".join(map(pieces.__getitem__, np.frombuffer(sequence, "<u4").tolist())).decode("utf-8", "replace")

        for column in columns:
            for start in range(0, len(column), 200):
                few = column.slice(start, 200).to_pylist()
                yield pa.array([None if s is None else text_of(s) for s in few], pa.string())

    return sequences.withColumn(text, F.arrow_udf(texts, "string")(ids))
