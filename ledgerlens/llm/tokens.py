"""Token ids and token counts of whole texts, equal to what the tokenizer library gives.

Byte-level BPE vocabularies (``tokenizers`` JSON) are encoded by ``tiktoken``, which gives the
same ids several times faster; other files go to the library they are made for.

``count_tokens`` hardly encodes at all. BPE never merges across the start of a word, so a text
is cut before each single space and the lengths of its pieces are looked up in two tiers: a
broadcast table of the most frequent pieces, found in a bounded sample of rows, and a bounded
cache in each worker, which encodes what it hasn't seen. Texts where such a cut could change
the result (runs of white space with a space inside, special tokens spelled out) are encoded
whole. The table only saves work; results never depend on the sample.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_rows import batches_of, rows_of

CACHED_PIECES = 400_000
SAMPLED_ROWS = 2_000
FREQUENT_PIECES = 50_000

# How byte-level BPE splits a text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside a run of white space that goes on: the cut before it could split a token.
_RUN = re.compile(r"\s (?!\S)")


def _byte_level_bpe(spec: dict) -> bool:
    split = spec.get("pre_tokenizer") or {}
    return (
        spec["model"]["type"] == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(spec.get(step) for step in ("normalizer", "truncation", "padding"))
    )


def _special(spec: dict) -> dict[str, int]:
    return {x["content"]: x["id"] for x in spec.get("added_tokens", [])}


def _ranks(spec: dict) -> dict[bytes, int]:
    """Ids by the bytes they stand for, without special tokens."""
    # Byte-level vocabularies write bytes as printable characters: these bytes as themselves,
    # the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = _special(spec)
    return {bytes(map(byte.__getitem__, w)): i for w, i in spec["model"]["vocab"].items() if w not in special}


def _as_tiktoken(spec: dict):
    """The same vocabulary for ``tiktoken``: a token's id is the rank of its merge."""
    import tiktoken

    special = _special(spec)
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=_ranks(spec), special_tokens=special), special


def vocabulary_bytes(content: bytes) -> dict[int, bytes]:
    """The bytes that each id of a byte-level BPE vocabulary stands for."""
    spec = json.loads(content)
    return {i: b for b, i in _ranks(spec).items()} | {i: w.encode() for w, i in _special(spec).items()}


class TextEncoder:
    """Ids of texts by the content of a tokenizer file: JSON or a sentencepiece model."""

    def __init__(self, content: bytes):
        self.special: dict[str, int] = {}
        spec = json.loads(content) if content.lstrip()[:1] == b"{" else None
        self.cuts = spec is not None and _byte_level_bpe(spec)

        @cache
        def library():
            from tokenizers import Tokenizer

            return Tokenizer.from_str(content.decode())

        def by_library(text: str) -> list[int]:
            return library().encode(text, add_special_tokens=False).ids

        if self.cuts:
            encoding, self.special = _as_tiktoken(spec)

            def by_ranks(text: str) -> np.ndarray | list[int]:
                try:
                    return encoding.encode_to_numpy(text, allowed_special="all")
                except ValueError:  # about a million white-space characters in a row
                    return by_library(text)

            self.encode = by_ranks
        elif spec:
            self.encode = by_library
        else:
            import sentencepiece

            self.encode = sentencepiece.SentencePieceProcessor(model_proto=content).encode

    def ids(self, text: str) -> np.ndarray:
        return np.asarray(self.encode(text), "<u4")


class TokenCounter(dict):
    """Token counts by a word without the space before it; encodes the words it hasn't seen.
    When it is full it starts again from the frequent ones."""

    def __init__(self, encoder: TextEncoder, frequent: dict[str, int]):
        super().__init__(frequent)
        self.encoder, self.frequent = encoder, frequent

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.encoder.encode(" " + piece))
        return n

    def count(self, text: str) -> int:
        encoder = self.encoder
        if not encoder.cuts or any(s in text for s in encoder.special) or _RUN.search(text):
            return len(encoder.encode(text))
        first, *rest = text.split(" ")
        return len(encoder.encode(first)) + sum(map(self.__getitem__, rest))


# Python workers outlive their tasks, and with them what they have cached.
@lru_cache(maxsize=1)
def text_encoder(content: bytes) -> TextEncoder:
    return TextEncoder(content)


@lru_cache(maxsize=1)
def _token_counter(content: bytes, frequent: tuple[tuple[str, int], ...]) -> TokenCounter:
    return TokenCounter(text_encoder(content), dict(frequent))


def frequent_lengths(docs: DataFrame, content: bytes, text: str = "text") -> tuple[tuple[str, int], ...]:
    """Token counts of the most frequent pieces among about SAMPLED_ROWS rows."""
    rows = docs.count()
    if not rows:
        return ()
    counter = _token_counter(content, ())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(p for (value,) in rows_of(batches) for p in value.split(" ")[1:])
        yield from batches_of(counts.most_common(FREQUENT_PIECES), pa.schema([("piece", pa.string()), ("n", pa.int64())]))

    sample = docs.select(text).where(F.col(text).isNotNull()).sample(min(1.0, SAMPLED_ROWS / rows), seed=1)
    counts: Counter = Counter()
    for piece, n in sample.mapInArrow(counted, "piece string, n long").toLocalIterator():
        counts[piece] += n
    return tuple((piece, counter[piece]) for piece, _ in counts.most_common(FREQUENT_PIECES))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Null text counts as empty: 0 bytes, 0 tokens. Repeated rows each give a row; other columns
    are ignored."""
    content = Path(tokenizer_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((content, frequent_lengths(docs, content, text)))

    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _token_counter(*shared.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    n_tokens = F.pandas_udf(counts, "long")
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(key), F.octet_length(value).cast("long").alias("n_bytes"), n_tokens(value).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, most: int, end_id: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``most`` ids.

    Returns ``key``, start (ids of the document before the piece), length, ids (little-endian
    unsigned 32-bit integers) and doc_tokens (with the end id). Null text counts as empty and
    gives one piece with the end id alone."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)

        def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
            for row_key, value in rows:
                ids = np.append(encoder.ids(value or ""), np.uint32(end_id))
                for start in range(0, len(ids), most):
                    piece = ids[start : start + most]
                    yield row_key, start, len(piece), piece.tobytes(), len(ids)

        first = next(batches, None)
        if first is not None:
            fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
            schema = pa.schema([pa.field(key, first.schema.field(0).type), *fields])
            yield from batches_of(pieces(rows_of(_with(first, batches))), schema)

    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {key_type}, start long, length long, ids binary, doc_tokens long"
    )


def _with(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
