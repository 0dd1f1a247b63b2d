"""Encodes texts by a byte-level BPE vocabulary of ranks, and decodes the ids again.

The vocabulary is written out as a sentencepiece BPE model: each piece is its bytes in
printable characters, scored by its negative rank so that the best merge is the one of lowest
rank, and normalisation leaves everything as it is. The model then encodes each stretch that
the split pattern yields. Decoding maps every id back to its bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.vocabulary import SPLIT_PATTERN, byte_characters
from kitchenlens.session import ship_package

MAX_STRETCHES = 500_000


def read_ranks(lines: bytes) -> list[bytes]:
    """The bytes of every token by rank, from lines of base64 text and rank."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks of a vocabulary must be 0, 1, 2 and so on")
    return [token for _, token in ranked]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes with their length, whole numbers as varints, or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the id after the last is the unknown piece."""
    printable = dict(enumerate(byte_characters()))
    pieces = [_field(1, token.decode("latin-1").translate(printable).encode()) + _field(2, float(-rank))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))  # type 2: unknown
    trainer = _field(3, 2) + _field(40, len(tokens))  # model type 2: BPE; id of the unknown piece
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))  # no added or removed blanks
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class StretchIds(dict):
    """Ids of each stretch as little-endian unsigned 32-bit integers; forgets all when full."""

    def __init__(self, ranks: bytes):
        import regex
        import sentencepiece

        self.tokens = read_ranks(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.tokens))
        self.printable = dict(enumerate(byte_characters()))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, stretch: str) -> bytes:
        if len(self) > MAX_STRETCHES:
            self.clear()
        ids = self.model.encode(stretch.encode().decode("latin-1").translate(self.printable))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) < 100:
            self[stretch] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def stretch_ids(ranks: bytes) -> StretchIds:
    """One model for all tasks of a Python worker."""
    return StretchIds(ranks)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has
    no ids. Rows with null or repeated ids are encoded like any other. Special strings in a
    text are ordinary text.
    """
    ship_package(docs.sparkSession)
    ranks = open(ranks_file, "rb").read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = stretch_ids(ranks)
        for batch in batches:
            ids = pa.array([model.encode(x.as_py() or "") for x in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id bigint, ids binary"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the column ``decoded``: the bytes of each row's ids; null ids: none."""
    ship_package(encoded.sparkSession)
    ranks = open(ranks_file, "rb").read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = stretch_ids(ranks)
        for batch in batches:
            decoded = pa.array([model.decode(x.as_py() or b"") for x in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")
