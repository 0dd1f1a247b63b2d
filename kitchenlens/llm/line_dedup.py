"""Removes lines that repeat across documents, keeping each in one document.

Every long line is known by a 128-bit hash. The hashes found in enough documents go to shards,
and each shard becomes a minimal perfect hash: a number from 0 for every hash, computed from
about three bits a key. The number indexes compact arrays of fingerprints, document counts
and keeping documents. Documents probe these arrays, so no line is joined to a document.

The shards are broadcast while they stay within a given number of bytes. Beyond it, the line
hashes travel to the shards instead, streamed past the arrays of one shard at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kitchenlens.llm.batches import few_rows
from kitchenlens.llm.columns import free_name
from kitchenlens.session import cut_lineage, ship_package

BLANKS = b" \t\n\r\x0b\x0c"
SHARD_KEYS = 250_000
NO_DOCUMENT = np.iinfo("i8").min  # stands for a null id, which counts as the smallest
LEVELS = 64
SPACING = 2  # bits a key at each level of the perfect hash


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """64-bit keys scrambled anew for each level."""
    x = keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    At each level the keys that meet no other take the bit they hash to; the rest go on to the
    next level. A key's number is how many bits are set before its own. Other keys than those
    given get any number or -1, as do keys that are still left after LEVELS, which only equal ones are.
    """

    def __init__(self, words: np.ndarray, sizes: list[int]):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype="i8")])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The perfect hash of ``keys``."""
        levels, sizes = [], []
        while len(keys) and len(sizes) < LEVELS:
            size = -(-SPACING * len(keys) // 64) * 64
            at = (mixed(keys, len(sizes)) % np.uint64(size)).astype("i8")
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), sizes)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        out = np.full(len(keys), -1, "i8")
        left, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (mixed(keys[left], level) % np.uint64(size)).astype("i8")
            word, bit = self.words[at >> 6], (at & 63).astype("u8")
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + size
        return out


class Shard:
    """The frequent lines of one shard: perfect hash, fingerprints, counts and keeping documents."""

    def __init__(self, row):
        self.hash = PerfectHash(np.frombuffer(row.words, "<u8"), list(row.sizes))
        self.prints, self.keepers = np.frombuffer(row.prints, "<u8"), np.frombuffer(row.keepers, "<i8")
        self.unnumbered = range(self.hash.before[-1], len(self.prints))

    def repeated(self, first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether each line (two halves of its hash) in document ``doc`` is to go."""
        n = self.hash.numbers(first)
        gone = (n >= 0) & (self.prints[n] == second) & (self.keepers[n] != doc)
        for i in self.unnumbered:  # lines that share the first half of their hash, at the end of the arrays
            gone |= (self.prints[i] == second) & (self.keepers[i] != doc)
        return gone


SHARD = "shard bigint, words binary, sizes array<bigint>, prints binary, counts binary, keepers binary"


def build_shard(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
    """The arrays of one shard; a shard has about SHARD_KEYS lines, each once."""
    first = lines["first"].to_numpy("i8").view("u8")
    index = PerfectHash.build(first)
    numbers = index.numbers(first)
    order = np.argsort(np.where(numbers < 0, len(first), numbers))
    column = lambda name, kind: lines[name].to_numpy("i8")[order].astype(kind).tobytes()
    return pd.DataFrame({"shard": [key[0]], "words": [index.words.tobytes()], "sizes": [index.sizes],
                         "prints": [column("second", "<i8")], "counts": [column("documents", "<u4")],
                         "keepers": [column("keeper", "<i8")]})


def line_hashes(text: str | None, least: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text, and for each the 128-bit hash of its key, or None if that has under ``least`` characters."""
    lines = (text or "").encode().split(b"\n")
    hashes: list[bytes | None] = []
    for line in lines:
        key = line.strip(BLANKS).lower() if len(line) >= least else b""  # lower() changes A to Z alone
        long = len(key) >= least and (key.isascii() or len(key.decode()) >= least)
        hashes.append(xxhash.xxh3_128_digest(key) if long else None)
    return lines, hashes


def halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes as two columns of 64-bit numbers."""
    both = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    return both[:, 0].copy(), both[:, 1].copy()


def drop_repeated_lines(docs: DataFrame, *, least_chars: int = 40, least_docs: int = 5,
                        max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and the columns ``n_lines`` and ``n_dropped``.

    A line's key is the line without blanks at its ends and with A to Z in lower case. Keys of
    at least ``least_chars`` characters found in at least ``least_docs`` rows lose all their
    lines except in the largest ``doc_id`` that holds them. The other lines stay, joined by line
    feeds. A null or empty text is one empty line. A null ``doc_id`` counts as smaller than any
    other; rows that share an id keep or lose a line together. All columns stay; present ones
    named ``n_lines`` or ``n_dropped`` are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_lines", "n_dropped")
    doc = free_name(docs, "known_doc")
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_DOCUMENT))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            own = [{h for h in line_hashes(x.as_py(), least_chars)[1] if h} for x in batch.column("text")]
            first, second = halves([h for doc in own for h in doc])
            ids = np.repeat(batch.column("doc").to_numpy(), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([pa.array(first.view("i8")), pa.array(second.view("i8")), pa.array(ids)],
                                             ["first", "second", "doc"])

    lines = (docs.select(known.alias("doc"), F.col("text").cast("string"))
             .mapInArrow(keys, "first bigint, second bigint, doc bigint"))
    frequent = cut_lineage(lines.groupBy("first", "second")
                           .agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
                           .where(F.col("documents") >= least_docs))
    shards = max(1, -(-frequent.count() // SHARD_KEYS))
    arrays = cut_lineage(frequent.groupBy(F.pmod("first", F.lit(shards)).alias("shard"))
                         .applyInPandas(build_shard, SHARD))
    size = arrays.agg(F.sum(sum(F.octet_length(c) for c in ("words", "prints", "counts", "keepers")))).first()[0]
    if (size or 0) > max_broadcast_bytes:
        return _drop_routed(docs, lines, arrays, shards, known, least_chars)
    index = spark.sparkContext.broadcast(arrays.drop("counts").collect())
    schema = docs.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {row.shard: Shard(row) for row in index.value}
        for batch in few_rows(batches):
            split = [line_hashes(x.as_py(), least_chars) for x in batch.column("text")]
            first, second = halves([h for _, hashes in split for h in hashes if h])
            ids = np.repeat(batch.column(doc).to_numpy(), [sum(h is not None for h in x) for _, x in split])
            gone, shard = np.zeros(len(first), bool), first.view("i8") % shards
            for s in np.unique(shard):
                if s in ready:
                    at = np.flatnonzero(shard == s)
                    gone[at] = ready[s].repeated(first[at], second[at], ids[at])
            marks = iter(gone.tolist())
            yield _with_kept(batch, [(ls, [h is not None and next(marks) for h in hs]) for ls, hs in split], schema.names)

    return docs.withColumns({"text": F.col("text").cast("string"), doc: known}).mapInArrow(drop, schema)


def _with_kept(batch: pa.RecordBatch, split: list[tuple[list[bytes], list[bool]]], names: list[str]) -> pa.RecordBatch:
    """Those columns of ``batch`` that are in ``names``, with the lines that stay."""
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n in names}
    columns["text"] = pa.array([b"\n".join(x for x, gone in zip(ls, marks, strict=True) if not gone).decode()
                                for ls, marks in split], pa.string())
    columns["n_lines"] = pa.array([len(ls) for ls, _ in split], pa.int64())
    columns["n_dropped"] = pa.array([sum(marks) for _, marks in split], pa.int64())
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _drop_routed(docs: DataFrame, lines: DataFrame, arrays: DataFrame, shards: int, known, least_chars: int) -> DataFrame:
    """The same result for any size of the index: line hashes go to the shards, and marks return to the documents.

    Each shard is laid out in several copies, so the documents that share one line spread over tasks.
    """
    copies, doc_key, marked = 64, free_name(docs, "known_doc"), free_name(docs, "marked_lines")
    schema = docs.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = None
        for batch in batches:
            arrays_at = np.flatnonzero(batch.column("words").is_valid().to_numpy(zero_copy_only=False))
            shard, *line = (batch.column(c).fill_null(0).to_numpy() for c in ("shard", "first", "second", "doc"))
            for start, end in zip([-1, *arrays_at], [*arrays_at, len(shard)], strict=True):
                if start >= 0:
                    row = batch.slice(start, 1).to_pylist()[0]
                    ready = row["shard"], Shard(Row(**row))
                first, second, doc = (x[start + 1:end] for x in line)
                if ready and len(first):
                    gone = ready[1].repeated(first.view("u8"), second.view("u8"), doc) & (shard[start + 1:end] == ready[0])
                    yield pa.RecordBatch.from_arrays([pa.array(x[gone]) for x in (doc, first, second)],
                                                     [doc_key, "first", "second"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            split = []
            for text, gone in zip(batch.column("text"), batch.column(marked), strict=True):
                ls, hashes = line_hashes(text.as_py(), least_chars)
                marks = {struct.pack("<qq", *pair) for pair in gone.as_py() or ()}
                split.append((ls, [h in marks for h in hashes]))
            yield _with_kept(batch, split, schema.names)

    none = {c: F.lit(None) for c in ("words", "sizes", "prints", "keepers")}
    probes = lines.withColumns({"shard": F.pmod("first", F.lit(shards)), "copy": F.pmod(F.xxhash64("doc"), F.lit(copies)),
                                **none})
    layout = arrays.drop("counts").withColumns({"copy": F.explode(F.array(*[F.lit(i).cast("bigint") for i in range(copies)])),
                                                **{c: F.lit(None) for c in ("first", "second", "doc")}})
    marks = (layout.unionByName(probes).repartition("shard", "copy")
             .sortWithinPartitions("shard", "copy", F.col("words").isNull())
             .mapInArrow(probe, f"`{doc_key}` bigint, first bigint, second bigint")
             .groupBy(doc_key).agg(F.collect_set(F.array("first", "second")).alias(marked)))
    return (docs.withColumns({"text": F.col("text").cast("string"), doc_key: known})
            .join(marks, doc_key, "left").select(*docs.columns, marked)
            .mapInArrow(drop, schema))
