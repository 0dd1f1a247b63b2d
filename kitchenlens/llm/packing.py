"""Packs tokenised documents into fixed training windows with little padding.

Every document becomes its token ids followed by an end id. Full windows are cut off
its front; what remains is cut into parts and dealt to windows by Karmarkar-Karp
multiway differencing: the two partial partitions with the largest imbalance are merged
so that their imbalances oppose each other, until one near-equal partition is left. When
a window would exceed its capacity, the parts are partitioned again over more windows.

The work streams through each task in groups of a bounded number of windows, so memory
does not depend on the table and nothing is shuffled. A hot source or a very long document
only fills more windows.
"""

from __future__ import annotations

import heapq
import json
from bisect import insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.vocabulary import SPLIT_PATTERN, byte_characters
from kitchenlens.session import ship_package

BATCH_PIECES = 1024  # pieces that a task hands on at once; none is longer than a window
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def balanced_partition(sizes: list[int], ways: int) -> list[list[int]]:
    """Item numbers of ``sizes`` in ``ways`` sets with near-equal sums (multiway differencing).

    A partial partition is its non-empty sets in ascending order of their sums. The sets of
    a merged item hold a chain of pairs, which is unrolled at the end.
    """
    if not sizes:
        return [[] for _ in range(ways)]

    def imbalance(sets: list[tuple[int, int]]) -> int:
        return sets[-1][0] - (sets[0][0] if len(sets) == ways else 0)

    joined: list[tuple[int, int]] = []  # node len(sizes) + i joins these two nodes
    heap = [(-size, i, [(size, i)] if size else [(0, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(first) < len(second):
            first, second = second, first
        overlap = len(first) + len(second) - ways
        if overlap <= 0:
            for entry in second:
                insort(first, entry)
            merged = first
        else:
            # The largest sets of one partition take the smallest of the other; the rest meet empty sets.
            merged = first[overlap:] + second[overlap:]
            for (a, x), (b, y) in zip(first[:overlap], reversed(second[:overlap]), strict=True):
                merged.append((a + b, len(sizes) + len(joined)))
                joined.append((x, y))
            merged.sort()
        serial += 1
        heapq.heappush(heap, (-imbalance(merged), serial, merged))
    sets = []
    for _, node in heap[0][2]:
        items, stack = [], [node]
        while stack:
            node = stack.pop()
            if node < len(sizes):
                items.append(node)
            else:
                stack.extend(joined[node - len(sizes)])
        sets.append(items)
    return sets + [[] for _ in range(ways - len(sets))]


def fit_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """A balanced partition of ``sizes`` in which no set exceeds ``capacity``, over few windows."""
    ways = max(1, -(-sum(sizes) // capacity))
    while True:
        sets = balanced_partition(sizes, ways)
        if all(sum(sizes[i] for i in items) <= capacity for items in sets):
            return [items for items in sets if items]
        ways += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, *, window: int = 1024, end_id: int = 0,
                   part: int = 256, group_windows: int = 256) -> DataFrame:
    """One row per piece of a document: its ids, where it starts, and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    its end id alone. Null and repeated ``doc_id`` are kept: every row is packed on its own.
    Special strings in a text get their special ids. ``ids`` holds little-endian unsigned
    32-bit integers. ``part`` is the longest part of a document's remainder; ``group_windows``
    bounds the windows that are balanced together. Sequences of an empty table: none.
    """
    ship_package(docs.sparkSession)
    vocabulary = open(tokenizer_file, encoding="utf-8").read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int, int, bytes, int]] = []
        held = 0

        def rows(sets, parts):
            nonlocal sequence
            for items in sets:
                offset = 0
                for i in items:
                    doc_id, start, ids, total = parts[i]
                    yield doc_id, start, len(ids) // 4, ids, total, sequence, offset
                    offset += len(ids) // 4
                sequence += 1

        def balanced():
            return rows(fit_windows([len(x[2]) // 4 for x in waiting], window), waiting)

        out: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "").astype("<u4").tobytes()
                ids += end_id.to_bytes(4, "little")
                total = len(ids) // 4
                full = total - total % window
                whole = [(doc_id, at, ids[4 * at:4 * (at + window)], total) for at in range(0, full, window)]
                out += rows([[i] for i in range(len(whole))], whole)
                if rest := total - full:
                    parts = -(-rest // part)
                    cuts = [full + rest * i // parts for i in range(parts + 1)]
                    waiting += [(doc_id, a, ids[4 * a:4 * b], total) for a, b in zip(cuts, cuts[1:])]
                    held += rest
                if held >= group_windows * window - part:
                    out += balanced()
                    waiting.clear()
                    held = 0
                if len(out) >= BATCH_PIECES:
                    yield from as_batches(out)
                    out.clear()
        yield from as_batches([*out, *balanced()])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def as_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of at most BATCH_PIECES rows."""
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    for at in range(0, len(rows), BATCH_PIECES):
        columns = zip(*rows[at:at + BATCH_PIECES])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Turns texts into the ids of a byte-level BPE file in JSON.

    The fast tokenizer refuses texts with about a million blanks in a row, which the file's own library takes.
    """
    from tokenizers import Tokenizer

    fast, whole = byte_level_encoding(vocabulary), None

    def encode(text: str) -> np.ndarray:
        nonlocal whole
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            whole = whole or Tokenizer.from_str(vocabulary)
            return np.array(whole.encode(text, add_special_tokens=False).ids, "u4")

    return encode


def byte_level_encoding(vocabulary: str):
    """The tokenizer of a byte-level BPE file in JSON, with its special tokens, for fast encoding.

    An id is also the rank of its merge in such files, so the ids equal those of the file's own library.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
