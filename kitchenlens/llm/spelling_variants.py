"""Groups spelling variants: words that differ in one letter, and the frequent form that each leads to.

Every word is a point: its length and how often it has each letter. One inserted, deleted or replaced
letter moves the point by at most two steps, so near words lie in a small range around a word. A k-d tree
over a sample of the words divides the space into regions. Each word lives in one region and visits the
others within its range. In every region a k-d tree over the words of one length is searched for the
visitors of the same length and of the next, whole boxes at a time, and the order of letters decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.session import cut_lineage, new_output_dir, ship_package

# Latin-1 bytes of words: the letters A to Z, which become lower case, and U+00C0 to U+00FF.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
LETTERS = sorted({*WORD_BYTES} - {32})
COLUMN = np.zeros(256, "i8")
COLUMN[LETTERS] = np.arange(len(LETTERS)) + 1
RANGE = 2  # how far one edit can move a word
HELD_WORDS = 1_000_000  # distinct words that a task counts before it hands them on
SAMPLE = 50_000  # words that the regions are laid out by
REGION = 20_000  # words that live in a region
BOX = 48  # words in a box that isn't divided further
PAIRS = 1_000_000  # compared at once
COUNTED = 10_000  # words whose letters are counted at once


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, A to Z in lower case, repeats included."""
    return (text or "").encode("latin-1", "replace").translate(WORD_BYTES).split()


def count_words(docs: DataFrame, least_chars: int) -> DataFrame:
    """``word`` (Latin-1) and ``n``, how often it occurs in ``docs``, for words of enough characters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def table():
            kept = [(w, n) for w, n in held.items() if len(w) >= least_chars]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()),
                                               pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                held.update(words_of(text.as_py()))
                if len(held) > HELD_WORDS:
                    yield table()
        yield table()

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def places(words: list[bytes]) -> np.ndarray:
    """The point of each word: its length, then the count of each letter."""
    sizes = np.fromiter(map(len, words), "i8", len(words))
    letters = COLUMN[np.frombuffer(b"".join(words), "u1")]
    width = len(LETTERS) + 1
    points = np.empty((len(words), width), "i2")
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(0, len(words), COUNTED):
        own = sizes[i:i + COUNTED]
        at = np.repeat(np.arange(len(own)), own) * width + letters[ends[i]:ends[i + len(own)]]
        points[i:i + COUNTED] = np.minimum(np.bincount(at, minlength=len(own) * width), 30_000).reshape(-1, width)
    points[:, 0] = np.minimum(sizes, 30_000)
    return points


def halved(points: np.ndarray) -> tuple[int, int] | None:
    """The column and the value at or under which about half of the points lie; None if all are equal."""
    limits = np.floor(points.mean(0)).astype("i2")
    under = (points <= limits).mean(0)
    column = int(np.abs(under - 0.5).argmin())
    return (column, int(limits[column])) if 0 < under[column] < 1 else None


def regions(points: np.ndarray, count: int) -> tuple | int:
    """A k-d tree of about ``count`` regions with equal shares of ``points``.

    A branch is (column, limit, the tree at or under it, the tree above it), a leaf the region's number.
    """
    made = 0

    def divide(at: np.ndarray, share: int):
        nonlocal made
        cut = halved(points[at]) if share > 1 and len(at) > 1 else None
        if cut is None:
            made += 1
            return made - 1
        low = points[at, cut[0]] <= cut[1]
        return (*cut, divide(at[low], share // 2), divide(at[~low], share - share // 2))

    return divide(np.arange(len(points)), count)


def visited(tree: tuple | int, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every region: which points come within RANGE of it, and whether they live there."""

    def walk(node, at: np.ndarray, steps: np.ndarray, box: dict):
        if isinstance(node, int):
            yield node, at, steps == 0
            return
        column, limit, *sides = node
        low, high = box.get(column, (0, 30_000))
        x = points[at, column].astype("i4")
        beside = np.maximum(low - x, 0) + np.maximum(x - high, 0)
        for side, own in zip(sides, ((low, limit), (limit + 1, high)), strict=True):
            now = steps - beside + np.maximum(own[0] - x, 0) + np.maximum(x - own[1], 0)
            near = now <= RANGE
            if near.any():
                yield from walk(side, at[near], now[near], box | {column: own})

    yield from walk(tree, np.arange(len(points)), np.zeros(len(points), "i4"), {})


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each word of ``short`` becomes that of ``long`` by one edit; letters in rows, lengths equal or one apart."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(1) == 1
    start = np.cumprod(short == long[:, :size], axis=1, dtype="i1").sum(1, dtype="i8")
    end = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype="i1").sum(1, dtype="i8")
    return start + end >= size


def near_pairs(homes: np.ndarray, visitors: np.ndarray, points: np.ndarray, marks: np.ndarray,
               homes_text: np.ndarray, visitors_text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs one edit apart of ``homes`` and ``visitors``, which are sorted rows of ``points``.

    The rows of the texts are those of the homes and visitors. Divides the homes and looks up all
    visitors at once; only those within range of a box go on to its parts.
    """

    def within(low: np.ndarray, high: np.ndarray, guests: np.ndarray) -> np.ndarray:
        near = []
        for part in (guests[i:i + COUNTED] for i in range(0, len(guests), COUNTED)):
            there = points[visitors[part]]
            steps = np.maximum(low - there, 0).sum(1) + np.maximum(there - high, 0).sum(1)
            near.append(part[steps <= RANGE])
        return np.concatenate(near) if near else guests

    def search(own: np.ndarray, guests: np.ndarray):
        here = points[homes[own]]
        guests = within(here.min(0), here.max(0), guests)
        if not len(guests):
            return
        cut = halved(here) if len(own) > BOX else None
        if cut:
            low = here[:, cut[0]] <= cut[1]
            del here
            yield from search(own[low], guests)
            yield from search(own[~low], guests)
            return
        step = max(1, PAIRS // len(own))
        for part in (guests[i:i + step] for i in range(0, len(guests), step)):
            apart = np.bitwise_count(marks[homes[own]][:, None] ^ marks[visitors[part]][None, :])
            a, b = np.nonzero(apart <= RANGE)
            a, b = own[a], part[b]
            for i in range(0, len(a), step):
                x, y = a[i:i + step], b[i:i + step]
                near = one_edit(homes_text[x], visitors_text[y])
                yield homes[x[near]], visitors[y[near]]

    yield from search(np.arange(len(homes)), np.arange(len(visitors)))


def near_in_region(rows: pa.Table) -> pa.Table:
    """For the words of one region: how many near words they have here, and the most frequent of them.

    A pair counts where the shorter word lives, of equally long ones the first in order.
    """
    order = pc.sort_indices(rows, sort_keys=[("word", "ascending")])
    rows = rows.take(order)
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    lives = rows.column("lives").to_numpy(zero_copy_only=False)
    points = places(words)
    sizes = np.fromiter(map(len, words), "i8", len(words))
    marks = np.zeros(len(words), "u8")  # whether the word has an odd number of each letter
    for column in range(1, points.shape[1]):
        marks ^= (points[:, column] & 1).astype("u8") << np.uint64(column % 64)
    text = {size: np.frombuffer(b"".join(words[i] for i in np.flatnonzero(sizes == size)), "u1").reshape(-1, size)
            for size in np.unique(sizes)}
    found = [(np.zeros(0, "i8"), np.zeros(0, "i8"))]
    for size in np.unique(sizes[lives]):
        same = np.flatnonzero(sizes == size)
        homes = np.flatnonzero((sizes == size) & lives)
        own_text = text[size][lives[same]]
        found += [(a[a < b], b[a < b]) for a, b in near_pairs(homes, same, points, marks, own_text, text[size])]
        if size + 1 in text:
            found += near_pairs(homes, np.flatnonzero(sizes == size + 1), points, marks, own_text, text[size + 1])
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.table({"word": pa.array([words[i] for i in word[first]], pa.binary()),
                     "near": pa.array(np.diff(first, append=len(word)), pa.int64()),
                     "other_n": pa.array(n[other[first]], pa.int64()),
                     "other": pa.array([words[i] for i in other[first]], pa.binary())})


def spelling_variants(docs: DataFrame, *, least_chars: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of ``docs`` (``text``) with the form that each is a variant of.

    Words are runs of the letters A to Z, in lower case, and U+00C0 to U+00FF. Those of at least ``least_chars`` characters
    that occur at least ``least_count`` times get a row: ``word``; ``n``, its occurrences; ``n_near``, how many other
    such words are one inserted, deleted or replaced character away; ``form``, the most frequent of
    these (of equal ones the first in order) if it occurs at least ``times`` as often as the word, with its
    count ``form_n``; and ``root``, the last form that forms lead to, or the word itself. Null and
    empty texts have no words, repeated rows count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_output_dir(spark, "spelling-variants")
    count_words(docs, least_chars).where(F.col("n") >= least_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    total = words.count()
    sampled = words.where(F.pmod(F.xxhash64("word"), F.lit(-(-total // SAMPLE) or 1)) == 0).select("word").collect()
    tree = regions(places([bytes(row.word) for row in sampled]), -(-total // REGION))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for region, at, lives in visited(tree, places(batch.column("word").to_pylist())):
                yield pa.RecordBatch.from_arrays([pa.array([region] * len(at), pa.int32()), *batch.take(pa.array(at)).columns,
                                                  pa.array(lives)], ["region", "word", "n", "lives"])

    near = (words.select("word", "n").mapInArrow(place, "region int, word binary, n bigint, lives boolean").groupBy("region")
            .applyInArrow(lambda rows: near_in_region(rows.select(["word", "n", "lives"])),
                          "word binary, near bigint, other_n bigint, other binary")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best")))
    is_form = -F.col("best.col1") >= times * F.col("n")
    (words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                             F.when(is_form, F.col("best.other")).alias("form"),
                                             F.when(is_form, -F.col("best.col1")).alias("form_n"))
     .write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    ends = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    text = lambda c: F.decode(c, "ISO-8859-1").alias(c)
    return (forms.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
            .select(text("word"), "n", "n_near", text("form"), "form_n", text("root")))


def _last_forms(steps: DataFrame) -> DataFrame:
    """``word`` and ``root``, where ``root`` has no form itself. Each round doubles the length of the steps."""
    moved = True
    while moved:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = cut_lineage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        steps, moved = ahead.select("word", "root"), not ahead.where("moved").isEmpty()
    return steps
