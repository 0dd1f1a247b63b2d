"""Finds the documents whose word shingles are nearly the same, and the groups that such links form.

A grouped prefix join. Shingles have one order for all documents, the rare ones first. Of two sets
that are similar enough, the first few shingles of each must share one. Documents with the
same size and the same first shingles form one group, groups meet in the lists of their shingles,
and their members are compared in full.

Only documents made up mostly of shingles that occur elsewhere can have a link. A first pass over
all texts marks these shingles in a bitmap of fixed size, which leaves few documents to join.
Links are looked for in two steps: every set is first compared with leaders of its lists. One is
drawn by a hash, the other is the set with fewest rare shingles: the text that others were copied
from has none of their changes, so a large group of near copies mostly links with it.
After that only pairs that aren't connected yet are left, and all of them are compared. A pair's
texts are fetched only if small parity bitmaps of both sets allow enough common shingles: two sets
differ in at least as many shingles as their bitmaps differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.columns import free_name
from kitchenlens.operators.components import connected_components
from kitchenlens.session import broadcast_if_small, cut_lineage, new_output_dir, ship_package

MAP_BITS = 28  # the bitmap of repeated shingles has 2**28 bits
RANGES = 256
ID_SHIFT = 24  # counts go by the upper 40 bits of a shingle
CHUNK = 1_000_000  # shingles that a task sorts at once
MAX_WORDS = 200_000  # words whose numbers a task keeps
TEXTS = 1_000  # texts that a task holds as Python strings
MAX_FREQUENT = 500_000  # shingles whose exact count orders the prefixes; the others count as rare
PARITY = ("p0", "p1", "p2", "p3")  # 256 bits: whether an odd number of a set's shingles falls on each
WIDE = 16  # the same in more detail, as 16 numbers of 64 bits
TOGETHER = 64  # pairs of one text that are compared in one place
OF_SET = (*PARITY, "rare")  # rare: how many shingles are found nowhere else, and how many aren't frequent
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """A 64-bit number for each word; forgets all when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


def shingles(text: str | None, width: int, words: Words) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes. A to Z are lower-cased; a shorter text is one shingle."""
    found = (text or "").encode().lower().split()  # bytes: lower() and split() know ASCII alone
    if not found:
        return np.zeros(0, "u8")
    x = np.fromiter(map(words.__getitem__, found), "u8", len(found))
    count = max(1, len(x) - width + 1)
    out = np.full(count, min(len(x), width), "u8")
    for i in range(min(len(x), width)):
        out = (out ^ x[i:i + count]) * MULTIPLIER
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sets_of(docs: DataFrame) -> DataFrame:
    """Only what the join needs of the documents."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def repeated_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bitmap of shingles found in several documents, and the most frequent with their counts.

    Tasks send sorted shingles as the bytes of their differences, which compress well.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = Words(), [], 0

        def parts():
            ids = np.concatenate(held)
            held.clear()
            ids.sort()
            ids >>= np.uint64(ID_SHIFT)
            cuts = np.searchsorted(ids >> np.uint64(32), np.arange(RANGES + 1))
            packed = [np.diff(ids[a:b].astype("<u4"), prepend=np.uint32(0)).view("u1").reshape(-1, 4).T.tobytes()
                      for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.array(packed, pa.binary())],
                                              ["range", "packed"])

        for batch in batches:
            for text in batch.column("text"):
                held.append(shingles(text.as_py(), width, words))
                size += len(held[-1])
                if size > CHUNK:
                    yield parts()
                    size = 0
        if held:
            yield parts()

    def count(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_py(), "u1").reshape(4, -1).T.copy().view("<u4").ravel() for x in table.column("packed")]
        ids, n = np.unique(np.concatenate([np.cumsum(x, dtype="u4") for x in lists]), return_counts=True)
        bits = np.zeros((1 << MAP_BITS) // RANGES, bool)
        bits[ids[n > 1] >> np.uint32(40 - MAP_BITS)] = True
        often = np.argsort(-n, kind="stable")[:MAX_FREQUENT // RANGES]
        often = often[n[often] > 8]
        full = ids[often].astype("i8") + (table.column("range")[0].as_py() << 32)
        return pa.table({"range": pa.array([table.column("range")[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "often": pa.array([full.tobytes()], pa.binary()),
                         "counts": pa.array([n[often].astype("i8").tobytes()], pa.binary())})

    rows = (sets_of(docs).mapInArrow(collect, "range int, packed binary").groupBy("range")
            .applyInArrow(count, "range int, bits binary, often binary, counts binary").collect())
    empty = bytes((1 << MAP_BITS) // RANGES // 8)
    by_range = {row.range: row for row in rows}
    bitmap = np.frombuffer(b"".join(bytes(by_range[r].bits) if r in by_range else empty for r in range(RANGES)), "u1")
    often = np.concatenate([np.zeros(0, "i8"), *(np.frombuffer(row.often, "i8") for row in rows)])
    counts = np.concatenate([np.zeros(0, "i8"), *(np.frombuffer(row.counts, "i8") for row in rows)])
    order = np.argsort(often)
    return bitmap, often[order].astype("u8"), counts[order]


def similar_documents(docs: DataFrame, *, width: int = 4, percent: int = 85, leaders: int = 16) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their shingles in common are at least ``percent`` of all
    shingles of both. ``component_id`` is the smallest id that links lead to, its own included. A
    document without words has no shingles and no links. Null ids join groups but never name
    one, unless all ids are null. Repeated rows are linked like other copies. Sets are told
    apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    marked = spark.sparkContext.broadcast(repeated_shingles(docs, width))
    own = lambda n: -(-percent * n // 100)  # noqa: E731  shingles that a partner must share at least

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bitmap, often, counts), words, seen, groups = marked.value, Words(), set(), set()
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                x = shingles(text.as_py(), width, words)
                n, row = len(x), [doc_id, len(x), *[None] * 10]
                rows.append(row)
                at = x >> np.uint64(64 - MAP_BITS)
                again = bitmap[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype("u1") & 1
                if not n or again.sum() < own(n):
                    continue
                row[2] = set_id = xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63)
                ids = x >> np.uint64(ID_SHIFT)
                place = np.minimum(np.searchsorted(often, ids), max(0, len(often) - 1))
                count = np.where(often[place] == ids, counts[place], 0) if len(often) else np.zeros(n, "i8")
                first = np.lexsort((x, count, again))[:n - own(n) + 1]
                row[3] = group = xxhash.xxh3_64_intdigest(x[first].tobytes(), seed=n) - (1 << 63)
                odd = np.bincount((x & np.uint64(64 * WIDE - 1)).astype("i8"), minlength=64 * WIDE) & 1
                few = np.bitwise_xor.reduce(odd.reshape(-1, 256))
                row[6:11] = [*np.packbits(few.astype(bool)).view("i8").tolist(), int((again == 0).sum() + (count == 0).sum())]
                if group not in groups:
                    groups.add(group)
                    row[4] = x[first[again[first] == 1]].view("i8")
                if set_id not in seen:
                    seen.add(set_id)
                    row[5], row[11] = text.as_py(), np.packbits(odd.astype(bool)).view("i8")
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string(),
                     *[pa.int64()] * 5, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                                             ["doc_id", "n", "set_id", "group", "prefix", "text", *OF_SET, "wide"])

    path = new_output_dir(spark, "similar-documents")
    (sets_of(docs).mapInArrow(prepare, "doc_id bigint, n bigint, set_id bigint, group bigint, prefix array<bigint>, "
                                       "text string, " + ", ".join(f"{p} bigint" for p in OF_SET) + ", wide array<bigint>")
     .write.parquet(f"{path}/documents"))
    marked.unpersist()  # the joins need the memory
    table = spark.read.parquet(f"{path}/documents")
    members = table.where("set_id is not null").select("group", "set_id", "n", *OF_SET).distinct()
    texts = table.where("text is not null").groupBy("set_id").agg(F.first("text").alias("text"))

    # Lists of sets that may be similar: those of groups with a shingle in common, and each group's own.
    posted = table.select("group", F.explode("prefix").alias("list"))
    shared = posted.groupBy("list").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("list")
    wide = members.groupBy("group").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b").select("group")
    (posted.join(shared, "list").join(members, "group").select("list", "set_id", "n", *OF_SET, F.lit(False).alias("of_group"))
     .union(members.join(wide, "group").select("group", "set_id", "n", *OF_SET, F.lit(True)))
     .distinct().write.parquet(f"{path}/lists"))
    lists = spark.read.parquet(f"{path}/lists")

    # The other set of a pair has its size in m and its bitmap in q0 to q3.
    others = [p.replace("p", "q") for p in PARITY]
    apart = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(q))) for p, q in zip(PARITY, others)), F.lit(0))
    need = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    fits = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (F.col("n") + F.col("m") - apart >= 2 * need)
    turn = F.xxhash64("set_id", F.pmod("list", F.lit(leaders)))
    leader = [F.col("set_id").alias("a"), F.col("n").alias("m"), *[F.col(p).alias(q) for p, q in zip(PARITY, others)]]
    first = lists.groupBy("list").agg(F.array(*[F.min(F.struct(by.alias("turn"), *leader)) for by in (turn, F.col("rare"))])
                                      .alias("both")).select("list", F.explode(F.array_distinct("both")).alias("l"))
    pairs = lists.join(first.select("list", "l.*"), "list").where((F.col("a") != F.col("set_id")) & fits)
    pairs = pairs.select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct()
    compared(pairs, texts, width, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    # What the leaders left open: sets of one list that aren't connected yet.
    parts = connected_components(links)
    placed = (lists.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    # The component with most sets in a list meets only the sets of others.
    main = (placed.groupBy("list", "component").count().groupBy("list")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").drop("parts"))
    # Most of the pairs left are a little too different, which the wide bitmaps show.
    wide = table.where("text is not null").groupBy("set_id").agg(F.first("wide").alias("wide"))
    open_lists = placed.join(main, "list").drop(*OF_SET).join(wide, "set_id")
    other = open_lists.where("component != main").select("list", F.col("set_id").alias("a"), F.col("n").alias("m"),
                                                         F.col("component").alias("from"), F.col("wide").alias("other"))
    apart = sum((F.bit_count(F.col("wide")[i].bitwiseXOR(F.col("other")[i])) for i in range(WIDE)), F.lit(0))
    fits = (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent) & (F.col("n") + F.col("m") - apart >= 2 * need)
    in_order = F.col("a") < F.col("set_id")
    start = lambda c: F.col(c) - F.ceil(F.col(c) * percent / 100) + 1  # noqa: E731  length of a prefix
    left = (open_lists.join(other, "list").where((F.col("component") != F.col("from")) & fits
                                                 & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("set_id"))))
            .groupBy(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b"))
            .agg(F.count("*").alias("common"), F.bool_or("of_group").alias("of_group"),
                 F.first(F.when(in_order, F.col("m")).otherwise(F.col("n"))).alias("n"),
                 F.first(F.when(in_order, F.col("n")).otherwise(F.col("m"))).alias("m"))
            # Beyond those counted, no more shingles can be shared than follow the prefixes. Sets of one
            # group share their whole prefix, which isn't counted where no other group has its shingles.
            .where(F.col("of_group")
                   | (F.col("common") + F.greatest(F.col("n") - start("n"), F.col("m") - start("m")) + 1 >= need)
                   | (F.col("common") >= F.least(start("n"), start("m")))))
    compared(left.select("a", "b"), texts, width, percent).write.parquet(f"{path}/more-links")
    parts = connected_components(links.union(spark.read.parquet(f"{path}/more-links")))

    by_set = table.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    by_set = by_set.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = by_set.groupBy("component").agg(F.min("least").alias("component_id"))
    named = by_set.join(names, "component").select("set_id", "component_id")
    return table.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar enough, compared by all their shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = Words(), (None, None)
        for batch in batches:
            a, similar = batch.column("a").to_pylist(), np.zeros(batch.num_rows, bool)
            for i, (key, one, two) in enumerate(zip(a, batch.column("one"), batch.column("two"), strict=True)):
                if last[0] != key:
                    last = key, shingles(one.as_py(), width, words)
                y = shingles(two.as_py(), width, words)
                common = len(last[1]) + len(y) - len(np.union1d(last[1], y))
                similar[i] = 100 * common >= percent * (len(last[1]) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    # A text with many pairs is copied, so that they spread over tasks.
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / TOGETHER).alias("shares"))
    first = (texts.toDF("a", "one").join(shares, "a")
             .select("a", "one", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share")))
    placed = pairs.join(shares, "a").select("a", "b", F.pmod(F.xxhash64("b"), "shares").alias("share"))
    return (placed.join(texts.toDF("b", "two"), "b").join(first, ["a", "share"]).select("a", "b", "one", "two")
            .mapInArrow(compare, "a bigint, b bigint"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of similar ones: that with the smallest id.

    Rows are told apart by a key of their own, so ids may be null or repeated; a null id counts as
    the largest. Options are those of ``similar_documents``.
    """
    # Written, since the keys of rows read anew could differ.
    path, row = new_output_dir(docs.sparkSession, "keyed-documents"), free_name(docs, "row_key")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    groups = cut_lineage(similar_documents(keyed.select(F.col(row).alias("doc_id"), "text"), **options)
                         .select(F.col("doc_id").alias(row), "component_id"))
    stays = (groups.join(keyed.select(row, "doc_id"), row).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("least")).select(f"least.{row}"))
    goes = cut_lineage(groups.select(row).join(stays, row, "left_anti"))
    return keyed.join(broadcast_if_small(goes, 1_000_000), row, "left_anti").select(docs.columns)
