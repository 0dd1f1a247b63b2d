"""Ranks all documents for each item of a query set by the words they share, rare words first.

Pipelined term partitioning. The documents become an inverted index, cut into chunks of documents.
Every term has an owner, and the owners form a row of stages: the first owns the rarest terms, the last
those that stand in many documents. A bundle of items travels through the stages with an accumulator
for each document that an item has met. Each stage adds what its own terms contribute, all in
integers, and drops the accumulators that no later stage can lift among the best. The last stage
hands over the best documents of each chunk, from which the best of all are taken.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.session import broadcast_if_small, new_output_dir, ship_package

# UTF-8 bytes of terms: digits, letters (A to Z become lower case) and everything beyond ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
CHUNK_ROWS = 8192  # documents whose accumulators are held at once
CHUNK_BYTES = 64 << 20
BUNDLE = 256  # items that travel together
OWNERS = (256, 32, 8)  # a term found in more than one of 256 documents has the second owner, and so on
MAX_TERMS = 1_000_000  # with more terms in all items, the index holds every term of the documents
TOP = 1_000_000  # what a term adds for each unit of its weight stays below this

INDEX = "chunk bigint, term binary, documents bigint, words bigint, rows binary, counts binary, ids array<bigint>"
BUNDLES = ("chunk bigint, bundle bigint, ids array<bigint>, norms binary, items array<bigint>, "
           "ahead array<binary>, at binary, scores binary")
BEST = "bundle bigint, slot int, item_id bigint, doc_id bigint, score bigint"


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in UTF-8, repeats included."""
    return (text or "").encode().translate(TERM_BYTES).split()


def inverted_index(texts: DataFrame, rows: int, wanted=None) -> DataFrame:
    """Chunks of up to ``rows`` texts (``id``, ``text``) as one row for each term, and one without a term.

    A term's row has the places of the texts that hold it and how often each does. The other row
    has the ids and lengths of all texts. ``wanted`` is a broadcast set that limits the terms.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, ids, lengths, places = TaskContext.get().partitionId() << 33, 0, [], [], defaultdict(list)

        def table():
            out = [(chunk, None, sum(n > 0 for n in lengths), sum(lengths), None, np.array(lengths, "<i8").tobytes(), ids)]
            for term, held in places.items():
                both = np.array(held, "<u4").reshape(-1, 2).T
                out.append((chunk, term, both.shape[1], None, both[0].tobytes(), both[1].tobytes(), None))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
            names = ("chunk", "term", "documents", "words", "rows", "counts", "ids")
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)

        for batch in batches:
            for own, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                found = terms(text.as_py())
                counted = Counter(found)
                for term in counted if wanted is None else counted.keys() & wanted.value:
                    places[term] += len(ids), counted[term]
                ids.append(own)
                lengths.append(len(found))
                size += sum(map(len, found))
                if len(ids) >= rows or size > CHUNK_BYTES:
                    yield table()
                    chunk, size, ids, lengths, places = chunk + 1, 0, [], [], defaultdict(list)
        if ids:
            yield table()

    return texts.select(F.col("id").cast("bigint"), F.col("text").cast("string")).mapInArrow(post, INDEX)


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, with equal scores by ascending
    ``doc_id``, a null one last. With N documents that hold any term, L terms in all of them, n
    in the document and df documents with the term, a term of weight floor(1000 ln((2N+2) / (2df+1))) that
    occurs tf times adds weight * (10^9 tf div (1000 tf + 8m)), where m is 25 + 75nN div L. It adds
    this as often as the item holds it. Documents that share no weighty term with an item aren't listed, so
    null and empty texts on either side have no rows. Repeated rows are ranked each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_output_dir(spark, "lexical-search")
    queries = items.select(F.col("item_id").alias("id"), "text")
    bundles = max(1, -(-queries.count() // BUNDLE))
    inverted_index(queries.repartition(bundles), BUNDLE).write.parquet(f"{path}/items")
    queries = spark.read.parquet(f"{path}/items").withColumnRenamed("chunk", "bundle")
    asked = queries.where("term is not null").select("term").distinct()
    wanted = None
    if asked.count() <= MAX_TERMS:
        wanted = spark.sparkContext.broadcast({bytes(row.term) for row in asked.collect()})
    inverted_index(docs.select(F.col("doc_id").alias("id"), "text"), CHUNK_ROWS, wanted).write.parquet(f"{path}/documents")
    index = spark.read.parquet(f"{path}/documents")
    total = index.where("term is null").agg(F.sum("documents").alias("n"), F.sum("words").alias("words")).first()
    n, words = total.n or 0, total.words or 1

    frequency = index.where("term is not null").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(F.log((2 * n + 2) / (2 * F.col("df") + 1)) * 1000)
    owner = sum((F.when(F.col("df") * bound > n, 1).otherwise(0) for bound in OWNERS), F.lit(0))
    asked = (queries.where("term is not null").join(frequency, "term").where(weight > 0)
             .select("bundle", "term", F.col("rows").alias("slots"), F.col("counts").alias("times"),
                     weight.alias("weight"), owner.alias("owner")))
    asked.write.parquet(f"{path}/asked")
    asked = spark.read.parquet(f"{path}/asked")

    def ahead(asking: pa.Table) -> pa.Table:
        """For each stage and item of a bundle, the most that later stages can add to a score."""
        most = np.zeros((len(OWNERS) + 1, BUNDLE), "i8")
        for row in asking.to_pylist():
            times = np.frombuffer(row["times"], "<u4").astype("i8")
            most[:row["owner"], np.frombuffer(row["slots"], "<u4")] += times * row["weight"] * TOP
        return pa.table({"bundle": asking.column("bundle")[:1],
                         "ahead": pa.array([[m.tobytes() for m in most]], pa.list_(pa.binary()))})

    def with_norms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = [(8 * (25 + 75 * n * np.frombuffer(x.as_py(), "<i8") // words)).tobytes() for x in batch.column("counts")]
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), batch.column("ids"), pa.array(norms, pa.binary())],
                                             ["chunk", "ids", "norms"])

    travelling = (queries.where("term is null").select("bundle", F.col("ids").alias("items"))
                  .join(asked.groupBy("bundle").applyInArrow(ahead, "bundle bigint, ahead array<binary>"), "bundle"))
    starts = [F.lit(row.bundle) for row in travelling.select("bundle").collect()]
    chunks = index.where("term is null").mapInArrow(with_norms, "chunk bigint, ids array<bigint>, norms binary")
    carried = (chunks.withColumn("bundle", F.explode(F.array(*starts).cast("array<bigint>"))).join(travelling, "bundle")
               .select("chunk", "bundle", "ids", "norms", "items", "ahead", F.lit(b"").alias("at"), F.lit(b"").alias("scores")))

    def stage(number: int):
        def add(bundle: pa.Table, posted: pa.Table) -> pa.Table:
            row = bundle.to_pylist()[0]
            norm, rest = np.frombuffer(row["norms"], "<i8"), np.frombuffer(row["ahead"][number], "<i8")
            scores = np.zeros((len(row["items"]), len(norm)), "i8")
            scores.ravel()[np.frombuffer(row["at"], "<u4")] = np.frombuffer(row["scores"], "<i8")
            for term in posted.to_pylist():
                at, times = np.frombuffer(term["rows"], "<u4"), np.frombuffer(term["counts"], "<u4").astype("i8")
                share = 1_000_000_000 * times // (1000 * times + norm[at]) * term["weight"]
                for slot, often in zip(np.frombuffer(term["slots"], "<u4"), np.frombuffer(term["times"], "<u4").tolist()):
                    scores[slot, at] += share * often
            if k < len(norm):  # without those that can't reach the k best of this chunk
                least = np.partition(scores, len(norm) - k, axis=1)[:, len(norm) - k]
                scores[scores + rest[:len(scores), None] < least[:, None]] = 0
            if number == len(OWNERS):
                return best(row, scores)
            at = np.flatnonzero(scores)
            packed = {"at": at.astype("<u4").tobytes(), "scores": scores.ravel()[at].tobytes()}
            return pa.Table.from_pylist([row | packed], bundle.schema)

        return add

    def best(row: dict, scores: np.ndarray) -> pa.Table:
        out = []
        for slot, item in enumerate(row["items"]):
            found = sorted((-int(scores[slot, i]), row["ids"][i] is None, row["ids"][i] or 0) for i in np.flatnonzero(scores[slot]))
            out += [(row["bundle"], slot, item, None if null else own, -score) for score, null, own in found[:k]]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*out) if out else [[]] * len(kinds)
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                        ["bundle", "slot", "item_id", "doc_id", "score"])

    for number in range(len(OWNERS) + 1):
        owned = broadcast_if_small(asked.where(F.col("owner") == number).drop("owner"), 100_000)
        posted = index.where("term is not null").select("chunk", "term", "rows", "counts").join(owned, "term").drop("term")
        carried = (carried.groupBy("chunk", "bundle").cogroup(posted.groupBy("chunk", "bundle"))
                   .applyInArrow(stage(number), BEST if number == len(OWNERS) else BUNDLES))
    order = Window.partitionBy("bundle", "slot").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (carried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
