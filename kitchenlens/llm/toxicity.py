"""Scores texts for toxicity with a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the product of two terms' vectors is the
weight of their meeting in one text. So an insult counts differently beside the mention of a
group, which weights that only add up can't express. The machine is trained in numpy on a
bounded sample of labelled rows, over the terms that go with the label most clearly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.batches import few_rows
from kitchenlens.session import cut_lineage, ship_package

LETTERS = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 24
MAX_WORDS = 200_000  # words whose places a task keeps


class Machine(NamedTuple):
    """A trained factorization machine over the hashed terms ``slots``."""

    slots: list[int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: list[int]) -> float:
        """Probability of the label for a text that holds these terms (places in ``slots``)."""
        v = self.factors[terms]
        raw = self.bias + self.weights[terms].sum() + (v.sum(0) ** 2 - (v ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def slot(word: str) -> int:
    """The number a lower-case word hashes to."""
    return xxhash.xxh3_64_intdigest(word) % SLOTS


def fit(x: np.ndarray, y: np.ndarray, slots: list[int], *, rank: int = 4, steps: int = 400, decay: float = 1e-3,
        rate: float = 0.1) -> Machine:
    """Fits by Adam on the mean logistic loss. ``x``: whether each row (text) holds each slot's term."""
    rng = np.random.default_rng(7)
    x = x.astype("f4")
    state = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], rank))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in state]
    for step in range(1, steps + 1):
        bias, w, v = state
        together = x @ v
        raw = bias + x @ w + (together ** 2 - x @ v ** 2).sum(1) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(y)
        by_term = x.T @ error
        slopes = [error.sum(keepdims=True), by_term + decay * w / len(w),
                  x.T @ (error[:, None] * together) - by_term[:, None] * v + decay * v / len(w)]
        for p, g, m in zip(state, slopes, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            p -= rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return Machine(slots, float(state[0][0]), state[1], state[2])


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, max_terms: int = 128,
          least_texts: int = 5) -> Machine:
    """Learns from the rows of ``labels`` (``doc_id``, ``toxic``) whose texts are in ``docs``.

    At most about ``max_rows`` labelled rows are used, drawn by a hash of their id. Rows with a
    null id or label teach nothing; of repeated ids the largest label counts. Without usable
    rows every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    labels = (labels.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    every = max(1, -(-labels.count() // max_rows))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted({slot(w) for w in LETTERS.findall((x.as_py() or "").lower())}) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.list_(pa.int32()))],
                                             ["toxic", "terms"])

    texts = cut_lineage(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                        .join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                        .mapInArrow(terms, "toxic int, terms array<int>"))
    total, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return Machine([], 0.0, np.zeros(0), np.zeros((0, 1)))
    # Terms by how far their share of toxic texts lies from the overall share, in standard deviations.
    share = toxic / total
    apart = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    clear = (texts.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= least_texts)
             .orderBy(apart.desc(), "term").limit(max_terms))
    slots = [row.term for row in clear.select("term").collect()]
    place = {s: i for i, s in enumerate(slots)}
    rows = texts.select("toxic", F.array_intersect("terms", F.lit(slots).cast("array<int>")).alias("terms")).collect()
    x = np.zeros((len(rows), len(slots)), bool)
    for i, row in enumerate(rows):
        x[i, [place[t] for t in row.terms]] = True
    return fit(x, np.array([row.toxic for row in rows], "f8"), slots)


class Terms(dict):
    """The place of each word's term in the machine, or -1; forgets all when full."""

    def __init__(self, slots: list[int]):
        self.place = {s: i for i, s in enumerate(slots)}

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        self[word] = self.place.get(slot(word), -1)
        return self[word]


def score_toxicity(docs: DataFrame, machine: Machine, *, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    A null or empty text holds no term and gets the score of such texts. All rows and columns
    stay; present columns named ``score`` or ``predicted`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score", "predicted").withColumn("text", F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = Terms(machine.slots)
        for batch in few_rows(batches):
            scores = [machine.score(sorted({*map(place.__getitem__, LETTERS.findall((x.as_py() or "").lower()))} - {-1}))
                      for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    scored = docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
