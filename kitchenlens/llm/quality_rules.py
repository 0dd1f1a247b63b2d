"""Judges the quality of documents by limits that follow from their own language and source.

What is usual differs between sources: a forum has shorter words than a law text, a price list more
symbols than a novel. So a document is measured, and each measure is compared with a limit read from
a quantile sketch of its language and source. A sketch counts documents by the logarithm of the
measure, in steps of 2 %. Sketches merge by adding counts, which gives those of a whole language and of
all documents for groups too small to have limits of their own. The limits are joined to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kitchenlens.llm.ngram_join import MULTIPLIER
from kitchenlens.session import broadcast_if_small, cut_lineage, ship_package

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STEP = 1.02
ZERO = -100_000  # the bucket of measures that are 0

# Counts that are compared for each word, and how far from the median each may lie in any case.
MEASURES = {"n_symbols": 0.2, "word_chars": 2.0, "n_repeat_words": 0.35, "n_dup_lines": 0.1}
SPREADS = 6  # limits lie at least so many times as far from the median as the quartiles do
LEVELS = ("source", "language", "all")


def measured(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a text."""
    data = (text or "").encode()
    found = data.split()  # bytes: splits at the blanks of ASCII alone
    repeated = np.zeros(len(found), bool)
    if len(found) > 3:
        x = np.fromiter(map(hash, found), "i8", len(found)).view("u8")
        x = ((x[:-2] * MULTIPLIER ^ x[1:-1]) * MULTIPLIER ^ x[2:]) * MULTIPLIER
        _, which, times = np.unique(x, return_inverse=True, return_counts=True)
        again = times[which] > 1
        for i in range(3):
            repeated[i:len(again) + i] |= again
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = sum(map(len, found)) if data.isascii() else len(b"".join(found).decode())
    return (len(found), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), int(repeated.sum()))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """The COUNTS of each text."""
    rows = np.array([measured(text.as_py()) for text in texts], "i8").reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS))


def bucket(value: Column) -> Column:
    """The step of a sketch that a measure falls in."""
    return F.when(value > 0, F.round(F.log(value) / F.log(F.lit(STEP)))).otherwise(ZERO).cast("int")


def value_of(step: Column) -> Column:
    """The measure in the middle of a step."""
    return F.when(step == ZERO, 0.0).otherwise(F.pow(F.lit(STEP), step))


def group_key(level: Column) -> Column:
    """Names the sketch of a row's ``lang`` and ``source`` at a level of LEVELS; nulls are a language and a source of their own."""
    return F.to_json(F.struct(level.alias("level"), F.when(level < 2, F.col("lang")).alias("lang"),
                              F.when(level < 1, F.col("source")).alias("source")))


def limits(passed: DataFrame, least_docs: int) -> DataFrame:
    """The ``group`` of each language and source, and ``limits``: the ``low`` and ``high`` that its documents keep to by measure.

    ``passed`` has ``lang``, ``source`` and the COUNTS of the documents that set the limits. A group of
    fewer than ``least_docs`` takes the limits of its language, or those of all documents.
    """
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), bucket(F.col(c) / F.col("n_words")).alias("step"))
                                   for c in MEASURES])).alias("m")
    sketches = cut_lineage(passed.select("lang", "source", measures).groupBy("lang", "source", "m").agg(F.count("*").alias("docs")))
    merged = (sketches.withColumn("level", F.explode(F.array(*map(F.lit, range(len(LEVELS))))))
              .groupBy(group_key(F.col("level")).alias("sketch"), "m.measure", "m.step").agg(F.sum("docs").alias("docs")))
    whole = Window.partitionBy("sketch", "measure")
    upto = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    ranked = merged.select("*", F.sum("docs").over(upto).alias("upto"), F.sum("docs").over(whole).alias("total"))
    quantile = lambda q: value_of(F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("step"))))
    quartiles = ranked.groupBy("sketch", "measure").agg(F.max("total").alias("total"), quantile(0.25).alias("q1"),
                                                        quantile(0.5).alias("q2"), quantile(0.75).alias("q3"))
    slack = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])[F.col("measure")]
    low = F.col("q2") - F.greatest(slack, SPREADS * (F.col("q2") - F.col("q1")))
    high = F.col("q2") + F.greatest(slack, SPREADS * (F.col("q3") - F.col("q2")))
    known = quartiles.groupBy("sketch").agg(F.max("total").alias("total"), F.map_from_entries(F.collect_list(
        F.struct("measure", F.struct(low.alias("low"), high.alias("high"))))).alias("limits"))

    level = F.explode(F.array(*map(F.lit, range(len(LEVELS))))).alias("level")
    wanted = (sketches.select("lang", "source").distinct().select("lang", "source", level)
              .select(group_key(F.lit(0)).alias("group"), "level", group_key(F.col("level")).alias("sketch")))
    enough = (F.col("total") >= least_docs) | (F.col("level") == len(LEVELS) - 1)
    return wanted.join(known, "sketch").where(enough).groupBy("group").agg(F.min_by("limits", "level").alias("limits"))


def judge_quality(docs: DataFrame, *, least_words: int = 50, most_repeats: int = 50, least_docs: int = 200) -> DataFrame:
    """``docs`` with a struct ``quality`` of counts and the verdicts ``base_failed`` and ``kept``.

    The counts are ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; and ``n_repeat_words``, words in stretches of three that
    the text holds more than once. A text fails at the base with fewer than ``least_words`` words or with more than
    ``most_repeats`` percent of them repeated. The others set the limits of their ``lang`` and ``source``, and are kept if all
    measures lie within them. Null and empty texts have no words and fail. All columns and rows of ``docs`` stay; one named
    ``quality`` is replaced. An empty table stays empty.
    """
    ship_package(docs.sparkSession)

    def failed(counts: dict[str, Column]) -> Column:
        return (counts["n_words"] < least_words) | (counts["n_repeat_words"] * 100 > counts["n_words"] * most_repeats)

    passed = docs.select("lang", "source", text_counts(F.col("text").cast("string")).alias("c")).select("lang", "source", "c.*")
    known = limits(passed.where(~failed({c: F.col(c) for c in COUNTS})), least_docs)
    judged = docs.drop("quality")
    judged = judged.select(F.struct(*judged.columns).alias("doc"), group_key(F.lit(0)).alias("group"),
                           text_counts(F.col("text").cast("string")).alias("c"))
    counts = {c: F.col(f"c.{c}") for c in COUNTS}
    usual = F.lit(True)
    for c in MEASURES:
        usual &= F.try_divide(counts[c], counts["n_words"]).between(F.col("limits")[c]["low"], F.col("limits")[c]["high"])
    quality = F.struct(*[n.alias(c) for c, n in counts.items()], failed(counts).alias("base_failed"),
                       (~failed(counts) & F.coalesce(usual, F.lit(False))).alias("kept"))
    return judged.join(broadcast_if_small(cut_lineage(known), 100_000), "group", "left").select("doc.*", quality.alias("quality"))
