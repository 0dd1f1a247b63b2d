"""Names the language of texts with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in windows, once forwards and once backwards, and gives every
position a probability for each language; their mean over the whole text decides. It is trained
in numpy by backpropagation through time on windows of a bounded sample of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.session import ship_package

LETTER = r"\p{L}"  # for Spark's functions as well
UNDETERMINED = "und"
WINDOW = 64  # bytes that the network reads at a time
PADDING = 256  # stands after the last byte of a text
LANES = 1024  # windows read side by side


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Reader(NamedTuple):
    """One direction: what each byte adds to the three gates, and what the state adds."""

    bytes: np.ndarray  # gates x 257
    state: np.ndarray  # gates x size

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """The state after each position (positions x size x windows), and what learning needs."""
        size = self.state.shape[1]
        h = np.zeros((size, windows.shape[1]), "f4")
        states, kept = np.empty((len(windows), *h.shape), "f4"), []
        for t, byte in enumerate(windows):
            fresh, past = self.bytes.take(byte, axis=1, mode="clip"), self.state @ h
            gates = fresh[:2 * size]
            gates += past[:2 * size]
            gates = sigmoid(gates)
            keep, reset = gates[:size], gates[size:]
            new = np.tanh(fresh[2 * size:] + reset * past[2 * size:])
            kept.append((h, keep, reset, new, past[2 * size:]))
            h = states[t] = new + keep * (h - new)
        return states, kept

    def learn(self, windows: np.ndarray, kept: list, slope: np.ndarray) -> Reader:
        """Slopes of both matrices, back through time; ``slope``: that of the loss at each state."""
        size = self.state.shape[1]
        to_state, gates, back = np.zeros_like(self.state), [], 0
        for t in reversed(range(len(windows))):
            h, keep, reset, new, past = kept[t]
            d = slope[t] + back
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (h - new) * keep * (1 - keep)
            d_reset = d_new * past * reset * (1 - reset)
            through = np.concatenate([d_keep, d_reset, d_new * reset])
            to_state += through @ h.T
            back = d * keep + self.state.T @ through
            gates.append(np.concatenate([d_keep, d_reset, d_new]))
        flat, at = np.concatenate(gates, axis=1), np.concatenate(windows[::-1])
        return Reader(np.stack([np.bincount(at, g, self.bytes.shape[1]) for g in flat]), to_state)


class Network(NamedTuple):
    """Both directions, and what their states say about each language."""

    languages: list[str]
    forwards: Reader
    backwards: Reader
    output: np.ndarray  # languages x (2 * size + 1)

    def label(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Each position's probabilities (languages x positions x windows), and what learning needs."""
        ahead, kept = self.forwards.read(windows)
        behind, kept_back = self.backwards.read(windows[::-1])
        both = np.concatenate([ahead, behind[::-1]], axis=1).transpose(1, 0, 2).reshape(self.output.shape[1] - 1, -1)
        raw = self.output[:, :-1] @ both + self.output[:, -1:]
        raw -= raw.max(0)
        np.exp(raw, out=raw)
        raw /= raw.sum(0)
        return raw.reshape(-1, *windows.shape), both, (kept, kept_back)


def cut_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last one padded."""
    rows = np.full(-(-len(text) // WINDOW) * WINDOW, PADDING, "i2")
    rows[:len(text)] = np.frombuffer(text, "u1")
    return rows.reshape(-1, WINDOW)


def fit(windows: np.ndarray, languages: list[str], which: np.ndarray, *, size: int = 6, steps: int = 300,
        batch: int = 256, rate: float = 0.02) -> Network:
    """Trains a network on windows (rows) of the languages numbered in ``which``."""
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype("f4")
    params = [draw(3 * size, 257), draw(3 * size, size), draw(3 * size, 257), draw(3 * size, size),
              draw(len(languages), 2 * size + 1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    by_language = [np.flatnonzero(which == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(own, -(-batch // len(languages))) for own in by_language])
        x = np.ascontiguousarray(windows[rows].T)
        net = Network(languages, Reader(*params[:2]), Reader(*params[2:4]), params[4])
        error, both, (kept, kept_back) = net.label(x)
        error[which[rows], :, np.arange(len(rows))] -= 1
        error *= (x != PADDING) / max(1, (x != PADDING).sum())
        flat = error.reshape(len(languages), -1)
        slope = (params[4][:, :-1].T @ flat).reshape(2 * size, *x.shape).transpose(1, 0, 2)
        slopes = [*net.forwards.learn(x, kept, slope[:, :size]),
                  *net.backwards.learn(x[::-1], kept_back, slope[::-1, size:]),
                  np.concatenate([flat @ both.T, flat.sum(1, keepdims=True)], axis=1)]
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for p, g, m in zip(params, slopes, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p -= pace * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    return Network(languages, Reader(*params[:2]), Reader(*params[2:4]), params[4])


def train(docs: DataFrame, *, rows_per_language: int = 1000, windows_per_text: int = 8) -> Network | None:
    """Learns from ``text`` and ``lang`` of a sample of about ``rows_per_language`` texts of each language.

    Texts are drawn by their hash, each once however many copies it has, and windows evenly from the whole text. Rows without
    a language or a letter teach nothing; without any other row there is no network.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("lang is not null and text is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    docs = docs.withColumn("key", F.xxhash64("text"))
    counts = {row.lang: row["count"] for row in docs.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    every = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, max(1, n // rows_per_language))])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            out = []
            for text, *which in zip(batch.column("text"), batch.column("lang").to_pylist(), batch.column("key").to_pylist(),
                                    strict=True):
                if tuple(which) in seen:
                    continue
                seen.add(tuple(which))
                if regex.search(LETTER, text.as_py()):
                    rows = cut_windows(text.as_py().encode())
                    chosen = np.unique(np.linspace(0, len(rows) - 1, windows_per_text).astype(int))
                    out.append((*which, rows[chosen].astype("<i2").tobytes()))
            kinds = pa.string(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds)],
                                             ["lang", "key", "windows"])

    sample = (docs.where(F.pmod("key", every[F.col("lang")]) == 0)
              .mapInArrow(windows, "lang string, key bigint, windows binary")
              .dropDuplicates(["lang", "key"]).select("lang", "windows").collect())
    if not sample:
        return None
    sample.sort()
    languages = sorted({row.lang for row in sample})
    rows = [np.frombuffer(row.windows, "<i2").reshape(-1, WINDOW) for row in sample]
    return fit(np.concatenate(rows), languages,
               np.repeat([languages.index(row.lang) for row in sample], [len(r) for r in rows]))


def pooled(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (texts x languages)."""
    rows = [cut_windows(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(r) for r in rows])
    windows, total = np.concatenate(rows), np.zeros((len(texts), len(net.languages)))
    for i in range(0, len(windows), LANES):
        x = np.ascontiguousarray(windows[i:i + LANES].T)
        sums = (net.label(x)[0] * (x != PADDING)).sum(1)
        for k, s in enumerate(sums):
            total[:, k] += np.bincount(owner[i:i + LANES], s, len(texts))
    return total / np.maximum(1, [[len(text)] for text in texts])


def identify_language(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its mean probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a
    network. All rows and columns stay; present ones named ``lang_pred`` or ``score`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                texts = [x.as_py() for x in batch.column("text")]
                known = [i for i, x in enumerate(texts) if net and x and regex.search(LETTER, x)]
                names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
                if known:
                    shares = pooled(net, [texts[i].encode() for i in known])
                    for i, share in zip(known, shares, strict=True):
                        names[i], scores[i] = net.languages[share.argmax()], min(1.0, float(share.max()))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(label, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
