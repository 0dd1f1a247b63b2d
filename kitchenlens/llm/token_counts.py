"""Counts the tokens of texts with a transducer compiled from a word-level BPE vocabulary.

A BPE vocabulary with word ends is compiled, transition by transition as texts need them,
into a deterministic finite-state transducer over bytes. A state stands for every word
beginning after which all continuations tokenise alike; a transition carries by how many
tokens the count changes, and by how many if the word ends there. No ids are produced.

White space returns the transducer to its start, so a stretch of text acts on the count as a
small map: the unfinished word that comes in goes to a count and the unfinished word that
goes out. These maps compose associatively, which lets long texts be counted in stretches.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.vocabulary import byte_characters
from kitchenlens.session import ship_package

WORD_END = "</w>"
# The vocabulary's own white space, which leaves out the information separators U+001C to U+001F.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
# Stretches of a word that are tokenised separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lower case where Python's differs from the vocabulary's: no final sigma, and two capitals of Unicode 16.
LOWER = {0x3A3: 0x3C3, 0xA7CB: 0x264, 0xA7DC: 0x19B}
MAX_STATES = 200_000
MAX_WORDS = 1_000_000
STRETCH = 1 << 20


class Transducer:
    """Deterministic transducer of a BPE vocabulary; states and transitions are compiled when first taken.

    Behind a state stand the places where a token under way may have begun: the bytes since
    then, the token that ended there, and the count there relative to the present one.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.made = {"".join(pair): (i, pair) for i, pair in enumerate(pairs)}
        self.tokens = {t for t in vocabulary if t in self.made or len(t.removesuffix(WORD_END)) == 1}
        self.inner = {t.removesuffix(WORD_END)[:i] for t in self.tokens for i in range(len(t.removesuffix(WORD_END)))}
        self.byte = byte_characters()
        self.clear()

    def clear(self) -> None:
        """Back to the start state alone; bounds the memory."""
        origin = (("", "", 0),)
        self.start: dict = {}
        self.states = {origin: self.start}
        self.origin = {id(self.start): origin}
        self.known: dict[tuple[str, str], bool] = {}

    def follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can stand right after ``last``: no merge across their border comes first.

        Goes back in time from the finished tokens. The symbols at the border are each taken
        apart in the reverse order of their merges; a merge of the two that ranks before both
        merges that in fact used them up would have happened instead.
        """
        if not last:
            return True
        if (known := self.known.get((last, token))) is not None:
            return known
        left, right = last, token
        left_used = right_used = len(self.rank)
        free = True
        while free:
            across = self.rank.get((left, right))
            # Of equal merges the leftmost comes first.
            free = across is None or across >= left_used or across > right_used
            left_made, right_made = self.made.get(left), self.made.get(right)
            if not left_made and not right_made:
                break
            if right_made and (not left_made or right_made[0] >= left_made[0]):
                right_used, (right, _) = right_made
            else:
                left_used, (_, left) = left_made
        self.known[last, token] = free
        return free

    def step(self, origin: tuple, byte: str) -> tuple[tuple, int, int]:
        """What stands behind the next state, the change of the count, and the change if the word ends."""
        live = [(begun + byte, last, count) for begun, last, count in origin]
        final = next((n + 1 for begun, last, n in live if begun + WORD_END in self.tokens
                      and self.follows(last, begun + WORD_END)), 0)
        token, change = next((begun, n + 1) for begun, last, n in live if begun in self.tokens
                             and self.follows(last, begun))
        return ((*((begun, last, n - change) for begun, last, n in live if begun in self.inner), ("", token, 0)),
                change, final)

    def compile(self, state: dict, character: str) -> dict:
        """Adds the transition from ``state`` by ``character``, through all its bytes; returns the next state."""
        origin, total = self.origin[id(state)], 0
        for byte in character.encode():
            before = total
            origin, change, final = self.step(origin, self.byte[byte])
            total += change
        if (target := self.states.get(origin)) is None:
            target = self.states[origin] = {}
            self.origin[id(target)] = origin
        state[character] = target, total, before + final
        return target

    def count(self, word: str) -> int:
        """Tokens of one stretch that is tokenised by itself."""
        total = change = final = 0
        state = self.start
        try:
            for character in word:
                state, change, final = state[character]
                total += change
            return total - change + final
        except KeyError:
            if len(self.states) > MAX_STATES:
                self.clear()
            state = self.start
            for character in word:
                state = state[character][0] if character in state else self.compile(state, character)
            return self.count(word)


class Stretch(NamedTuple):
    """How a piece of text acts on the count: ``head`` ends the word that comes in, ``tail`` goes out unfinished."""

    head: str
    count: int
    tail: str | None  # None: no white space, so all of it is ``head``


class WordCounts(dict):
    """Token count of each word between white space, from the transducer; forgets all when full."""

    def __init__(self, vocabulary_json: str):
        import regex

        spec = json.loads(vocabulary_json)
        self.transducer = Transducer(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        if self.special.search(word):
            plain = self.special.split(word)
            total = len(plain) - 1 + sum(self[part] for part in plain if part)
        else:
            plain = word if word.isascii() else unicodedata.normalize("NFC", word).translate(LOWER)
            total = sum(map(self.transducer.count, self.split(plain.lower())))
        if len(word) < 100:
            self[word] = total
        return total

    def stretch(self, text: str) -> Stretch:
        """The map of one stretch of text."""
        words = SPACE.split(text) if SEPARATORS.search(text) else (" " + text + " ").split()
        if SPACE.search(text) is None:
            return Stretch(text, 0, None)
        if SEPARATORS.search(text) is None:  # split() leaves out empty ends
            words = ([""] if SPACE.match(text) else []) + words + ([""] if SPACE.match(text[-1]) else [])
            if len(words) == 1:
                words.append("")
        return Stretch(words[0], sum(map(self.__getitem__, words[1:-1])), words[-1])

    def compose(self, a: Stretch, b: Stretch) -> Stretch:
        """The map of two neighbouring stretches."""
        if a.tail is None:
            return Stretch(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return Stretch(a.head, a.count, a.tail + b.head)
        return Stretch(a.head, a.count + self[a.tail + b.head] + b.count, b.tail)

    def tokens(self, text: str) -> int:
        """Tokens of a whole text."""
        whole = reduce(self.compose, (self.stretch(text[i:i + STRETCH]) for i in range(0, len(text), STRETCH)),
                       Stretch("", 0, None))
        return self[whole.head] + whole.count + self[whole.tail or ""]


@lru_cache(maxsize=2)
def word_counts(vocabulary_json: str) -> WordCounts:
    """One compiled transducer for all tasks of a Python worker."""
    return WordCounts(vocabulary_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, *, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty: 0 bytes, 0 tokens. Every row is counted on its own, so repeated and null ids stay.
    Special strings in a text count as one token each.
    """
    ship_package(docs.sparkSession)
    vocabulary = open(tokenizer_file, encoding="utf-8").read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(vocabulary)
        for batch in batches:
            tokens = pa.array((counts.tokens(x.as_py() or "") for x in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"))
            .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
