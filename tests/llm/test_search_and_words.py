"""Lexical search, spelling variants and quality rules against plain versions, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kitchenlens.llm import lexical_search, quality_rules, spelling_variants

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts(count: int, seed: int = 3) -> list[str]:
    """Texts of made-up words, some rare and some in nearly every text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abeinorst", k=rng.randint(5, 9))) for _ in range(400)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randint(1, 60))) for _ in range(count)]


def ranked(docs, items, k):
    """The ranking rule written out."""
    found = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(CAPITALS)))) for i, t in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    n, words, df = len(found), sum(x[2] for x in found), Counter(t for _, c, _ in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, counts, length in found:
            m = 25 + 75 * length * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in (text or "").translate(CAPITALS).split() if t in counts)
            scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return Counter(out)


def test_ranking_equals_the_rule(spark, monkeypatch):
    texts = made_up_texts(300)
    docs = [*enumerate(texts), (900, texts[5]), (900, texts[5]), (None, texts[6]), (901, None), (902, ""), (903, "-- !"),
            (904, "Größe 日本 " * 20000)]
    items = [(1, texts[5].upper()), (2, " ".join(texts[7:9])), (3, None), (4, "größe nowhere"), (4, texts[6])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for chunk, most in ((8192, 1_000_000), (40, 0)):  # in several chunks, and with an index of all terms
        monkeypatch.setattr(lexical_search, "CHUNK_ROWS", chunk)
        monkeypatch.setattr(lexical_search, "MAX_TERMS", most)
        got = lexical_search.rank_documents(table, asked, k=5).collect()
        assert Counter(map(tuple, got)) == ranked(docs, items, 5)
    assert lexical_search.rank_documents(table.limit(0), asked).isEmpty()
    assert lexical_search.rank_documents(table, asked.limit(0)).isEmpty()


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    rng = random.Random(5)
    base = ["".join(rng.choices("aeinorst", k=rng.randint(6, 9))) for _ in range(150)] + ["déclare", "stream", "master"]
    counts = Counter({w: rng.choice([6, 40, 300]) for w in base})
    for word in base:  # made-up misspellings
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice(["", "e", "x" + word[at]]) + word[at + 1:]] += rng.choice([3, 5, 7])
    texts = [" ".join([w] * n).title() for w, n in counts.items()] + [None, "", "a1b 日本 ok", *["z" * 70000] * 5, *["z" * 69999] * 30]
    counts.update({"z" * 70000: 5, "z" * 69999: 30})
    want = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in want if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in want}
    form = {w: min(v, key=lambda x: (-want[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if want[v] >= 5 * want[w]}

    def root(w):
        return root(form[w]) if w in form else w

    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    for region in (20_000, 20):  # all words in one region, and in many
        monkeypatch.setattr(spelling_variants, "REGION", region)
        got = spelling_variants.spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == {(w, n, len(near[w]), form.get(w), want.get(form.get(w)), root(w)) for w, n in want.items()}
    assert spelling_variants.spelling_variants(docs.limit(0)).isEmpty()


def test_quality_counts_and_limits_by_source(spark):
    """Made-up: prices are usual in the source "shop", not in "news"."""
    plain, priced = "some words that are all different here", "only $$ 5 & more"
    rows = []
    for i in range(300):
        own = " ".join(f"w{i}x{j}" for j in range(60))
        rows += [(i, f"{plain} {own}", "en", "news"), (1000 + i, " ".join([f"{priced} {w}" for w in own.split()[:50]]), "en", "shop")]
    odd = [(5000, " ".join(f"$$$ word{j}" for j in range(60)), "en", "news"), (5001, None, None, None), (5002, "", "en", "news"),
           (5003, "same words again " * 30, "en", "news"), (5004, "a b c\na b c\n\n\nx a b ö", "en", "news"),
           (5005, f"{plain} " + " ".join(f"long{j}" for j in range(200_000)), "en", "rare"), (None, f"{plain} " * 1 + " ".join(map(str, range(99))), None, "news")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string").withColumn("group", F.lit(1))
    # Stretches of three words repeat in every price list, so the share of repeats isn't limited here.
    got = {r.doc_id: r.quality for r in quality_rules.judge_quality(docs, most_repeats=100).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i].kept for i in range(300)) and all(got[1000 + i].kept for i in range(300))
    assert not got[5000].kept and not got[5000].base_failed
    assert got[5001].base_failed and got[5002].base_failed and got[5005].kept and got[None].kept
    assert tuple(got[5004])[:5] == (10, 10, 0, 1, 6)
    assert quality_rules.judge_quality(docs).where("doc_id = 5003").first().quality.base_failed
    assert quality_rules.judge_quality(docs.limit(0)).isEmpty()
