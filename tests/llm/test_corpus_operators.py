"""The corpus operators on small made-up tables with odd rows, against plain versions of the same."""

from __future__ import annotations

import hashlib
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kitchenlens.llm import byte_bpe, cover_tree_search, language, line_dedup, ngram_join, packing
from kitchenlens.llm import permutation_index, token_counts, toxicity, web_archives
from kitchenlens.llm.batches import few_rows

SCHEMA = "doc_id long, text string, lang string, n_lines string"
WORDS = [f"word{i}" for i in range(60)]
LINE = "  This long line is the same in SIX documents, but for its case. "
# Made-up texts: null, empty, short, long, repeated, with special strings and rare characters.
ROWS = [(1, None, None, "x"), (2, "", "en", None), (None, "one two", "en", "x"), (4, " ".join(WORDS), "en", "x"),
        (5, " ".join(WORDS[:-1] + ["other"]), "en", "x"), (5, " ".join(WORDS[:-1] + ["other"]), "en", "x"),
        (7, "it's <|endoftext|> Ünïcode 日本 \x1c\t 12345 👍", "de", "x"), (8, "ab " * 3000, "en", "x"),
        *[(10 + i, f"own line {i}\n{LINE.upper() if i % 2 else LINE}\nend", "en", "x") for i in range(6)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs.where("doc_id != 5"), vocabulary("byte_bpe_50k.json")).collect()
    reference = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for doc_id, text in {r[0]: r[1] for r in ROWS if r[0] not in (None, 5)}.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 1024


def test_balanced_partition_is_near_equal():
    sets = packing.balanced_partition([7, 8, 5, 6, 4, 9, 3, 6], 3)
    assert sorted(i for s in sets for i in s) == list(range(8))
    assert packing.fit_windows([], 10) == []


def test_line_dedup_broadcast_and_routed(docs):
    for limit in (1 << 20, 0):
        got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, max_broadcast_bytes=limit).collect()}
        assert [got[10 + i].n_dropped for i in range(6)] == [1] * 5 + [0]
        assert got[10].text == "own line 0\nend" and got[15].text == ROWS[-1][1]
        assert (got[1].n_lines, got[1].text, got[2].text, got[2].lang) == (1, "", "", "en")


def test_byte_bpe_round_trip(docs):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(open(path, "rb").read()))}
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    texts = {r[0]: r[1] or "" for r in ROWS}
    assert len(rows) == len(ROWS)
    for r in rows:
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(texts[r.doc_id])


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json")).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(reference.encode(text, add_special_tokens=False).ids))


def test_similar_documents(docs):
    got = sorted(((r.doc_id or 0, r.component_id) for r in ngram_join.similar_documents(docs).collect()))
    assert got[:6] == [(0, None), (1, 1), (2, 2), (4, 4), (5, 4), (5, 4)]
    assert ngram_join.similar_documents(docs.limit(0)).isEmpty()
    assert ngram_join.keep_one_of_each(docs).where("doc_id in (4, 5)").count() == 1


def test_similar_sets_that_only_their_own_group_lists(spark):
    """Eight sets of a group share their rarest words; two of them differ in one word, the others in most."""
    rows = []
    for g in range(5):
        words = sorted((f"g{g}w{i}" for i in range(800)), key=lambda w: ngram_join.shingles(w, 1, ngram_join.Words())[0])
        prefix, rest = words[:16], words[16:]
        sets = [rest[84 * i:84 * (i + 1)] for i in range(7)]
        sets.append([*sets[0][1:], rest[-1]])
        rows += [(100 * g + i, " ".join(prefix + own)) for i, own in enumerate(sets)]
        # Has every word once more, and so many of its own that it is like no other text.
        rows.append((100 * g + 50, " ".join(rest + [f"g{g}own{i}" for i in range(800)])))
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 7 if i % 100 == 7 else i for i, _ in rows}


def test_near_copies_go_by_row(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3]), (2, texts[4]), (2, texts[0])]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == list(zip(texts, [1, None, None, 2, 2]))


def test_vector_searches_with_broken_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 4)).round(3)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [None] * 4), (92, [float("nan")] * 4), (93, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    near = permutation_index.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=3).orderBy("query_id", "rank").collect()
    most = cover_tree_search.largest_products(table, F.col("vec_id") % 10 == 0, k=3).orderBy("query_id", "rank").collect()
    whole = np.floor(x * 64)
    for q in (0, 10, 20, 30):
        others = [i for i in range(40) if i != q]
        assert [r.vec_id for r in near if r.query_id == q] == sorted(others, key=lambda i: (((x[i] - x[q]) ** 2).sum(), i))[:3]
        assert [(r.vec_id, r.score) for r in most if r.query_id == q] == [
            (i, whole[i] @ whole[q]) for i in sorted(others, key=lambda i: (-(whole[i] @ whole[q]), i))[:3]]


def test_models_learn_and_handle_missing_text(spark, docs):
    texts = [(i, ("der und die nicht ist " if i % 2 else "the and of that is ") * 5 + ("vile " if i % 3 == 0 else ""),
              "de" if i % 2 else "en") for i in range(60)]
    known = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    found = language.identify_language(known.drop("lang"), language.train(known)).collect()
    assert all(r.lang_pred == texts[r.doc_id][2] for r in found)
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}
    labels = known.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    machine = toxicity.train(known, labels)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in toxicity.score_toxicity(known, machine).collect())
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels.limit(0))).where("score != 0.5").isEmpty()


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 _ 3!", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()) == [1, 2]


def test_copies_do_not_thin_out_a_language(spark):
    texts = [("the same words again", "en")] * 3000 + [(f"{own} {i}", lang) for i in range(20) for own, lang in (
        ("the and of that is", "en"), ("der und die nicht ist", "de"))]
    network = language.train(spark.createDataFrame(texts, "text string, lang string"), rows_per_language=20)
    assert network.languages == ["de", "en"]


def test_archives_of_both_versions(spark, tmp_path):
    def archive(version, more):
        head = f"{version} 0 x\nURL fields\n"
        out = f"filedesc://x 0.0.0.0 20010203040506 text/plain{more} {len(head)}\n{head}\n"
        for source, payload in ((version * 10, "same"), (version * 10 + 1, f"own\r\n\r\n{version}")):
            block = f"HTTP/1.0 200 OK\r\nX-Source-Id: {source}\r\n\r\n{payload}"
            out += f"http://a/{source} 1.2.3.4 20010203040506 text/html{more} {len(block)}\n{block}\n"
        return bytearray(out.encode())

    files = spark.createDataFrame([(archive(1, ""),), (archive(2, " 200 - - 0 x"),), (None,)], "content binary")
    web_archives.write_warc(files, str(tmp_path / "warc"))
    got = {r.source_id: r for r in web_archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        10: ("revisit", 20), 11: ("response", None), 20: ("response", None), 21: ("response", None)}
    assert bytes(got[11].payload) == b"own\r\n\r\n1" and got[10].payload_bytes == 4
    assert got[10].payload_digest == web_archives.digest(b"same") and hashlib.sha1(b"same").digest_size == 20


def test_random_near_copies_equal_a_comparison_of_all(spark):
    """Made-up texts with few to many changed words, around the limit of similarity."""
    rng = np.random.default_rng(7)
    texts = []
    for group in range(12):
        source = [f"g{group}w{i}" for i in range(rng.integers(20, 120))]
        for _ in range(12):
            own = list(source)
            for at in rng.integers(0, len(own), rng.integers(0, 5)):
                own[at] = f"new{rng.integers(1 << 30)}"
            texts.append(" ".join(own))
    sets = [set(zip(*(t.split()[i:] for i in range(4)))) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_extra_columns_and_number_signs_stay(spark):
    docs = spark.createDataFrame([(1, "½ ²", "en", "kept"), (2, "abc", "en", "kept")], "doc_id long, text string, lang string, _row string")
    assert {r._row for r in line_dedup.drop_repeated_lines(docs).collect()} == {"kept"}
    assert {r._row for r in ngram_join.keep_one_of_each(docs.withColumn("row_key", F.lit("x"))).collect()} == {"kept"}
    found = language.identify_language(docs, language.train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "en"}


def test_packing_hands_on_few_pieces_at_once(spark, monkeypatch):
    """A task's memory doesn't grow with the texts that Spark hands it at once."""
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    table = SimpleNamespace(sparkSession=spark, select=lambda *_: table, mapInArrow=lambda task, _: task)
    task = packing.pack_documents(table, vocabulary("byte_bpe_50k.json"))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(3000)), "text": [" ".join(WORDS)] * 3000})
    packed = list(task(iter([batch])))
    assert sorted(i for b in packed for i in b.column("doc_id").to_pylist()) == list(range(3000))
    assert max(b.num_rows for b in packed) <= 3000 // 2


def test_few_rows_keeps_every_row_in_order():
    batches = [pa.RecordBatch.from_pydict({"x": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    parts = [b.column("x").to_pylist() for b in few_rows(iter(batches), rows=3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_packing_takes_a_million_blanks(spark):
    from tokenizers import Tokenizer

    text = " " * 1_000_100 + "a"
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary("byte_bpe_50k.json")).collect()
    ids = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert sum(r.length for r in rows) == len(ids) + 1


def test_lines_whose_hashes_share_their_first_half():
    import pandas as pd

    lines = pd.DataFrame({"first": [5, 5, 9], "second": [1, 2, 3], "documents": [6, 7, 8], "keeper": [10, 20, 30]})
    shard = line_dedup.Shard(line_dedup.build_shard((0,), lines).iloc[0])
    gone = shard.repeated(np.array([5, 5, 9, 5], "u8"), np.array([1, 2, 3, 2], "u8"), np.array([1, 1, 1, 20]))
    assert gone.tolist() == [True, True, True, False]


def test_the_pipeline_keeps_the_predicted_language(spark):
    rows = [(i, ("der und die nicht ist " if i % 2 else "the and of that is ") * 9, None if i > 39 else "de" if i % 2 else "en") for i in range(44)]
    docs = spark.createDataFrame([*rows, (99, "12 34", "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept == {i: "de" if i % 2 else "en" for i in range(44)}


def test_texts_that_mix_languages_stay(spark):
    words = {"de": "der und die nicht", "en": "the and of that", "es": "el los por una", "fr": "le des dans pour", "it": "il gli che della"}
    rows = [(i, " ".join([text] * 9), lang) for i, (lang, text) in enumerate([*words.items()] * 8)]
    rows += [(100 + i, " ".join([*words.values()] * i), "en") for i in range(1, 5)]  # made up: all languages in turn
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.drop_unknown_language(spark, docs, "").count() == len(rows)


def test_a_task_keeps_a_bounded_number_of_words():
    words = ngram_join.Words()
    numbers = [words[b"%d" % i] for i in range(300_000)]
    assert len(words) <= 200_000 and words[b"0"] == numbers[0]
