import hashlib
import os
import re
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as LibraryTokenizer

from tickerlake.llm import bpe, licenses, quality, queries, topk

# Made up for the tests: odd texts, corrupted ones included.
TEXTS = [
    None, "", " ", "\n", "a", "one two", "It's 12 o'clock,  isn't it?\n\n\tYes!  ", "naïve café 東京 🙂🙂 á",
    "x" * 5000, "ab" * 3000 + " 1234567", "<|endoftext|>a<|endoftext|>", "Released under the MIT License.\nReleased under the MIT License.",
    "the same words stand here " * 9, "a b c d e a b c d e f g h i j k l m", "l1 x\n\nl1 x\n \nl1 x \nl1 x", "#* $%& |<> ok y\x85z w",
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(100, TEXTS[6], None, None), (101, TEXTS[6], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, kept int").repartition(3)


def test_encoding_equals_the_library_and_decodes_to_the_text(odd_documents):
    path = bpe.vocabulary_path()
    library = LibraryTokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.round_trip_digests(odd_documents, path).collect()}
    lists = {r.doc_id: r.token_ids for r in bpe.encode_documents(odd_documents, path).collect()}
    assert len(found) == len(TEXTS) + 2
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert lists[i] == ids
        assert (found[i].n_tokens, found[i].ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest())
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_automaton_has_the_merge_order_as_its_only_path():
    merges = [(b"a", b"a"), (b"a", b"b"), (b"aa", b"b"), (b"b", b"c"), (b"ab", b"c")]
    ids = {t: i for i, t in enumerate([b"a", b"b", b"c", *(x + y for x, y in merges)])}
    automaton = bpe.TokenAutomaton([(b, ids[b]) for b in (b"a", b"b", b"c")], merges, ids)

    def by_merging(word):
        parts = [bytes([c]) for c in word]
        for pair in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == pair:
                    parts[i : i + 2] = [parts[i] + parts[i + 1]]
                i += 1
        return [ids[p] for p in parts]

    for n in range(1, 8):
        for k in range(3**n):
            word = bytes(b"abc"[k // 3**i % 3] for i in range(n))
            assert automaton.encode(word) == by_merging(word), word


def brute_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in licenses.FAMILIES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), len(places), min((p for p, _ in places), default=None), max((p for p, _ in places), default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_equal_a_word_by_word_search(spark, data_root):
    for rows in ([(i, t) for i, t in enumerate([*TEXTS, "GNU general public license mit license mit license", "mit-LICENSE", "smit license"])], spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()):
        found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == Counter((i, *brute_licenses(t)) for i, t in rows)
        assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)


@pytest.mark.parametrize(("expression", "names", "value"), [
    ("MIT", ["mit"], 1.0),
    ("MIT OR GPL-3.0-only AND LGPL-2.1", ["gpl-3.0-only", "lgpl-2.1", "mit"], 1.0),
    ("(MIT OR GPL-3.0-only) AND GPL-2.0", ["gpl-2.0", "gpl-3.0-only", "mit"], 0.5),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2.0"], 0.7),
    ("Apache-2.0 and then words", ["apache-2.0"], 1.0), ("MIT and more text follows here", ["mit"], 1.0), ("MIT AND LicenseRef-Own", ["licenseref-own", "mit"], 0.1),
    ("Apache-2.0 */ next", ["apache-2.0"], 1.0),
    ("(MIT", ["mit"], 1.0), ("AND", [], None), ("", [], None), (")(", [], None), ("MIT OR", ["mit"], 1.0),
])
def test_license_expressions(expression, names, value):
    assert licenses.evaluate(expression) == (names, value)


def test_tagged_license_is_labelled():
    found = licenses.scan("// SPDX-License-Identifier: GPL-2.0 OR MIT\ncode")
    assert (found["labels"], found["score"]) == ("gpl-2.0,mit", 1.0)


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = len({j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)})
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed


def test_quality_counts_equal_a_plain_count(spark, odd_documents, data_root):
    stored = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for documents in (odd_documents, stored):
        found = quality.quality_metrics(documents, documents.select("doc_id").where("doc_id % 3 = 0")).collect()
        assert Counter((r.doc_id, *r[1:7]) for r in found) == Counter((r.doc_id, *brute_quality(r.text)) for r in documents.select("doc_id", "text").collect())
        assert not any(r.kept and r.base_failed for r in found)


def test_quality_verdict_agrees_with_labels_it_has_not_seen(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    metrics = quality.quality_metrics(documents, labels.where("quality = 1 AND doc_id % 2 = 0").select("doc_id"))
    held_out = metrics.where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = dict(held_out.groupBy("quality").agg({"kept": "count"}).collect()), dict(held_out.where("kept").groupBy("quality").count().collect())
    assert kept[1][1] >= 0.99 * kept[0][1]
    assert kept[1].get(0, 0) <= 0.1 * kept[0][0]


def test_quality_filter_returns_whole_rows(odd_documents):
    kept = quality.keep_good_documents(odd_documents, odd_documents.select("doc_id").limit(0))
    good = {i for i, t in enumerate([*TEXTS]) if not brute_quality(t)[-1]}
    assert kept.schema == odd_documents.schema
    assert {r.doc_id for r in kept.collect()} == good
    empty = odd_documents.limit(0)
    assert quality.keep_good_documents(empty, empty.select("doc_id")).count() == 0


def brute_top_k(queries_, candidates, k):
    rows = []
    for q, x in queries_:
        scores = sorted(((-int(np.dot(x, y)), c) for c, y in candidates if c != q and len(y) == len(x)))[:k]
        rows += [(q, i + 1, c, -s) for i, (s, c) in enumerate(scores)]
    return rows


@pytest.mark.parametrize("scale", [1, 700, 3_000_000])
def test_top_k_equals_brute_force(spark, scale):
    rng = np.random.default_rng(5)
    vectors = [(i, [int(v) for v in rng.integers(-scale, scale + 1, 3)]) for i in range(90)]
    vectors += [(100 + i, [scale, scale, -scale]) for i in range(30)] + [(200, [scale])]
    rows = spark.createDataFrame(vectors, "id long, vector array<long>").repartition(4)
    found = topk.top_k(rows.where("id % 5 = 0"), rows, 7)
    assert sorted(map(tuple, found.collect())) == sorted(brute_top_k([v for v in vectors if v[0] % 5 == 0], vectors, 7))
    few = rows.where("id < 4")
    assert sorted(map(tuple, topk.top_k(few, few, 7).collect())) == sorted(brute_top_k(vectors[:4], vectors[:4], 7))
    assert topk.top_k(rows.limit(0), rows, 7).count() == 0


def test_vectors_with_gaps_take_no_part(spark):
    rows = [(0, [0.5, -0.51]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [])]
    found = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.id, r.vector) for r in found) == [(0, [32, -33]), (5, [])]


def test_queries_run_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{odd}/documents.parquet").count()
    for query in (queries.token_round_trip, queries.document_licenses, queries.document_quality):
        assert query(spark, odd).count() == rows
    assert queries.nearest_vectors(spark, odd).columns == ["query_id", "rank", "vec_id", "score"]
