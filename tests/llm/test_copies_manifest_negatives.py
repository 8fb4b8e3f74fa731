"""Exact copies, the dataset manifest and hard negatives against plain Python over small rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import hard_negatives
from tickerlake.llm.exact_copies import mark_exact_copies
from tickerlake.llm.hard_negatives import labelled_vectors, mine_hard_negatives
from tickerlake.llm.manifest import row_digest, verified_manifest

LONG = "word " * 400_000


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_of_odd_texts(spark, keep):
    texts = [None, "", " ", "a", "a", "A", "a ", "é", "é", LONG, LONG, LONG + "x"] + ["hot"] * 500
    rows = [(i * 7 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, run string, keep_id string").repartition(23)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    pick = min if keep == "smallest" else max
    expected = {(i, pick(ids), len(ids), i == pick(ids), digest(text)) for text, ids in groups.items() for i in ids}
    found = mark_exact_copies(table, keep)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected


def test_copies_with_null_and_repeated_ids(spark):
    table = spark.createDataFrame([(None, "x"), (5, "x"), (5, "x"), (None, "alone")], "doc_id long, text string")
    found = sorted((tuple(r)[:4] for r in mark_exact_copies(table, "largest").collect()), key=repr)
    assert found == [(5, 5, 3, True), (5, 5, 3, True), (None, 5, 3, False), (None, None, 1, True)]
    assert [tuple(r)[:4] for r in mark_exact_copies(table.where("text = 'x' AND doc_id IS NULL")).collect()] == [(None, None, 1, True)]
    assert mark_exact_copies(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mark_exact_copies(table, "first")


def test_copies_in_partitions_of_several_batches(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        table = spark.range(0, 300, 1, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 90).cast("string").alias("text"))
        found = {tuple(r)[:4] for r in mark_exact_copies(table, "largest").collect()}
    finally:
        spark.conf.set(size, before)
    groups = {n: range(n, 300, 90) for n in range(90)}
    assert found == {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, place):
    for level in levels[:-1]:
        if place ^ 1 < len(level):
            yield place % 2, level[place ^ 1]
        else:
            yield 0, ""
        place //= 2


def test_manifest_equals_one_built_in_memory(spark):
    """Superblocks of four leaves, so that trees and the list of groups have several tiers."""
    sizes = {None: 3, "": 1, "a": 4, "b": 5, "c": 16, "d": 17, "e": 70, "é": 2}
    rows = [(i, lang, f"{lang}{i}") for lang, n in sizes.items() for i in random.Random(n).sample(range(-500, 500), n)]
    rows += [(None, "b", "no id"), (7000, "b", "twice"), (7000, "b", "twice")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("clash"))
    leaves = table.withColumn("leaf", F.sha2("text", 256)).withColumn(
        "present_leaf", F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    groups = defaultdict(list)
    for doc_id, lang, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r[2]))):
        groups[lang].append((doc_id, digest(text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, leaf in groups[lang]]) for lang in order}
    top = tree([trees[lang][-1][0] for lang in order])
    expected = []
    for at, lang in enumerate(order):
        for place, (doc_id, leaf) in enumerate(groups[lang]):
            steps = [*path(trees[lang], place), *path(top, at)]
            folded = digest("changed") if doc_id is not None and doc_id % 5 == 0 else leaf
            for left, other in steps:
                folded = digest(other + folded if left else folded + other)
            expected.append((doc_id, leaf, trees[lang][-1][0], top[-1][0], digest("".join(s for _, s in steps)), folded, folded == top[-1][0]))
    found = [tuple(r) for r in verified_manifest(leaves, height=2).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(not r[-1] for r in found) and any(r[-1] for r in found)
    # The height of superblocks makes no difference, and an empty table has no rows.
    assert sorted(map(tuple, verified_manifest(leaves).collect()), key=repr) == sorted(expected, key=repr)
    assert verified_manifest(leaves.limit(0)).count() == 0


def test_row_digest_tells_fields_apart(spark):
    table = spark.createDataFrame([(1, "é", None), (1, None, "é"), (1, "", "-")], "doc_id long, source string, text string")
    found = [r[0] for r in table.select(row_digest(("doc_id", "source", "text"))).collect()]
    assert found == [digest("1:12:é-"), digest("1:1-2:é"), digest("1:10:1:-")]


def test_hard_negatives_equal_a_full_comparison(spark):
    draw = random.Random(3)
    vectors = [(i, draw.randrange(3), [draw.gauss(0.3, 1) for _ in range(19)]) for i in range(600)]
    vectors += [(1000 + i, 1, vectors[0][2]) for i in range(30)]  # ties
    table = spark.createDataFrame(vectors + [(2000, 0, vectors[5][2])] * 2 + [
        (3000, None, [1.0] * 19), (3001, 1, None), (3002, 1, [float("nan")] + [1.0] * 18), (3003, 1, [None] + [1.0] * 18),
        (3010, 2, [1.0, 2.0]), (3020, 1, [4.0, 8.0]), (3030, 2, [2.0, 4.5]), (3040, 1, [3.0, 4.5]), (3050, 1, [])],
        "vec_id long, label int, embedding array<double>").withColumn("size", F.lit("clash"))
    rows = labelled_vectors(table)
    found = sorted(map(tuple, mine_hard_negatives(rows.where("id % 10 = 0"), rows, 4, 2, 50, 95).collect()))
    plain = {r.id: (r.label, r.vector) for r in rows.collect()}
    expected = []
    for anchor, (label, vector) in plain.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in plain.items() if i != anchor and len(v) == len(vector))
        for score, positive in [s for s in scores if plain[s[1]][0] == label][:4]:
            near = [(s, i) for s, i in scores if plain[i][0] != label and 50 * -score <= 100 * -s <= 95 * -score][:2]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    assert found == sorted(expected) and len(found) > 300
    assert mine_hard_negatives(rows.limit(0), rows).count() == 0
    assert mine_hard_negatives(rows.limit(0), rows.limit(0)).count() == 0


def test_copied_anchors_are_shuffled_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 20)
    draw = random.Random(4)
    vectors = [(i, i % 3, [draw.gauss(0.3, 1) for _ in range(5)]) for i in range(300)]
    rows = labelled_vectors(spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>"))
    found = mine_hard_negatives(rows.where("id % 10 = 0"), rows)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [size" in plan and "BroadcastHashJoin [size" not in plan


def test_scores_beyond_doubles_stay_exact(spark):
    big = 2.0**22
    table = spark.createDataFrame([(0, 0, [big, 1.0]), (1, 0, [big, 1.0]), (2, 1, [big * 0.75, 1.0]), (3, 1, [big * 0.75, 2.0])],
                                  "vec_id long, label int, embedding array<double>")
    rows = labelled_vectors(table)
    found = [tuple(r) for r in mine_hard_negatives(rows.where("id = 0"), rows).orderBy("rank").collect()]
    square = 2**60
    assert found == [(0, 1, 1, 3, square + 65536, square * 3 // 4 + 131072), (0, 1, 2, 2, square + 65536, square * 3 // 4 + 65536)]
