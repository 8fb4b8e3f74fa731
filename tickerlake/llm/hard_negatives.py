"""Hard negatives for contrastive training, by vertical scans of vector blocks.

An anchor's positives are its best matches of the same label. Its hard
negatives for a positive are the best matches of other labels whose score lies
between two shares of the positive's score: close enough to teach something,
far enough not to be a mislabelled positive.

Candidates are packed into blocks of bounded size that hold one array per
dimension. For each anchor a block is read dimension by dimension, those where
the anchor is largest first. What the dimensions left can still add lies
between sums of their smallest and largest values, so every candidate's score
has bounds, and a bitmap keeps only candidates that can still be among the best
of a score window. What is left at the end has exact scores. A block reports a
few candidates per anchor and window; the best of all blocks are the result.

Components become ``floor(scale * x)``, so scores are exact whole numbers. Rows
take no part if their id, label or vector is NULL or the vector holds a NULL or
non-finite component; vectors of other lengths than an anchor's are not
compared with it. Ties go to the smaller id. Rows equal in id, label and vector
count once, and a row is never compared with one of its own id. An empty table
or one without anchors gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

SCALE = 256
ANCHOR_ROWS = 512
CANDIDATE_ROWS = 4_096
DIMENSIONS_AT_ONCE = 16
_EXACT_FLOAT, _EXACT_DOUBLE = 2.0**24, 2.0**53

Bounds = Callable[[np.ndarray, np.ndarray, float, float], np.ndarray]


def labelled_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers, for rows without gaps."""
    x = F.col(vector_column).cast("array<double>")
    whole = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), x.alias("x"), whole.alias("whole"))
    return rows.where("whole AND id IS NOT NULL AND label IS NOT NULL").select("id", "label", F.transform("x", lambda v: F.floor(v * SCALE)).alias("vector"))


def _packed(rows: DataFrame, count: int, most: int, name: str, *more: str) -> DataFrame:
    """Rows in blocks of about ``most``, each column as one array per block."""
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(count / most))))
    columns = ["id", "label", "vector", *more]
    grouped = rows.groupBy(F.size("vector").alias("size"), block.alias(f"{name}_block")).agg(F.array_sort(F.collect_set(F.struct(*columns))).alias("rows"))
    flat = [(F.flatten(f"rows.{c}") if c == "vector" else F.col(f"rows.{c}")).alias(f"{name}_{c}") for c in columns]
    return grouped.select("size", f"{name}_block", *flat)


def scan(anchor: np.ndarray, columns: np.ndarray, extremes: np.ndarray, alive: np.ndarray, useful: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the candidates that stay useful to the end.

    ``columns`` holds a row per dimension, ``extremes`` the least and largest
    value of each. ``useful`` gets the candidates' scores so far, with the least
    and the most that the dimensions left can add to any of them.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    reach = extremes[order] * anchor[order, None]
    least, most = (np.concatenate((np.cumsum(side[::-1])[::-1], [0])) for side in (reach.min(axis=1), reach.max(axis=1)))
    rows, bitmap = np.arange(len(alive)), alive
    score = np.zeros(len(rows), dtype=columns.dtype)
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        if 8 * np.count_nonzero(bitmap) < len(rows):  # only few are worth copying
            left = np.flatnonzero(bitmap)
            rows, score, columns = rows[left], score[left], columns.take(left, axis=1)
            bitmap = np.ones(len(rows), dtype=bool)
        dimensions = order[start : start + DIMENSIONS_AT_ONCE]
        score = score + anchor[dimensions] @ columns[dimensions]
        done = start + len(dimensions)
        bitmap = bitmap & useful(score, bitmap, least[done], most[done])
    return rows[bitmap], score[bitmap]


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; below all values if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -math.inf


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per pair of blocks: the batch row's values, and columns and extremes of the candidates."""
    for batch in batches:
        for row in range(batch.num_rows):
            value = {name: batch.column(name)[row].values for name in batch.schema.names if pa.types.is_list(batch.schema.field(name).type)}
            plain = {k: v.to_numpy(zero_copy_only=False) for k, v in value.items() if not pa.types.is_list(v.type)}
            anchors, candidates = (plain[f"{n}_vector"].reshape(len(plain[f"{n}_id"]), -1) for n in ("anchor", "candidate"))
            bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, anchors.shape[1])
            # The smallest type that holds every sum exactly; objects are whole numbers of any size.
            kind = np.float32 if bound < _EXACT_FLOAT else np.float64 if bound < _EXACT_DOUBLE else object
            columns = np.ascontiguousarray(candidates.T).astype(kind)
            extremes = np.stack((columns.min(axis=1), columns.max(axis=1)), axis=1) if columns.size else np.zeros((0, 2), dtype=kind)
            yield value, plain, anchors.astype(kind), columns, extremes


def _positives(pairs: DataFrame, k: int) -> DataFrame:
    """Each block's ``k`` best candidates of every anchor's own label."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, plain, anchors, columns, extremes in _blocks(batches):
            ids, found = plain["candidate_id"], []
            for anchor, own, label in zip(anchors, plain["anchor_id"], plain["anchor_label"]):
                alive = (plain["candidate_label"] == label) & (ids != own)
                rows, score = scan(anchor, columns, extremes, alive, lambda score, bitmap, low, high: score + high >= _kth(score[bitmap], k) + low)
                found += [(own, ids[rows[i]], int(score[i])) for i in _best(ids[rows], score, k)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], ["id", "positive_id", "positive_score"])

    return pairs.mapInArrow(find, "id long, positive_id long, positive_score long")


def _negatives(pairs: DataFrame, k: int, least: int, most: int) -> DataFrame:
    """Each block's ``k`` best candidates of other labels in every positive's score window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, plain, anchors, columns, extremes in _blocks(batches):
            ids, found = plain["candidate_id"], []
            for anchor, own, label, positives in zip(anchors, plain["anchor_id"], plain["anchor_label"], value["anchor_positives"].to_pylist()):
                # The whole scores of a window; it is empty below a negative positive score.
                windows = [(p, -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in positives]
                windows = [(p, low, high) for p, low, high in windows if low <= high]

                floor, ceiling = min((low for _, low, _ in windows), default=1), max((high for *_, high in windows), default=0)

                def useful(score: np.ndarray, bitmap: np.ndarray, least: float, most: float) -> np.ndarray:
                    reached = (score >= floor - most) & (score <= ceiling - least)
                    if most - least > ceiling - floor:  # no score is sure to be in a window yet
                        return reached
                    left = np.flatnonzero(reached & bitmap)
                    score, wanted = score[left], np.zeros(len(left), dtype=bool)
                    for _, low, high in windows:
                        sure = score[(score >= low - least) & (score <= high - most)]
                        # k scores in the window, at these values or better, leave lesser ones no place
                        wanted |= (score >= max(low, _kth(sure, k) + least) - most) & (score <= high - least)
                    reached[:] = False
                    reached[left[wanted]] = True
                    return reached

                alive = (plain["candidate_label"] != label) & (ids != own)
                rows, score = scan(anchor, columns, extremes, alive, useful)
                for positive, low, high in windows:
                    there = np.flatnonzero((score >= low) & (score <= high))
                    best = there[_best(ids[rows[there]], score[there], k)]
                    found += [(own, positive["positive_id"], positive["positive_score"], ids[rows[i]], int(score[i])) for i in best]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return pairs.mapInArrow(find, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Per anchor and each of its best ``positives``, the best ``negatives`` in the score window.

    Both inputs are as from ``labelled_vectors``. A negative's score is from
    ``least_percent`` to ``most_percent`` of the positive's. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    n_anchors, n_vectors = anchors.count(), vectors.count()
    blocks = max(1, math.ceil(n_vectors / CANDIDATE_ROWS))
    shares = min(blocks, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = F.pmod("candidate_block", F.lit(shares)).cast("int")
    offered = checkpointed(_packed(vectors, n_vectors, CANDIDATE_ROWS, "candidate").withColumn("share", share))

    def met(asking: DataFrame, *more: str) -> DataFrame:
        """Every block of anchors beside every block of candidates.

        Anchors are copied once for each share of the candidate blocks. The
        copies are shuffled: before copying, anchors look small enough to broadcast.
        """
        asked = _packed(asking, n_anchors, ANCHOR_ROWS, "anchor", *more)
        return asked.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).hint("merge").join(offered, ["size", "share"])

    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    found = _positives(met(anchors), positives).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = checkpointed(found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives")))
    window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    near = _negatives(met(anchors.join(chosen, "id"), "positives"), negatives, least_percent, most_percent)
    return near.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
