"""Exact top-k search by inner product, by narrowing score histograms.

Queries and candidates are packed into blocks and every pair of blocks is
scored as one matrix product. A pass counts each query's scores in bins; the
bin that holds its k-th best score is split again until it is one value wide.
A last pass keeps the scores at or above that value and breaks ties by the
smaller id. A block reports only its best k scores' bins, since the k-th best
overall is at least as good.

Components become ``floor(scale * x)``, so scores are exact integers. Vectors
that are NULL or hold a NULL or non-finite component take no part; vectors of
other lengths than a query's are not compared with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

SCALE = 64
QUERY_ROWS = 1_024
CANDIDATE_ROWS = 4_096
BINS = 1_024
_EXACT_DOUBLE = 2.0**53


def whole_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` of whole numbers, for vectors without gaps."""
    x = F.col(vector_column).cast("array<double>")
    sound = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.select(F.col(id_column).cast("long").alias("id"), x.alias("x"), sound.alias("sound")).where("sound AND id IS NOT NULL").select("id", F.transform("x", lambda v: F.floor(v * scale)).alias("vector"))


def _blocks(vectors: DataFrame, count: int, rows: int, name: str) -> DataFrame:
    """Vectors packed into blocks of about ``rows``; equal rows count once."""
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(count / rows))))
    packed = vectors.groupBy(F.size("vector").alias("size"), block.alias(f"{name}_block")).agg(F.array_sort(F.collect_set(F.struct("id", "vector"))).alias("rows"))
    return packed.select("size", f"{name}_block", F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))


def _matrix(batch: pa.RecordBatch, row: int, name: str) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column(f"{name}_ids")[row].values.to_numpy(zero_copy_only=False)
    flat = batch.column(f"{name}_vectors")[row].values
    return ids, (flat.to_numpy(zero_copy_only=False) if flat is not None else np.zeros(0, dtype=np.int64)).reshape(len(ids), -1)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; by doubles where these are exact."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if bound < _EXACT_DOUBLE:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def _counted(pairs: DataFrame, k: int, width: int) -> DataFrame:
    """Counts of each query's scores in bins of ``width`` within its range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, queries = _matrix(batch, row, "query")
                others, candidates = _matrix(batch, row, "candidate")
                low, bins = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("low", "bins"))
                place = (_scores(queries, candidates) - low[:, None]) // width
                most = int(bins.max(initial=1))
                place = np.where((place < 0) | (ids[:, None] == others[None, :]), most, place)
                place = np.minimum(place, most) + np.arange(len(ids))[:, None] * (most + 1)
                counts = np.bincount(place.ravel(), minlength=len(ids) * (most + 1)).reshape(len(ids), most + 1)[:, most - 1 :: -1] if most else np.zeros((len(ids), 0), dtype=np.int64)
                better = np.cumsum(counts, axis=1) - counts
                at, bin_ = np.nonzero((counts > 0) & (better < k))
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(low[at] + (most - 1 - bin_) * width), pa.array(counts[at, bin_])], ["id", "low", "n"])

    return pairs.mapInArrow(count, "id long, low long, n long").groupBy("id", "low").agg(F.sum("n").alias("n"))


def _kth_bin(counts: DataFrame, needed: Column) -> DataFrame:
    """Per query the bin that holds its k-th best score, or the last one."""
    best_first = Window.partitionBy("id").orderBy(F.desc("low"))
    running = counts.withColumn("above", F.sum("n").over(best_first) - F.col("n")).where(F.col("above") < needed)
    return running.groupBy("id").agg(F.min_by(F.struct("low", "above"), "low").alias("kth")).select("id", "kth.low", "kth.above")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best candidates: query_id, rank, vec_id, score.

    Both inputs hold ``id`` and ``vector`` as from ``whole_vectors``. A query is
    never its own candidate. With fewer candidates than ``k``, all are returned.
    """
    size = candidates.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))).first()
    n_queries, longest = queries.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))).first()
    reach = math.isqrt(int((size[1] or 0.0) * (longest or 0.0))) + 2  # no score is further from 0
    asked = _blocks(queries, n_queries, QUERY_ROWS, "query")
    offered = _blocks(candidates, size[0], CANDIDATE_ROWS, "candidate")
    # Each candidate block meets each query block once. Queries are copied for each slot and the copies
    # shuffled: before copying, queries look small enough to broadcast.
    spread = min(max(1, math.ceil(size[0] / CANDIDATE_ROWS)), int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    offered = offered.withColumn("slot", F.pmod("candidate_block", F.lit(spread)).cast("long"))

    def met(state: DataFrame | None, low: int, bins: int) -> DataFrame:
        blocks = asked
        if state is None:
            blocks = blocks.withColumn("low", F.transform("query_ids", lambda _: F.lit(low).cast("long"))).withColumn("bins", F.transform("query_ids", lambda _: F.lit(bins).cast("long")))
        else:
            block = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(n_queries / QUERY_ROWS)))).alias("query_block")
            told = state.groupBy(block).agg(F.map_from_entries(F.collect_list(F.struct("id", "low"))).alias("lows"))
            blocks = blocks.join(told, "query_block").withColumn("low", F.transform("query_ids", lambda i: F.coalesce(F.col("lows")[i], F.lit(reach)))).drop("lows")
            blocks = blocks.withColumn("bins", F.transform("query_ids", lambda _: F.lit(bins).cast("long")))
        return blocks.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<long>"))).hint("merge").join(offered, ["size", "slot"])

    width = 1 << max(0, math.ceil(math.log2((2 * reach + 1) / BINS)))  # halves evenly
    state = checkpointed(_kth_bin(_counted(met(None, -reach, BINS), k, width), F.lit(k)))
    while width > 1:
        finer = max(1, width // BINS)
        needed = state.select("id", F.col("above").alias("before"))
        counts = _counted(met(state, 0, width // finer), k, finer).join(needed, "id")
        state = _kth_bin(counts, F.lit(k) - F.col("before"))
        state = checkpointed(state.join(needed, "id").select("id", "low", (F.col("above") + F.col("before")).alias("above")))
        width = finer

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, queries_ = _matrix(batch, row, "query")
                others, candidates_ = _matrix(batch, row, "candidate")
                scores = _scores(queries_, candidates_)
                low = batch.column("low")[row].values.to_numpy(zero_copy_only=False)
                at, other = np.nonzero((scores >= low[:, None]) & (ids[:, None] != others[None, :]))
                found = scores[at, other]
                order = np.lexsort((others[other], -found, at))  # best k of the block: ties beyond them can't be among the best
                at, other, found = at[order], other[order], found[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at)
                best = rank < k
                yield pa.RecordBatch.from_arrays([pa.array(ids[at[best]]), pa.array(others[other[best]]), pa.array(found[best])], ["query_id", "vec_id", "score"])

    best = met(state, 0, 1).mapInArrow(keep, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
