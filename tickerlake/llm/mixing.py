"""Mixing sources to target weights with Pfair scheduling.

Each source's documents are cut into blocks. With whole-number weights that add
up to P, block k of a source of weight w is released at slot ``k * P / w``
(rounded down) and due at ``(k + 1) * P / w`` (rounded up). Filling every slot
with the released block that is due first keeps each source less than one block
from its exact share after every slot, however many sources and blocks there
are.

After P slots every source has exactly its share, so the schedule repeats. Only
one period is dealt, from the weights alone; the slot of any block then follows
by arithmetic, and documents find theirs by a join. The time to deal a period
grows with P times the number of sources, so pass small weights (7 and 3, not
7,000,001 and 3,000,000); a common divisor is taken out.

No document is dropped or repeated. When a source has no blocks left its slots
stay empty and the others keep their pace among themselves, so cutting the
mixture at any earlier slot gives the target weights. A NULL source is a source
of its own. Sources without a positive weight have no share; they follow after
all others, in equal parts. Rows that repeat an id are mixed like others; texts
are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

BLOCK_ROWS = 64
#: Power of a source's size that its default weight follows: 1 keeps the natural shares, 0 makes all equal.
FLATTENING = 0.7
#: Average default weight of a source: the steps in which shares differ.
RESOLUTION = 100
#: Blocks that one task writes out at a time.
CHUNK_BLOCKS = 100_000


def size_weights(documents: DataFrame, power: float = FLATTENING) -> DataFrame:
    """``source`` and a whole ``weight`` that follows its number of documents, flattened."""
    sizes = documents.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("size"))
    every = Window.partitionBy(F.lit(0))  # one row per source
    share = F.col("size") / F.avg("size").over(every)
    return sizes.select("source", F.greatest(F.round(share * RESOLUTION), F.lit(1)).cast("long").alias("weight"))


#: A source's block as the schedule sees it; the smallest of these is due first.
_BLOCK = """named_struct(
    'due', ((({block}) + 1) * period + {weight} - 1) div {weight}, 'number', {number},
    'release', (({block}) * period) div {weight}, 'block', {block}, 'weight', {weight})"""

#: Fills the slots of a period in turn. The state holds each source's next block and the blocks dealt so far.
_DEAL = f"""aggregate(sequence(0L, period - 1),
    named_struct('next', transform(weights, (w, i) -> {_BLOCK.format(block='0L', weight='w', number='i')}),
                 'dealt', CAST(array() AS ARRAY<STRUCT<number: INT, block: BIGINT>>)),
    (state, slot) -> transform(array(array_min(filter(state.next, b -> b.release <= slot))), first -> named_struct(
        'next', transform(state.next, b -> if(b.number = first.number, {_BLOCK.format(block='b.block + 1', weight='b.weight', number='b.number')}, b)),
        'dealt', concat(state.dealt, array(named_struct('number', first.number, 'block', first.block)))))[0],
    state -> state.dealt)"""


def period_slots(weights: DataFrame) -> DataFrame:
    """``source``, ``block``, ``slot``, ``weight`` and ``period`` of every block of one period.

    ``weights`` holds each source once with a positive whole ``weight``.
    """
    sources = F.array_sort(F.collect_list(F.struct(F.col("source").isNotNull().alias("named"), "source", F.col("weight").cast("long").alias("weight"))))
    divisor = "array_max(filter(sequence(1L, array_min(weights)), d -> forall(weights, w -> w % d = 0)))"
    row = weights.agg(sources.alias("sources")).where("size(sources) > 0").withColumn("weights", F.col("sources.weight"))
    row = row.withColumn("divisor", F.expr(divisor)).withColumn("weights", F.expr("transform(weights, w -> w div divisor)"))
    row = row.withColumn("period", F.expr("aggregate(weights, 0L, (total, w) -> total + w)"))
    dealt = row.select("sources", "weights", "period", F.posexplode(F.expr(_DEAL)).alias("slot", "dealt"))
    return dealt.select(F.get("sources", F.col("dealt.number"))["source"].alias("source"), "dealt.block", F.col("slot").cast("long").alias("slot"),
                        F.get("weights", F.col("dealt.number")).alias("weight"), "period")


def _scheduled(sources: DataFrame) -> DataFrame:
    """``source``, ``block`` and ``slot`` of every block of sources with a positive weight."""
    dealt = checkpointed(period_slots(sources))
    turns = dealt.where("block = 0").select(F.col("source").alias("_source"), F.col("weight").alias("_turns"), "period")
    blocks = sources.select("source", "blocks").join(turns, F.col("source").eqNullSafe(F.col("_source")))
    # A large source's blocks are written out by many tasks.
    chunks = blocks.select("source", "blocks", "_turns", "period", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / CHUNK_BLOCKS))).alias("_chunk"))
    first = F.col("_chunk") * CHUNK_BLOCKS
    blocks = chunks.repartition("source", "_chunk").select("source", "_turns", "period", F.explode(F.sequence(first, F.least(first + CHUNK_BLOCKS, "blocks") - 1)).alias("_block"))
    own = dealt.select(F.col("source").alias("_source"), "block", "slot")
    placed = blocks.join(own, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") % F.col("_turns") == F.col("block")))
    return placed.select("source", F.col("_block").alias("block"), (F.floor(F.col("_block") / F.col("_turns")) * F.col("period") + F.col("slot")).alias("slot"))


def block_slots(sources: DataFrame) -> DataFrame:
    """``source``, ``block`` and ``slot`` of every block, from each source's number of ``blocks`` and ``weight``."""
    known = checkpointed(sources.withColumn("shared", F.coalesce(F.col("weight") > 0, F.lit(False))))
    shared = checkpointed(_scheduled(known.where("shared")))
    after = shared.agg(F.coalesce(F.max("slot") + 1, F.lit(0))).first()[0]
    rest = known.where("NOT shared").withColumn("weight", F.lit(1))
    return shared.unionByName(_scheduled(rest).withColumn("slot", F.col("slot") + after))


def _ranked(documents: DataFrame, id_column: str) -> DataFrame:
    """Documents with ``_rank``: their place, from 0, in their source's order by hash.

    The hash range is cut into about the square root of the number of rows, so
    neither a window over one piece nor one over a source's pieces grows large.
    """
    pieces = max(1, math.isqrt(documents.count()))
    hashed = documents.withColumn("_hash", F.xxhash64(id_column))
    hashed = hashed.withColumn("_piece", F.floor((F.col("_hash") / 2.0**64 + 0.5) * pieces))
    sizes = hashed.groupBy("source", "_piece").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")
    starts = sizes.select(F.col("source").alias("_source"), F.col("_piece").alias("_start_piece"), before.alias("_start"))
    within = F.row_number().over(Window.partitionBy("source", "_piece").orderBy("_hash", id_column)) - 1
    ranked = hashed.withColumn("_within", within)
    joined = ranked.join(starts, ranked["source"].eqNullSafe(starts["_source"]) & (ranked["_piece"] == starts["_start_piece"]))
    return joined.withColumn("_rank", F.col("_start") + F.col("_within")).drop("_hash", "_piece", "_source", "_start_piece", "_start", "_within")


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Documents with ``mix_block``, ``mix_slot`` and ``mix_position``.

    Sorting by ``mix_position`` gives the mixture. ``weights`` holds ``source``
    and a whole ``weight``; sources without one come after all others.
    """
    sources = documents.groupBy("source").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    given = (weights if weights is not None else size_weights(documents)).select(F.col("source").alias("_source"), F.col("weight").cast("long").alias("weight"))
    known = sources.join(given, sources["source"].eqNullSafe(given["_source"]), "left").select("source", "blocks", "weight")
    slots = checkpointed(block_slots(known)).select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("slot").alias("mix_slot"))
    ranked = _ranked(documents, id_column).withColumn("mix_block", F.floor(F.col("_rank") / block_rows))
    placed = ranked.join(slots, ranked["source"].eqNullSafe(slots["_source"]) & (ranked["mix_block"] == slots["_block"]))
    return placed.withColumn("mix_position", F.col("mix_slot") * block_rows + F.col("_rank") % block_rows).drop("_source", "_block", "_rank")


def with_stored_position(documents: DataFrame) -> DataFrame:
    """The documents with ``position``: their place in the order in which they were written.

    Files are read by size, not in order, so the place comes from the number in
    the file's name and the row's place in the file. Rows that come from no file
    are numbered as they stand. Positions rise but leave gaps.
    """
    if not documents.inputFiles():
        return documents.withColumn("position", F.monotonically_increasing_id())
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return documents.withColumn("position", F.shiftleft(part, 33) + F.col("_metadata.row_index"))


def in_mixed_order(documents: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, sorted into the mixture's order."""
    mixed = mix_sources(documents.select(F.struct("*").alias("row"), "source", id_column), weights, id_column)
    return mixed.select("row", "mix_position").sort("mix_position").select("row.*")
