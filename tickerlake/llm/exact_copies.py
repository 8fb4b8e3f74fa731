"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every input partition becomes a run: its texts' digests in order, equal ones
folded into one entry with the id that stays and the number of copies. The
runs are numbered, and the numbers read as digits. In each round the runs that
differ in one digit exchange slices and merge them, several at a time, folding
equal digests again; that digit then tells which slice of all digests a run
holds. After the last round each digest lies in one run, with the id that
stays among all its copies.

A text with any number of copies is one entry per run from the start, so no
task ever sees more entries of it than runs that meet there. The outcome goes
back to the documents by run and digest, which again keeps copies apart.

Texts are equal when their SHA-256 digests and byte lengths are; only digests
are shuffled, so very long texts cost no more than short ones. NULL counts as
an empty text, and all empty texts are copies of each other. A NULL id comes
before all others. Rows that repeat an id and its text are copies like any
others, and where they hold the id that stays, each is marked as kept. An
empty table gives an empty result. Other columns take no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

# Runs that meet in one merge, at most.
MERGE_WAYS = 16

_ENTRY = "run int, digest binary, bytes long, keep_id long, group_size long"
_NO_ID = -(2**63)


def _folded(table: pa.Table, keep_largest: bool) -> pa.Table:
    """Neighbouring entries of one text as a single one; the table is sorted by digest."""
    digest, size = table["digest"].combine_chunks(), table["bytes"].to_numpy()
    changes = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False) | (size[1:] != size[:-1])
    first = np.concatenate(([0], np.flatnonzero(changes) + 1))
    best = (np.maximum if keep_largest else np.minimum).reduceat(table["keep_id"].to_numpy(), first)
    count = np.add.reduceat(table["group_size"].to_numpy(), first)
    kept = table.select(["run", "digest", "bytes"]).take(pa.array(first))
    return kept.append_column("keep_id", pa.array(best)).append_column("group_size", pa.array(count))


def _merged(entries: DataFrame, keep_largest: bool) -> DataFrame:
    """Sorted runs with one entry per text; each partition of ``entries`` holds whole runs' slices."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_entry = None  # the last entry may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_arrays(batch.columns, names=batch.schema.names)  # columns nullable, as in the open entry
                table = _folded(table if open_entry is None else pa.concat_tables([open_entry, table]), keep_largest)
                open_entry = table.slice(table.num_rows - 1)
                yield from table.slice(0, table.num_rows - 1).to_batches()
        if open_entry is not None:
            yield from open_entry.to_batches()

    return entries.sortWithinPartitions("run", "digest", "bytes").mapInArrow(fold, _ENTRY)


def _digit(number: Column, place: int, ways: int) -> Column:
    return F.pmod(F.floor(number / F.lit(ways**place)), F.lit(ways)).cast("int")


def mark_exact_copies(documents: DataFrame, keep: str = "smallest", text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per document the id that stays of its group of equal texts.

    ``keep`` names the id that stays, the ``smallest`` or the ``largest``.
    Returns the id column, keep_id, group_size, kept and text_sha256.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    text = F.coalesce(F.col(text_column), F.lit(""))
    wanted = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(max(wanted, 2), MERGE_WAYS)))
    ways = max(2, math.ceil(wanted ** (1 / rounds)))
    runs = ways**rounds

    digests = checkpointed(documents.select(
        F.col(id_column).cast("long").alias("_id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("bytes"),
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run")))
    own = digests.select("run", "digest", "bytes", F.coalesce("_id", F.lit(_NO_ID)).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    local = checkpointed(_merged(own, largest))

    merged = local
    slice_of = F.pmod(F.xxhash64("digest"), F.lit(runs))
    for place in range(rounds):
        moved = F.col("run") + (_digit(slice_of, place, ways) - _digit(F.col("run"), place, ways)) * ways**place
        merged = _merged(merged.withColumn("run", moved.cast("int")).repartitionById(runs, F.col("run")), largest)

    # Texts without copies need no answer: their own row tells everything.
    repeated = merged.where("group_size > 1").select("digest", "bytes", "keep_id", "group_size")
    answers = local.select("run", "digest", "bytes").join(repeated, ["digest", "bytes"])
    told = digests.join(answers, ["run", "digest", "bytes"], "left")
    stays = F.when(F.col("group_size").isNull(), F.col("_id")).when(F.col("keep_id") != _NO_ID, F.col("keep_id"))
    return told.select(
        F.col("_id").alias(id_column), stays.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(stays).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
