"""Continuous load of landed vendor files with Structured Streaming.

Landed files are read as a file stream with the declared feed schema. Each
micro-batch goes through the same steps as a batch load
(:func:`tickerlake.operators.feed.prepare_price_batch`, then the
insert-if-absent append of :func:`tickerlake.plans.ingestion.insert_prices`),
so a bar key is stored once whether it was stored before the stream
started or by an earlier micro-batch.

No streaming state or watermark is kept: the stored table itself is the
record of what was loaded, so late bars are accepted whenever they land.
Restarts resume from the checkpoint's offsets. A micro-batch that is
replayed after a failure appends nothing it already committed, because its
anti-join sees the rows of the earlier attempt.

A file that lacks a declared column, or names another one, is set aside whole:
it is listed in ``rejected_files``, none of its bars is stored, and the stream
goes on. Its bars are stored from the next sound file that has them. CSV files
carry no names in their lines, so there a wrong header stops the stream instead.

Files must land in arrival order (a file never carries bars that arrived
before those of a file processed earlier); within a micro-batch the first
arrival by (fetched_at, source_file, line_no) wins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators import feed as feed_ops
from tickerlake.plans.ingestion import insert_prices, set_aside
from tickerlake.schemas import PRICE_FEED
from tickerlake.sinks.warehouse import Warehouse, load_time
from tickerlake.sources.feed import incomplete_files, with_absence_marks


def landed_feed_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed files under ``landing`` as a stream, bound by column name.

    ``landed_file`` is the row's file. A JSON row also has ``unknown_columns``.
    """
    reader = spark.readStream.option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = F.col("_metadata.file_path").alias("landed_file")
    if fmt == "json":
        names = F.json_object_keys("value")
        lines = reader.text(landing).select(
            path, F.array_except(names, F.lit(PRICE_FEED.fieldNames())).alias("unknown_columns"),
            F.from_json("value", PRICE_FEED, {"mode": "FAILFAST"}).alias("bar"))
        return lines.select("bar.*", "landed_file", "unknown_columns")
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    schema = with_absence_marks() if fmt == "parquet" else PRICE_FEED
    return reader.schema(schema).format(fmt).load(landing).select("*", path)


def damaged_files(rows: DataFrame) -> DataFrame:
    """(file, missing_column, detail) of the arrived files whose columns are not the declared ones."""
    if "unknown_columns" in rows.columns:
        # Writers leave NULL fields out, so only a name that should not be there tells of a renamed column.
        named = F.explode(F.transform("unknown_columns", lambda name: F.concat(F.lit("has an undeclared column "), name)))
        return rows.select(F.col("landed_file").alias("file"), F.lit(None).cast("string").alias("missing_column"),
                           named.alias("detail")).distinct()
    return incomplete_files(rows).withColumn("detail", F.concat(F.lit("no column "), F.col("missing_column")))


def sound_rows(spark: SparkSession, house: Warehouse, rows: DataFrame) -> DataFrame:
    """The arrived rows without those of damaged files, which are listed in ``rejected_files``."""
    damaged = set_aside(spark, house, damaged_files(rows))
    if damaged.isEmpty():
        return rows
    return rows.join(damaged.select(F.col("file").alias("landed_file")).distinct(), on="landed_file", how="left_anti")


def start_price_stream(spark: SparkSession, house: Warehouse, landing: str, watchlist: DataFrame,
                       as_of: _dt.date, months: int, checkpoint: str, fmt: str = "parquet",
                       available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous load; ``available_now`` stops once caught up."""
    since = spark.range(1).select(feed_ops.lookback_start(as_of, months)).first()[0]

    def load_batch(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        batch = feed_ops.prepare_price_batch(sound_rows(session, house, rows), watchlist, as_of, months)
        insert_prices(session, house, batch, since, load_time())

    writer = (
        landed_feed_stream(spark, landing, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("price_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
