"""Cutting a job into stages that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerlake.session import shared_dir


#: Lets a query remove its shuffle files when it ends; read when a DataFrame is made.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the cluster's shared checkpoint folder.

    The shuffle files that led to them are removed, so a job of several stages
    needs the disk of its largest stage, not of all.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows = rows.select("*")
    finally:
        spark.conf.set(CLEANUP, before)
    return rows.checkpoint(eager=True)
