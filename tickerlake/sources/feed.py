"""Landed feed files with named columns.

Columns are always bound by name with the declared schema. A file whose
header does not match is rejected instead of being read by position, which
would silently swap, say, open and close. A column that one file lacks is
noticed even where its neighbours have it (:func:`with_absence_marks`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import PRICE_FEED


class FeedSchemaError(ValueError):
    """A landed file's columns do not match the declared feed schema."""


# Column metadata that gives a Parquet column its value in files that lack it.
_ABSENT_VALUE = "EXISTS_DEFAULT"
# A value per type that no feed holds; it marks a column as absent from the row's file.
_MARKS = {
    T.LongType(): "-9223372036854775808L",
    T.IntegerType(): "CAST(-2147483648 AS INT)",
    T.DoubleType(): "CAST('-1.7976931348623157E308' AS DOUBLE)",
    T.StringType(): "'\\u0001absent'",
    T.TimestampType(): "TIMESTAMP '0001-01-01 00:00:00'",
}


def with_absence_marks(schema: T.StructType = PRICE_FEED) -> T.StructType:
    """The schema for reading Parquet files so that absent columns can be told from NULLs.

    A file that lacks a declared column would otherwise show NULLs there, and
    a renamed ``close`` would be stored as a bar without a price.
    """
    return T.StructType([T.StructField(f.name, f.dataType, True, {_ABSENT_VALUE: _MARKS[f.dataType]}) for f in schema])


def absent_columns(schema: T.StructType = PRICE_FEED) -> Column:
    """Names of the columns that the row's file lacks; the rows were read with absence marks."""
    return F.array_compact(F.array(*[
        F.when(F.col(f.name) == F.expr(_MARKS[f.dataType]), F.lit(f.name)) for f in schema]))


def any_column_absent(schema: T.StructType = PRICE_FEED) -> Column:
    """Whether the row's file lacks a column.

    Each comparison reaches the Parquet scan, where the statistics of complete
    files rule it out, so looking for damaged files reads little of the others.
    """
    return reduce(Column.__or__, [F.col(f.name).eqNullSafe(F.expr(_MARKS[f.dataType])) for f in schema])


def incomplete_files(marked: DataFrame, file_column: str = "landed_file") -> DataFrame:
    """(file, missing_column) for every column that a file of ``marked`` rows lacks."""
    return marked.where(any_column_absent()).select(
        F.col(file_column).alias("file"), F.explode(absent_columns()).alias("missing_column")).distinct()


def _check_parquet_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    # mergeSchema reads every footer in a distributed job; any file with a
    # renamed, extra or retyped column shows up in the merged schema.
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    declared = {f.name: f.dataType for f in schema.fields}
    actual = {f.name: f.dataType for f in found.fields}
    if set(actual) != set(declared):
        raise FeedSchemaError(
            f"columns {sorted(actual)} of {path} do not match {sorted(declared)}"
        )
    retyped = [n for n, t in actual.items() if t != declared[n]
               and not (isinstance(t, T.TimestampNTZType) and isinstance(declared[n], T.TimestampType))]
    if retyped:
        raise FeedSchemaError(f"columns {retyped} of {path} have unexpected types")
    if schema == PRICE_FEED:
        marked = spark.read.schema(with_absence_marks()).parquet(path).select("*", F.col("_metadata.file_path").alias("landed_file"))
        damaged = incomplete_files(marked).limit(10).collect()
        if damaged:
            raise FeedSchemaError("; ".join(f"{r.file} lacks the column {r.missing_column}" for r in damaged))


def _check_json_names(spark: SparkSession, path: str, schema: T.StructType) -> None:
    # Writers leave NULL fields out, so a line may lack a name but never has another one.
    names = spark.read.text(path).select(F.explode(F.json_object_keys("value")).alias("name")).distinct()
    unknown = [r.name for r in names.where(~F.col("name").isin(schema.fieldNames())).limit(10).collect()]
    if unknown:
        raise FeedSchemaError(f"{path} has columns {sorted(unknown)} that are not declared")


def scan_price_files(spark: SparkSession, path: str, fmt: str = "parquet",
                     schema: T.StructType = PRICE_FEED) -> DataFrame:
    """Read landed feed files with a declared schema, binding by column name.

    Parquet files are bound by column name and each one is checked for all
    declared columns.
    CSV files carry no names inside the data, so each file's header is
    validated against the declared columns (``enforceSchema=false``): a
    file with renamed or reordered columns fails the read instead of being
    bound by position, and malformed lines fail it too. NaN stays NaN;
    nothing is filtered, cast or renamed.
    """
    if fmt == "parquet":
        _check_parquet_columns(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .option("nanValue", "NaN")
            .csv(path)
        )
    if fmt == "json":
        _check_json_names(spark, path, schema)
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported feed format {fmt!r}")
