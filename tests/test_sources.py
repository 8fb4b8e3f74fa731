"""Reading landed files: declared schema, columns bound by name, and
rejection of files whose header does not match."""

import datetime as dt
import os

import pytest

from tickerlake.schemas import PRICE_FEED
from tickerlake.session import fresh_dir
from tickerlake.sources.feed import FeedSchemaError, scan_price_files

HEADER = "fetch_id,source_file,line_no,ticker,fetched_at,date_text,open,high,low,close,adj_close,volume"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join(lines) + "\n")


def test_csv_with_declared_header_keeps_nan(spark):
    folder = fresh_dir(spark, "test-csv")
    _write(folder, "a.csv", [HEADER, "1,/l/A.csv,1,A,2026-07-01 18:30:00,2026-07-02,1.5,2.0,1.0,NaN,,100"])
    row = scan_price_files(spark, folder, "csv").first()
    assert row.open == 1.5 and row.close != row.close and row.adj_close is None
    assert row.fetched_at == dt.datetime(2026, 7, 1, 18, 30)


def test_csv_with_reordered_header_fails_instead_of_swapping(spark):
    folder = fresh_dir(spark, "test-csv-reordered")
    reordered = "ticker,fetch_id,source_file,line_no,fetched_at,date_text,close,open,high,low,adj_close,volume"
    _write(folder, "b.csv", [reordered, "B,2,/l/B.csv,1,2026-07-01 18:30:00,2026-07-02,3.0,2.5,3.5,2.0,,7"])
    with pytest.raises(Exception):
        scan_price_files(spark, folder, "csv").collect()


def test_csv_with_unknown_header_fails(spark):
    folder = fresh_dir(spark, "test-csv-bad")
    _write(folder, "a.csv", [HEADER.replace("close,adj_close", "Close,AdjClose"),
                             "1,/l/A.csv,1,A,2026-07-01 18:30:00,2026-07-02,1,2,1,1,,1"])
    with pytest.raises(Exception):
        scan_price_files(spark, folder, "csv").collect()


def test_parquet_with_renamed_column_is_rejected(spark):
    folder = fresh_dir(spark, "test-parquet-bad")
    good = spark.createDataFrame([(1, "/l/A.csv", 1, "A", dt.datetime(2026, 7, 1), "2026-07-02",
                                   1.0, 1.0, 1.0, 1.0, None, 1.0)], PRICE_FEED)
    good.write.parquet(os.path.join(folder, "good"))
    assert scan_price_files(spark, os.path.join(folder, "good")).count() == 1
    good.withColumnRenamed("adj_close", "adjusted_close").write.parquet(os.path.join(folder, "mixed", "b"))
    good.write.parquet(os.path.join(folder, "mixed", "a"))
    with pytest.raises(FeedSchemaError):
        scan_price_files(spark, os.path.join(folder, "mixed", "*"))


def test_json_with_renamed_column_is_rejected(spark):
    folder = fresh_dir(spark, "json-feed")
    spark.range(2).selectExpr("id AS fetch_id", "'A' AS ticker", "1.5 AS closing").write.json(folder)
    with pytest.raises(FeedSchemaError, match="closing"):
        scan_price_files(spark, folder, "json")
