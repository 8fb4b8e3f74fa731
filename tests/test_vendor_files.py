"""Loading the vendor's own files: header layouts, unusable files, arrival times;
and the check of every landed file's columns in batch and stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from market import AS_OF, FETCH, bars, load, new_house
from tickerlake.plans import ingestion
from tickerlake.session import fresh_dir
from tickerlake.sources.feed import FeedSchemaError, scan_price_files
from tickerlake.sources.vendor_files import UnusableFile, vendor_bars
from tickerlake.streaming.ingest import start_price_stream


def test_columns_are_bound_by_name_in_any_order():
    text = "Volume,Close,Date,Adj Close,Low,High,Open\n100,4,2026-07-01,,2,5,3\n,,2026-07-02 00:00:00+02:00,,,,\n"
    assert list(vendor_bars(text, "AAA.XC")) == [
        (1, "AAA.XC", "2026-07-01", 3.0, 5.0, 2.0, 4.0, None, 100.0),
        (2, "AAA.XC", "2026-07-02 00:00:00+02:00", None, None, None, None, None, None)]


@pytest.mark.parametrize("levels", [
    "Price,Close,Open,High,Low,Volume,Volume,Low,High,Open,Close\nTicker,A,A,A,A,A,B,B,B,B,B\nDate,,,,,,,,,,\n",
    "Ticker,A,A,A,A,A,B,B,B,B,B\nPrice,Close,Open,High,Low,Volume,Volume,Low,High,Open,Close\nDate,,,,,,,,,,\n",
    ",Close|A,Open|A,High|A,Low|A,Volume|A,Volume|B,Low|B,High|B,Open|B,Close|B\n",
])
def test_two_level_headers_give_one_row_per_ticker(levels):
    text = levels + "2026-07-01,4,3,5,2,100,200,12,15,13,14\n2026-07-02,,,,,,300,1,2,1.5,1\n"
    assert list(vendor_bars(text, "batch")) == [
        (1, "A", "2026-07-01", 3.0, 5.0, 2.0, 4.0, None, 100.0),
        (1, "B", "2026-07-01", 13.0, 15.0, 12.0, 14.0, None, 200.0),
        (2, "B", "2026-07-02", 1.5, 2.0, 1.0, 1.0, None, 300.0)]


@pytest.mark.parametrize("text, column", [
    ("Date,Open,High,Low,Last,Volume\n2026-07-01,1,1,1,1,1\n", "close"),
    ("Open,High,Low,Close,Volume\n1,1,1,1,1\n", "date_text"),
    ("Price,Close,Open,High,Low,Volume,Close\nTicker,A,A,A,A,A,B\nDate,,,,,,\n2026-07-01,1,1,1,1,1,1\n", "open"),
    ("", "date_text"),
    ("Date,Open,High,Low,Close,Volume\n2026-07-01,1,1,1,one,1\n", None),
])
def test_unusable_files_say_why(text, column):
    with pytest.raises(UnusableFile) as why:
        list(vendor_bars(text, "A"))
    assert why.value.missing_column == column


def write(folder, path, text):
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as out:
        out.write(text)


def test_a_folder_of_mixed_layouts_is_loaded_and_damaged_files_are_listed(spark, tables):
    folder = fresh_dir(spark, "test-vendor")
    write(folder, "run=1/BBB.XC.csv", "Close,Open,High,Low,Volume,Date\n4,3,5,2,100,2026-07-02\n")
    # The ticker's first letters hold characters that Spark encodes in paths.
    write(folder, "run 2+/batch.csv", "Price,Close,Open,High,Low,Volume,Close,Open,High,Low,Volume\n"
          "Ticker,BBB.XC,BBB.XC,BBB.XC,BBB.XC,BBB.XC,CCC.XC,CCC.XC,CCC.XC,CCC.XC,CCC.XC\n"
          "Date,,,,,,,,,,\n2026-07-02,9,9,9,9,9,8,8,8,8,8\n")
    write(folder, "run=3/BBB.XC.csv", "Last,Open,High,Low,Volume,Date\n4,3,5,2,100,2026-07-03\n")
    arrivals = spark.createDataFrame(
        [("run=1/BBB.XC.csv", "BBB.XC", FETCH + dt.timedelta(days=1), "/l/1/BBB.XC.csv"),
         ("run 2+/batch.csv", "BBB.XC", FETCH, "/l/2/BBB.XC.csv")],
        "file string, ticker string, fetched_at timestamp, source_file string")
    house = new_house(spark, tables)
    report = ingestion.load_vendor_files(spark, house, folder, tables["watchlist"], AS_OF, 6, "NMX", arrivals)
    # BBB.XC landed first in the batch file; CCC.XC has no arrival and takes the file's time.
    added = {(r.ticker, str(r.price_date), float(r.close)) for r in report.new_prices.collect()}
    assert added == {("BBB.XC", "2026-07-02", 9.0), ("CCC.XC", "2026-07-02", 8.0)}
    listed = [(r.file, r.missing_column) for r in house.read(spark, "rejected_files").collect()]
    assert listed == [("run=3/BBB.XC.csv", "close")]
    again = ingestion.load_vendor_files(spark, house, folder, tables["watchlist"], AS_OF, 6, "NMX", arrivals)
    assert again.new_prices.count() == 0 and house.read(spark, "rejected_files").count() == 1


def test_landed_tickers_come_from_the_list_of_contents(spark, tables, monkeypatch):
    folder = fresh_dir(spark, "test-vendor-contents")
    # Made up for the test: two files of one ticker with a repeated line, a damaged file and one without bars.
    line = "2026-07-02,3,5,2,4,100\n"
    for path, text in (("1/AAA.XC.csv", line * 3), ("2/AAA.XC.csv", line), ("1/BBB.XC.csv", "2026-07-02,3,5,2,x,1\n"), ("1/CCC.XC.csv", "")):
        write(folder, path, "Date,Open,High,Low,Close,Volume\n" + text)
    asked, missing_tickers = [], ingestion.missing_tickers
    monkeypatch.setattr(ingestion, "missing_tickers", lambda watchlist, feed: asked.append(feed) or missing_tickers(watchlist, feed))
    house = new_house(spark, {**tables, "daily_prices": tables["daily_prices"].limit(0)})
    report = ingestion.load_vendor_files(spark, house, folder, tables["watchlist"], AS_OF, 6, "NMX")
    # One row per file and ticker, not one per bar.
    assert [r.ticker for r in asked[0].collect()] == ["AAA.XC", "AAA.XC"]
    assert {r.ticker for r in report.missing.collect()} == {"BBB.XC", "CCC.XC"} and report.new_prices.count() == 1
    assert {r.file for r in house.read(spark, "rejected_files").collect()} == {"1/BBB.XC.csv"}


def test_a_parquet_file_without_close_is_noticed_beside_complete_ones(spark, tables):
    folder = fresh_dir(spark, "test-incomplete")
    tables["price_feed"].write.parquet(f"{folder}/a")
    tables["price_feed"].drop("close").write.parquet(f"{folder}/b")
    with pytest.raises(FeedSchemaError, match="/b/.*lacks the column close"):
        scan_price_files(spark, f"{folder}/*")
    assert scan_price_files(spark, f"{folder}/a").count() == tables["price_feed"].count()


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_the_stream_sets_damaged_files_aside_and_goes_on(spark, tables, fmt):
    feed = tables["price_feed"]
    damaged, sound = feed.where("fetch_id = 1"), feed.where("fetch_id <> 1")
    landing, checkpoint = fresh_dir(spark, "test-damaged"), fresh_dir(spark, "test-checkpoint")
    house = new_house(spark, tables, names=("daily_prices",))
    drops = [damaged.withColumnRenamed("close", "last_price"), sound.where(F.col("fetched_at") <= F.lit(FETCH)),
             sound.where(F.col("fetched_at") > F.lit(FETCH))]
    for i, drop in enumerate(drops):
        drop.coalesce(1).write.format(fmt).save(f"{landing}/drop-{i}")
        if i:  # the damaged file arrives together with a sound one
            start_price_stream(spark, house, f"{landing}/*", tables["watchlist"], AS_OF, 6, checkpoint, fmt,
                               available_now=True).awaitTermination()
    other = new_house(spark, tables, names=("daily_prices",))
    load(spark, other, {**tables, "price_feed": sound})
    assert bars(spark, house) == bars(spark, other)
    listed = house.read(spark, "rejected_files").collect()
    assert len(listed) == 1 and "drop-0" in listed[0].file
    assert listed[0].missing_column == ("close" if fmt == "parquet" else None)
