"""The vendor's own text files, each read by its own header.

A file holds the daily bars of one ticker, whose name is the file's, or of
several tickers under a two-level header that names field and ticker. Header
spellings and column order vary from file to file, so no schema can be
declared for a folder: every file is read whole by one task, which binds its
columns by name. A file is one fetch (some months of daily bars), so it is
small however many of them have landed.

A file that lacks a bar column, or holds text where a number belongs, gives
no bar at all but one row that says what is wrong with it.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.feed import HEADER_ALIASES, header_key, second_level
from tickerlake.schemas import PRICE_FEED

VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
REQUIRED = ["open", "high", "low", "close", "volume"]
DATED = re.compile(r"\s*\d{4}-\d{2}-\d{2}")
MISSING_NUMBERS = {"", "nan", "null", "none"}
# Bars of small files are handed on together, about so many at a time.
BATCH_BARS = 10_000

_PARSED = pa.schema([
    ("file", pa.string()), ("landed_at", pa.timestamp("us", "UTC")), ("missing_column", pa.string()), ("detail", pa.string()),
    ("line_no", pa.int32()), ("ticker", pa.string()), ("date_text", pa.string()), *[(v, pa.float64()) for v in VALUES]])
_PARSED_DDL = ("file string, landed_at timestamp, missing_column string, detail string, line_no int, ticker string, "
               "date_text string, " + ", ".join(f"{v} double" for v in VALUES))


class UnusableFile(ValueError):
    """A vendor file whose bars can't be taken; names the missing column where that is why."""

    def __init__(self, detail: str, missing_column: str | None = None):
        super().__init__(detail)
        self.missing_column = missing_column


def _bind_columns(header: list[list[str]], file_ticker: str) -> tuple[int, dict[str, dict[str, int]]]:
    """Place of the date column, and per ticker the place of each bar column."""
    # The row that names the most known fields; in a two-level header the other one names tickers.
    known = [[HEADER_ALIASES.get(header_key(label)) for label in row] for row in header]
    fields = max(range(len(header)), key=lambda i: sum(m in VALUES for m in known[i]), default=None)
    if fields is None:
        raise UnusableFile("no header", "date_text")
    places: dict[str, dict[str, int]] = {}
    for at, meaning in enumerate(known[fields]):
        if meaning in VALUES:
            labels = [row[at].strip() for i, row in enumerate(header) if i != fields and at < len(row)]
            ticker = next(filter(None, labels), None) or second_level(header[fields][at]) or file_ticker
            places.setdefault(ticker, {}).setdefault(meaning, at)
    # A date index may be written without a label.
    dated = [at for row in known for at, meaning in enumerate(row) if meaning == "date_text"]
    dated += [at for at, label in enumerate(header[fields]) if not label.strip()]
    if not dated:
        raise UnusableFile("no date column", "date_text")
    for ticker, own in places.items() or [(file_ticker, {})]:
        for column in REQUIRED:
            if column not in own:
                raise UnusableFile(f"no column {column} for {ticker}", column)
    return dated[0], places


def _number(text: str, line: int) -> float | None:
    if not text:
        return None
    try:
        value = float(text)
    except ValueError:
        if text.strip().lower() in MISSING_NUMBERS:
            return None
        raise UnusableFile(f"line {line}: {text[:40]!r} is not a number") from None
    return value if value == value else None


def vendor_bars(text: str, file_ticker: str) -> Iterator[tuple]:
    """(line_no, ticker, date_text, values...) of a file, lines counted from the first bar.

    In a file of several tickers, a ticker without any value on a line has no
    bar that day. In a file of one, each line is a bar, empty or not.
    """
    rows = [row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"))) if any(cell.strip() for cell in row)]
    first = next((i for i, row in enumerate(rows) if any(DATED.match(cell) for cell in row)), len(rows))
    date_at, places = _bind_columns(rows[:first], file_ticker)
    width = max(map(len, rows[:first]))
    bound = [(ticker, [own.get(v) for v in VALUES]) for ticker, own in places.items()]
    for line, row in enumerate(rows[first:], start=1):
        if len(row) < width:
            row = row + [""] * (width - len(row))
        date_text = row[date_at].strip()
        for ticker, own in bound:
            values = [None if at is None else _number(row[at], line) for at in own]
            if len(bound) == 1 or any(v is not None for v in values):
                yield (line, ticker, date_text, *values)


def _as_batch(bars: list[tuple]) -> pa.RecordBatch:
    columns = zip(*bars) if bars else [[] for _ in _PARSED]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARSED)], schema=_PARSED)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for batch in batches:
        files, landed, texts = batch.columns
        for file, landed_at, text in zip(files.to_pylist(), landed.cast(pa.int64()).to_pylist(), texts):
            text = text.as_py()
            ticker = re.sub(r"\.csv$", "", file.rsplit("/", 1)[-1])
            try:
                found += [(file, landed_at, None, None, *bar) for bar in vendor_bars(text or "", ticker)]
            except UnusableFile as why:
                found.append((file, landed_at, why.missing_column, str(why), *[None] * (len(_PARSED) - 4)))
            if len(found) >= BATCH_BARS:
                yield _as_batch(found)
                found = []
    yield _as_batch(found)


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as Spark names it in file paths, with scheme and final slash."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toUri().toString().replace(":///", ":/").rstrip("/") + "/"


def read_vendor_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every bar of the files under ``folder``, and a row with a ``detail`` per unusable file.

    ``file`` is the path below the folder. Prices stay the vendor's floats.
    """
    path = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    below = F.substr(path, F.lit(len(_qualified(spark, folder)) + 1))
    texts = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    # Paths come URL-encoded, but with plus signs as they are.
    named = texts.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file"),
                         F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    return named.mapInArrow(_parse_files, _PARSED_DDL)


def as_feed(bars: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """Vendor bars in the columns of the landed feed.

    ``arrivals`` (file, ticker, fetched_at, source_file) tells when each
    ticker of a file was fetched. Without it, or for files that it leaves out,
    the file's own time and path count.
    """
    if arrivals is None:
        told = bars.withColumns({"fetched_at": F.col("landed_at"), "source_file": F.col("file")})
    else:
        known = arrivals.groupBy("file", "ticker").agg(F.min(F.struct("fetched_at", "source_file")).alias("_arrival"))
        told = bars.join(known, on=["file", "ticker"], how="left").withColumns({
            "fetched_at": F.coalesce("_arrival.fetched_at", "landed_at"),
            "source_file": F.coalesce("_arrival.source_file", "file")})
    return told.withColumn("fetch_id", F.lit(None).cast("bigint")).select(*PRICE_FEED.fieldNames())
