"""Quality rules and an n-gram likelihood ratio that decide which documents stay.

Two multinomials over hashed character n-grams are counted: one over a
bounded sample of trusted documents, one over the whole raw corpus. A
document's score is the mean log ratio of the two over its n-grams. Text of
the trusted kind scores about 0, unlike text scores below, and every
document under a fixed threshold is rejected. Short texts and texts that
repeat themselves are rejected by rule.

NULL and empty texts have no words and are rejected. Without trusted
documents every ratio is 0, so only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.texts import SPACES, Texts, Words, hash_ranges, mix, separators, shingles, slices, split_words

GRAM_BYTES = 3
BUCKETS = 1 << 16
#: Trusted documents that the target multinomial is counted over, at most.
TRUSTED_ROWS = 20_000
#: Weight, in n-grams, of the raw corpus as a prior of the target multinomial.
PRIOR_GRAMS = 65_536.0
MIN_LOG_RATIO = -0.45
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5

_SYMBOLS = separators(b"#*$%&|<>")
_NEWLINE = separators(b"\n")

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"


def _gram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every n-gram of a slice."""
    n = len(texts.data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), texts.ends - texts.starts)
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM_BYTES):
        packed |= texts.data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    buckets = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = text[:n] == text[GRAM_BYTES - 1 :]
    return buckets[inside].astype(np.int64), text[:n][inside]


def gram_weights(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id") -> np.ndarray:
    """Log ratio of target to raw probability of each n-gram bucket.

    ``trusted`` holds the ids of trusted documents; the ``TRUSTED_ROWS`` with
    the smallest hash are used. The raw counts cover every document. What
    comes back to the driver is one row per bucket.
    """
    ids = trusted.select(F.col(id_column).alias("_id")).where("_id IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(TRUSTED_ROWS).withColumn("_trusted", F.lit(True))
    flagged = documents.select(F.col(id_column).alias("_id"), "text").join(F.broadcast(ids), "_id", "left").select("text", F.coalesce("_trusted", F.lit(False)).alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            is_trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for texts in slices(batch.column("text")):
                buckets, text = _gram_buckets(texts)
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[is_trusted[texts.first + text]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    counted = flagged.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counted:
        raw[bucket], target[bucket] = r, t
    share = raw / max(raw.sum(), 1.0)
    weights = np.zeros(BUCKETS)
    seen = raw > 0
    weights[seen] = np.log((target[seen] + PRIOR_GRAMS * share[seen]) / (target.sum() + PRIOR_GRAMS)) - np.log(share[seen])
    return weights


def _repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the words that lie in a window found at least twice in it."""
    windows, first = shingles(hashes, words, REPEAT_WORDS)
    keys = mix(windows + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, first[twice], 1)
    np.add.at(change, first[twice] + REPEAT_WORDS, -1)
    covered = np.cumsum(change)[:-1] > 0
    return np.bincount(words.text[covered], minlength=len(words.bounds) - 1)


def _duplicate_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    lines = split_words(texts, _NEWLINE)
    letters = np.concatenate(([0], np.cumsum(~SPACES[texts.data])))
    filled = letters[lines.end] > letters[lines.start]
    text = lines.text[filled]
    keys = mix(hash_ranges(texts.data, lines.start[filled], lines.end[filled]) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, one_each = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[one_each], minlength=len(texts))


def measure(column: pa.Array, weights: np.ndarray) -> list[np.ndarray]:
    """The columns of ``METRICS`` for a column of texts."""
    found = []
    for texts in slices(column):
        words = split_words(texts)
        hashes = hash_ranges(texts.data, words.start, words.end)
        n_words, repeated = words.counts, _repeated_words(hashes, words)
        buckets, text = _gram_buckets(texts)
        ratio = np.bincount(text, weights[buckets], minlength=len(texts)) / np.maximum(np.bincount(text, minlength=len(texts)), 1)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        chars = texts.per_text(~SPACES[texts.data] & ((texts.data & 0xC0) != 0x80))
        found.append([n_words, chars, texts.per_text(_SYMBOLS[texts.data]), _duplicate_lines(texts), repeated, failed, ~failed & (ratio >= MIN_LOG_RATIO), ratio])
    if not found:
        return [np.zeros(0, dtype=t) for t in [np.int64] * 5 + [bool] * 2 + [np.float64]]
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def quality_metrics(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, the counts behind the rules and the verdict."""
    weights = gram_weights(documents, trusted, id_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, measure(batch.column(1), weights))], [id_column, *(c.split()[0] for c in METRICS.split(", "))])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, "text").mapInArrow(score, f"{id_column} {kind}, {METRICS}")


def keep_good_documents(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that pass, whole and with their own columns."""
    weights = gram_weights(documents, trusted, id_column)
    text_at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(measure(batch.column(text_at), weights)[6]))

    return documents.mapInArrow(keep, documents.schema)
