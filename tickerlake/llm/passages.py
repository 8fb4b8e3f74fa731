"""Repeated passages: seeds shared by documents, chained and aligned.

Every run of ``SEED_WORDS`` words is a seed, so edits only hide a copy where
they leave no such run between them. Each place of a seed is matched with one other
document, the first that has it among those compared together, so a seed in n
documents gives about n matches, never n squared. A Fenwick
tree chains the exact runs of two documents in order, paying for gaps, and each
chain is aligned over the words themselves, which finds passages that were
edited here and there. The words of a document that are repeated anywhere are
then taken together, whatever documents they were found in, and stretches of
them are kept from ``MIN_WORDS`` words on.

Texts are compared without regard to the case of A-Z. NULL, empty and short
texts have no passages; a passage that repeats only within its own document is
none either. Documents that repeat an id count as one document. Very long texts
are read whole; aligning them takes n log n time.
"""

from __future__ import annotations

from collections.abc import Iterator
from bisect import bisect_left
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed
from tickerlake.llm.texts import hash_ranges, mix, shingles, slices, split_words

SEED_WORDS = 8
MIN_WORDS = 50
#: Seeds that a task matches at a time, text bytes whose seeds meet in one group, least number of groups,
#: and the bytes of a seed that tell it apart within its group.
HELD_SEEDS = 1_000_000
BUCKET_BYTES = 4_000_000
MIN_BUCKETS = 32
SEED_BYTES = 6
#: Chains shorter than this, in words, are not aligned; their exact runs count as they are.
MIN_CHAIN_WORDS = 20
#: What a word of gap between two exact runs costs; a run is worth its words.
GAP_COST = 0.1
#: Words compared at a time in an alignment, the least share of them that must match, and words looked at beyond a chain's ends.
ALIGN_WORDS = 5
MIN_SIMILARITY = 0.75
MARGIN = 3 * SEED_WORDS


def seeds(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, first word and hash of the runs of each text."""
    for texts in slices(column):
        words = split_words(texts)
        runs, first = shingles(hash_ranges(texts.data, words.start, words.end, fold_case=True), words, SEED_WORDS)
        text = words.text[first]
        yield text + texts.first, first - words.bounds[text], runs


def exact_runs(matches: np.ndarray) -> np.ndarray:
    """The runs that matches ``doc, other, x, y`` add up to, as ``doc, other, start, end, other_start, other_end`` in that order."""
    doc, other, x, y = matches.T
    order = np.lexsort((x, y - x, other, doc))
    doc, other, x, shift = doc[order], other[order], x[order], (y - x)[order]
    apart = (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]) | (shift[1:] != shift[:-1]) | (x[1:] - x[:-1] > SEED_WORDS)
    cuts = np.flatnonzero(apart) + 1
    first, last = np.insert(cuts, 0, 0), np.append(cuts, len(x)) - 1
    start, end, shift = x[first], x[last] + SEED_WORDS, shift[first]
    runs = np.column_stack((doc[first], other[first], start, end, start + shift, end + shift))
    return runs[np.lexsort((shift, start, runs[:, 1], runs[:, 0]))]


def chain(x: np.ndarray, y: np.ndarray, words: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of exact runs: the word ranges that each spans in x and in y.

    Runs must come in order of x. In a chain each run starts after the one
    before ends, in both documents. The tree holds, by rank of the end in y, the
    best score so far plus the gap cost saved, so the best predecessor of a run
    is one prefix maximum.
    """
    x_end, y_end = x + words, y + words
    ends = np.unique(y_end)
    rank, before = (np.searchsorted(ends, y_end) + 1).tolist(), np.searchsorted(ends, y, side="right").tolist()
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ends) + 1)
    score, start = [0.0] * len(x), list(range(len(x)))
    pending: list[tuple[int, int]] = []
    best_end: dict[int, int] = {}
    for i, (a, b, size, a_end) in enumerate(zip(x.tolist(), y.tolist(), words.tolist(), x_end.tolist(), strict=True)):
        while pending and pending[0][0] <= a:
            end, j = heappop(pending)
            value, at = (score[j] + GAP_COST * (end + int(y_end[j])), j), rank[j]
            while at <= len(ends):
                tree[at] = max(tree[at], value)
                at += at & -at
        best, at = (-1e18, -1), before[i]
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (a + b)
        score[i] = size + max(0.0, gained)
        if gained > 0:
            start[i] = start[best[1]]
        heappush(pending, (a_end, i))
        last = best_end.get(start[i])
        if last is None or score[i] > score[last]:
            best_end[start[i]] = i
    return [(int(x[i]), int(x_end[j]), int(y[i]), int(y_end[j])) for i, j in best_end.items()]


def _blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of whole numbers in blocks of whole groups, with the places where a group begins; the input is sorted by its first columns, the keys."""
    held = np.zeros((0, 0), dtype=np.int64)
    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held = np.concatenate((held, rows)) if held.size else rows
        cuts = _cuts(held, keys)
        if len(cuts):
            yield held[: cuts[-1]], cuts[:-1]
            held = held[cuts[-1] :]
    if held.size:
        yield held, np.zeros(0, dtype=np.int64)


def _cuts(rows: np.ndarray, keys: int) -> np.ndarray:
    return np.flatnonzero((rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)) + 1


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, with bytes of equal weight side by side."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def _held_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Seeds, documents and words of many texts at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, word, seed in seeds(batch.column(1)):
            held.append((seed, ids[row], word))
            if sum(len(part[0]) for part in held) >= HELD_SEEDS:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def match_seeds(seed: np.ndarray, doc: np.ndarray, word: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Matches among the seeds, and which of these belong to the first document that has them.

    Every place is matched with the first document that has the seed, and those
    of the first with the last, so n places give n matches at most.
    """
    order = np.argsort(seed)
    same = seed[order[1:]] == seed[order[:-1]]
    at = order[np.append(same, False)[: len(order)] | np.insert(same, 0, False)[: len(order)]]
    at = at[np.lexsort((word[at], doc[at], seed[at]))]
    starts = np.flatnonzero(np.insert(seed[at[1:]] != seed[at[:-1]], 0, True)[: len(at)])
    sizes = np.diff(np.append(starts, len(at)))
    first, last = at[np.repeat(starts, sizes)], at[np.repeat(starts + sizes - 1, sizes)]
    later = doc[at] != doc[first]
    of_first = np.ones(len(seed), dtype=bool)
    of_first[at[later]] = False
    partner = np.where(later, first, last)
    found = doc[at] != doc[partner]
    at, partner = at[found], partner[found]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[at], doc[partner], word[at], word[partner])], _MATCH), of_first


_MATCH = ["doc", "other", "x", "y"]
_MATCH_COLUMNS = "doc long, other long, x long, y long"
_DEALT = ["bucket", "seeds", "docs", "others", "words", "other_words"]


def _dealt(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))], _DEALT)


def seed_matches(documents: DataFrame) -> DataFrame:
    """``doc``, ``other``, ``x``, ``y``: a seed at word x of one document and at word y of another.

    Texts read together are matched on the spot, and these matches travel packed, in
    groups of their own with negative numbers. Of each seed only the places in
    the first of them go on to meet those of other tasks, so a passage that very
    many documents share stays small. They travel once, packed by ranges of the
    seed that hold about ``BUCKET_BYTES`` of text each.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, -(-size // BUCKET_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, held in enumerate(_held_seeds(batches)):
            nearby, of_first = match_seeds(*held)
            if nearby.num_rows:
                columns = [c.to_numpy() for c in nearby.columns]
                order = np.lexsort((columns[2], columns[1], columns[0]))
                yield _dealt([(-1 - (task << 32 | number), None, *(_pack(c[order]) for c in columns))])
            seed, doc, word = (column[of_first] for column in held)
            bucket = ((seed >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            seed, doc, word, bucket = seed[order], doc[order], word[order], bucket[order]
            rest = seed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SEED_BYTES]
            cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)])) if len(bucket) else np.zeros(1, dtype=np.int64)
            rows = [(int(bucket[i]), rest[i:j].tobytes(), _pack(doc[i:j]), None, _pack(word[i:j]), None) for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            if rows:
                yield _dealt(rows)

    def match_bucket(dealt: pa.Table) -> pa.Table:
        if dealt["bucket"][0].as_py() < 0:
            return pa.table([np.concatenate([_unpack(x) for x in dealt[c].to_pylist()]) for c in _DEALT[2:]], _MATCH)
        rest = np.frombuffer(b"".join(dealt["seeds"].to_pylist()), dtype=np.uint8).reshape(-1, SEED_BYTES)
        seed = np.zeros((len(rest), 8), dtype=np.uint8)
        seed[:, :SEED_BYTES] = rest
        seed = seed.view("<u8").ravel()
        doc, word = (np.concatenate([_unpack(x) for x in dealt[c].to_pylist()]) for c in ("docs", "words"))
        return pa.Table.from_batches([match_seeds(seed, doc, word)[0]])

    dealt = documents.mapInArrow(deal, "bucket long, " + ", ".join(f"{c} binary" for c in _DEALT[1:]))
    return dealt.groupBy("bucket").applyInArrow(match_bucket, _MATCH_COLUMNS)


def chained_passages(matches: DataFrame) -> DataFrame:
    """``doc``, ``other`` and the word ranges in both of each exact run, and, as ``chained``, of each chain to align."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches, 2):
            runs = exact_runs(block)
            cuts = _cuts(runs, 2)
            sizes = np.diff(np.concatenate(([0], cuts, [len(runs)])))
            single = np.repeat(sizes == 1, sizes)
            chains = [runs[single]]
            for part in np.split(runs, cuts):
                if len(part) > 1:
                    spans = np.array(chain(part[:, 2], part[:, 4], part[:, 3] - part[:, 2]), dtype=np.int64)
                    chains.append(np.column_stack((np.repeat(part[:1, :2], len(spans), axis=0), spans)))
            long = np.concatenate(chains)
            long = long[long[:, 3] - long[:, 2] >= MIN_CHAIN_WORDS]
            for rows, chained in ((runs, False), (long, True)):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(rows.T)), pa.array(np.full(len(rows), chained))], [*_CHAIN, "chained"])

    return matches.repartition("doc").sortWithinPartitions("doc", "other", "x", "y").mapInArrow(build, ", ".join(f"{c} long" for c in _CHAIN) + ", chained boolean")


_CHAIN = ["doc", "other", "start", "end", "other_start", "other_end"]


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a text."""
    texts = next(slices(pa.array([text], pa.string())))
    words = split_words(texts)
    return hash_ranges(texts.data, words.start, words.end, fold_case=True)


def stretches(matched: np.ndarray) -> list[tuple[int, int]]:
    """All stretches, first to last, in which a matching word gains what a differing one, at the least similarity allowed, costs."""
    gain = np.concatenate(([0.0], np.cumsum(np.where(matched, 1 - MIN_SIMILARITY, -MIN_SIMILARITY))))
    found, open_parts = [], [(0, len(matched))]
    while open_parts:
        low, high = open_parts.pop()
        part = gain[low : high + 1]
        last = int(np.argmax(part - np.minimum.accumulate(part)))
        first = int(np.argmin(part[: last + 1]))
        if last > first:
            found.append((low + first, low + last))
            open_parts += [(low, low + first), (low + last, high)]
    return sorted(found)


def _numbered(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order of value with their place; equal ones are told apart by their number."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    number = np.arange(len(runs)) - np.repeat(starts, np.diff(np.concatenate((starts, [len(runs)]))))
    return mix(ordered + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), order


def align(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """The word ranges of ``x`` that ``y`` repeats in the same order.

    The n-th place of a run in one is matched with its n-th place in the other,
    and the longest series of matches that rises in both is kept, so the time
    grows with n log n, for repetitive texts too.
    """
    n = ALIGN_WORDS
    if min(len(x), len(y)) < n:
        return []
    odd = (np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(0xD6E8FEB86659FD93)) ** np.uint64(3)
    (a, a_at), (b, b_at) = (_numbered((np.lib.stride_tricks.sliding_window_view(z, n) * odd).sum(axis=1, dtype=np.uint64)) for z in (x, y))
    _, i, j = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(a_at[i])
    at, other = a_at[i][order], b_at[j][order]
    if (other[1:] < other[:-1]).any():
        lows: list[int] = []
        ends: list[int] = []
        before: list[int] = []
        for k, place in enumerate(other.tolist()):
            length = bisect_left(lows, place)
            lows[length : length + 1] = [place]
            ends[length : length + 1] = [k]
            before.append(ends[length - 1] if length else -1)
        kept, k = [], ends[-1]
        while k >= 0:
            kept.append(k)
            k = before[k]
        at = at[kept[::-1]]
    if not len(at):
        return []
    cuts = np.flatnonzero(at[1:] - at[:-1] > 1) + 1
    first, last = at[np.concatenate(([0], cuts))], at[np.concatenate((cuts, [len(at)])) - 1]
    return list(zip(first.tolist(), (last + n).tolist(), strict=True))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Passages made of the repeated ranges ``doc``, ``start``, ``end``, ``other`` of each document."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for part in (part for block, cuts in _blocks(batches, 1) for part in np.split(block, cuts)):
            doc, start, end, other = int(part[0, 0]), part[:, 1], part[:, 2], part[:, 3]
            offset = int(start.min())
            depth = np.zeros(int(end.max()) - offset + 1, dtype=np.int64)
            np.add.at(depth, start - offset, 1)
            np.add.at(depth, end - offset, -1)
            matched = np.cumsum(depth)[:-1] > 0
            for first, last in stretches(matched):
                if last - first >= MIN_WORDS:
                    shared = np.minimum(end, last + offset) - np.maximum(start, first + offset)
                    rows.append((doc, first + offset, last + offset, int(other[np.argmax(shared)]), float(matched[first:last].mean())))
            if len(rows) >= 10_000:
                yield _batch(rows, _PASSAGE)
                rows = []
        if rows:
            yield _batch(rows, _PASSAGE)

    dealt = ranges.select("doc", "start", "end", "other").repartition("doc").sortWithinPartitions("doc", "start", "end", "other")
    return dealt.mapInArrow(join, "doc_id long, start_word long, end_word long, other_doc_id long, similarity double")


_PASSAGE = ["doc_id", "start_word", "end_word", "other_doc_id", "similarity"]


def repeated_passages(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per repeated passage: ``doc_id``, ``start_word``, ``end_word``, ``other_doc_id``, ``similarity``.

    ``other_doc_id`` is the document that the longest part was found in.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc"), "text").where("doc IS NOT NULL AND text IS NOT NULL")
    found = checkpointed(chained_passages(seed_matches(texts)))
    chain = F.struct(*_CHAIN)
    ends = F.array(F.struct(F.col("doc").alias("at"), "start", "end"), F.struct(F.col("other").alias("at"), F.col("other_start").alias("start"), F.col("other_end").alias("end")))
    sides = found.where("chained").select(chain.alias("chain"), F.posexplode(ends).alias("side", "part")).select("chain", "side", "part.*")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            pieces = []
            for start, end, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True):
                if text != held:
                    held, words = text, _word_hashes(text)
                pieces.append(words[max(0, start - MARGIN) : end + MARGIN].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pieces, pa.binary())], ["chain", "side", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for c, own, others in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                offset = max(0, c["start"] - MARGIN)
                found = align(*(np.frombuffer(w, dtype=np.uint32).astype(np.uint64) for w in (own, others)))
                rows += [(c["doc"], offset + first, offset + last, c["other"]) for first, last in found]
            if rows:
                yield _batch(rows, ["doc", "start", "end", "other"])

    kind = f"struct<{', '.join(f'{c}: bigint' for c in _CHAIN)}>"
    words = sides.join(texts, F.col("at") == F.col("doc")).select("chain", "side", "start", "end", "text").mapInArrow(cut, f"chain {kind}, side int, words binary")
    pairs = words.groupBy("chain").agg(F.max(F.when(F.col("side") == 0, F.col("words"))).alias("own"), F.max(F.when(F.col("side") == 1, F.col("words"))).alias("others"))
    aligned = pairs.mapInArrow(compare, "doc long, start long, end long, other long")
    return joined_ranges(aligned.union(found.where("NOT chained").select("doc", "start", "end", "other")))
