"""Near duplicates: a Jaccard join over word shingles that minds set sizes.

Every text becomes its set of five-word shingles; equal sets are one node.
Two nodes are linked when their Jaccard similarity is at least 0.75.

Candidates come from shingles that both sides must share. All sets are put in
one order, frequent shingles last, so that two linked sets share one among
their first shingles. Small sets enumerate the two-element subsets of these,
which few unlike sets have in common; large sets enter inverted lists of single
shingles. The boundary lies where a small set's subsets cost as many rows as a
large set's lists.

A list is not paired out. Its members are first compared with one centre, and
only members left in different components are compared with each other, pair by
pair in short lists. Lists grow with the table, so long ones hold mostly unlike
sets; their members are dealt again, into bands of minimal hashes, which sets
share only if they have much in common. Members of a band are paired too, or
compared in blocks by matrix products where a band is still long. Texts without
words are linked with nothing; a text of fewer than five words has one shingle.

Whole sets are as large as their texts, so they only travel for pairs that can
be linked. A set's outline, the number of its shingles in each of 256 parts of
the hash range, tells which: two sets share no more than the sum of the smaller
numbers. What is left is compared by whole sets.

Frequent shingles only steer the order, so missing one costs time, not links.
For a set with few of them the light shingles stand in random order, and the
first ``_list_length`` of them miss a link with a chance below 1e-12. So do the bands.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed
from tickerlake.llm.texts import hash_ranges, mix, shingles, slices, split_words

SHINGLE_WORDS = 5
#: Linked when 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: A shingle is frequent when more than one in so many documents has it.
FREQUENT_ONE_IN = 1_000
#: Different centres that the lists of one group of copies choose among.
CENTRES = 4
#: Members from which on a list is long, and sets in a block.
LONG_LIST = 64
BLOCK_SETS = 256
_COUNTED_AT_ONCE = 4_000_000
_MISS_EXPONENT = 27.7  # -ln(1e-12)
#: Minimal hashes in a band, and bands of a set.
BAND_HASHES = 4
BANDS = math.ceil(_MISS_EXPONENT / -math.log(1 - (SIMILAR_PERCENT / 100) ** BAND_HASHES))
_BAND_FACTORS = np.random.Generator(np.random.PCG64(20240301)).integers(1, 1 << 63, (BANDS * BAND_HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_BYTES = 6
_PARTS = 256
#: Bits that tell which texts are wanted, at most (8 MB); beyond 4 million texts more unwanted ones pass.
_MOST_BITS = 1 << 26
#: Links that one task takes when components are searched.
LINKS_IN_TASK = 20_000


def text_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted shingle set of each text that has words."""
    for texts in slices(column):
        words = split_words(texts)
        hashes = hash_ranges(texts.data, words.start, words.end, fold_case=True)
        runs, first = shingles(hashes, words, SHINGLE_WORDS)
        bounds = np.searchsorted(first, words.bounds)
        for i in range(len(texts)):
            if bounds[i] < bounds[i + 1]:
                yield texts.first + i, np.unique(runs[bounds[i] : bounds[i + 1]])
            elif words.bounds[i] < words.bounds[i + 1]:
                short = slice(words.bounds[i], words.bounds[i + 1])
                place = np.arange(1, 1 + short.stop - short.start, dtype=np.uint64)
                yield texts.first + i, np.sum(mix(hashes[short] * (place * np.uint64(2) + np.uint64(1))), dtype=np.uint64, keepdims=True)


def set_digest(members: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    total = np.sum(mix(members ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(members))], dtype=np.uint64)).view(np.int64)[0])


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Shingles of more than one in ``FREQUENT_ONE_IN`` documents, sorted.

    There can be no more than ``FREQUENT_ONE_IN`` times a document's mean set
    size of them. A task reports only those frequent among its own texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def report() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > max(2, len(held) // FREQUENT_ONE_IN)
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

        for batch in batches:
            for _, members in text_sets(batch.column(0)):
                held.append(members)
                size += len(members)
                if size >= _COUNTED_AT_ONCE:
                    yield report()
                    held.clear()
                    size = 0
        if held:
            yield report()

    least = documents.count() / FREQUENT_ONE_IN
    found = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > least).select("shingle")
    return np.sort(found.toPandas()["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _list_length(size: int, frequent: int) -> int:
    """Shingles of a large set that enter inverted lists."""
    certain = size - math.ceil(SIMILAR_PERCENT * size / 100) + 1
    spread = 3 * (1 - frequent / size)
    return min(certain, math.ceil(_MISS_EXPONENT / math.log(spread))) if spread > 1.05 else certain


def _subset_prefix(size: int) -> int:
    return size - math.ceil(SIMILAR_PERCENT * size / 100) + 2


#: The largest set whose two-element subsets are no more rows than a large set's lists.
SMALL_SET = max(n for n in range(3, 200) if math.comb(_subset_prefix(n), 2) <= math.ceil(_MISS_EXPONENT / math.log(3)))


def join_keys(members: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys under which a set meets every set that it may be linked with."""
    size = len(members)
    if size < 3:
        return np.zeros(0, dtype=np.uint64)  # linked with equal sets only
    often = frequent[np.minimum(np.searchsorted(frequent, members), len(frequent) - 1)] == members if len(frequent) else np.zeros(size, dtype=bool)
    ordered = np.concatenate((members[~often], members[often]))
    keys = []
    if 100 * SMALL_SET >= SIMILAR_PERCENT * size:
        first = ordered[: _subset_prefix(size)]
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * np.uint64(0xD6E8FEB86659FD93) + first[b]))
    if size > SMALL_SET:
        keys.append(ordered[: _list_length(size, int(often.sum()))])
    return np.concatenate(keys)


def band_keys(members: np.ndarray) -> np.ndarray:
    """A 32-bit key for each band of minimal hashes; linked sets have one in common."""
    least = np.full(len(_BAND_FACTORS), np.iinfo(np.uint64).max)
    for first in range(0, len(members), 1024):
        least = np.minimum(least, (members[first : first + 1024] * _BAND_FACTORS).min(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_HASHES):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + least[k::BAND_HASHES])
    return (keys >> np.uint64(32)).astype(np.uint32)


def outline(members: np.ndarray) -> bytes | None:
    """The number of shingles in each part of the hash range; None for sets too large to count in bytes."""
    counts = np.bincount((members >> np.uint64(56)).astype(np.int64), minlength=_PARTS)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _outlines(column: pa.Array) -> np.ndarray:
    """Outlines as rows of numbers; an unknown one could share anything."""
    return np.stack([np.full(_PARTS, 255, dtype=np.uint8) if x is None else np.frombuffer(x, dtype=np.uint8) for x in column.to_pylist()])


def _reach(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Whether sets of these outlines and sizes can be linked."""
    most = np.minimum(a, b).sum(axis=-1, dtype=np.int64)
    unknown = (a == 255).all(axis=-1) | (b == 255).all(axis=-1)
    return _similar(np.where(unknown, np.minimum(a_size, b_size), most), a_size, b_size)


def _similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _sizes_fit(a: str, b: str) -> Column:
    return (100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)) & (F.col(a) > 0)


def _packed(members: np.ndarray) -> bytes:
    """The set's top 48 hash bits, enough to compare two sets."""
    return (members >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _HASH_BYTES, 8), dtype=np.uint8)
    wide[:, :_HASH_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, _HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose outlines allow a link."""
    a, b = (nodes.select(F.col("node").alias(n), F.col("size").alias(f"{n}_size"), F.col("outline").alias(f"{n}_outline")) for n in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = _reach(*(_outlines(batch.column(c)) for c in (4, 5)), *(batch.column(c).to_numpy() for c in (2, 3)))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    met = pairs.join(b, "b").join(a, "a").select("a", "b", "a_size", "b_size", "a_outline", "b_outline")
    return checkpointed(met.mapInArrow(compare, "a long, b long"))


def _linked(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets are similar."""
    sets = sets_of(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct())
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("a_members"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("b_members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, members = [], None, np.zeros(0, dtype=np.uint64)
            for a, x, y in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, members = a, _unpacked(x.as_py())
                other = _unpacked(y.as_py())
                place = np.minimum(np.searchsorted(members, other), len(members) - 1)
                keep.append(bool(_similar(int((members[place] == other).sum()), len(members), len(other))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "a_members", "b_members").mapInArrow(compare, "a long, b long")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the sets, by products of their membership matrix."""
    sizes = np.array([len(x) for x in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, (first, first + 4096)))
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[row[part], column[part] - first] = 1
        total += member @ member.T
    return total.astype(np.int64)


def _apart(lists: DataFrame) -> DataFrame:
    """Members of the lists that hold several components, with the list's length ``n`` and its ``first`` node."""
    split = lists.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"), F.min("node").alias("first"))
    return checkpointed(lists.join(split.where("x <> y").drop("x", "y"), "key"))


def _in_blocks(groups: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Columns of ``rows`` by pairs of blocks: a group's members are dealt into blocks and each two meet once."""
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).alias("blocks"))
    dealt = groups.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("node", "group", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    packed = dealt.join(rows, "node").groupBy("group", "i", "j").agg(F.collect_list(F.struct("node", *columns)).alias("rows"))
    return packed.select("rows.node", *[f"rows.{c}" for c in columns])


def _linked_in_blocks(members: DataFrame, nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between the members of long lists, enough to connect all that are similar.

    Lists that share members form a group. Outlines are compared first; members
    that can't be linked with one of another component go no further.
    """
    groups = checkpointed(connected(members.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "group"))
    known = members.select("node", "component").distinct().join(nodes.select("node", "size", "outline"), "node")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                node, component, size, outlines = (batch.column(c)[row].values for c in range(4))
                component, size, outlines = component.to_numpy(), size.to_numpy(), _outlines(outlines)
                near = [bool((_reach(outlines[i], outlines, size[i], size) & (component != component[i])).any()) for i in range(len(size))]
                yield pa.RecordBatch.from_arrays([node.filter(pa.array(near))], ["node"])

    near = _in_blocks(groups, known, "component", "size", "outline").mapInArrow(sift, "node long")
    groups = checkpointed(groups.join(near.distinct(), "node", "left_semi"))
    packed = _in_blocks(groups, sets_of(groups.select("node")), "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, packed_sets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = [_unpacked(x) for x in packed_sets]
                sizes = np.array([len(x) for x in found])
                similar = _similar(_common(found), sizes[:, None], sizes[None, :])
                root = np.full(len(nodes), -1)
                links = []
                for first in range(len(nodes)):  # a walk over the links keeps one for each member it reaches
                    if root[first] < 0:
                        root[first], waiting = first, [first]
                        while waiting:
                            at = waiting.pop()
                            near = np.flatnonzero(similar[at] & (root < 0))
                            root[near] = first
                            links += [(nodes[at], nodes[i]) for i in near]
                            waiting += near.tolist()
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    return packed.mapInArrow(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for nodes with a link.

    Each round hooks every node's larger, then its smaller neighbours to the
    smallest one, so chains shorten by half and a star is left at last. A round
    shuffles several times, so its tasks follow the number of links: hundreds of
    tasks with a few links each would mostly write empty files.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    known = state(edges)
    while known[0]:
        tasks = math.ceil(known[0] / LINKS_IN_TASK)
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("at"), F.least("u", "m").alias("m"))
        hooked = both.join(least, F.col("u") == F.col("at")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").coalesce(tasks).distinct().coalesce(tasks)
        least = hooked.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "at")
        near = hooked.join(least, F.col("u") == F.col("at"))
        edges = near.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select(F.col("at").alias("u"), F.col("m").alias("v"))).where("u <> v")
        edges = checkpointed(edges.coalesce(tasks).distinct().coalesce(tasks))
        before, known = known, state(edges)
        if before == known:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is among ``ids``, and a few others.

    A bitmap of hashed ids tells in place which texts can be left out, so only
    wanted ones are shuffled by a join that follows.
    """
    bits = min(_MOST_BITS, 1 << max(10, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    words = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(place % 64 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    known = texts.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            held = (known.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            yield batch.select(["doc_id", "text"]).filter(pa.array(held.astype(bool)))

    return texts.select("doc_id", "text", place.alias("place")).mapInArrow(choose, "doc_id long, text string")


def near_duplicate_components(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable by links."""
    spark = documents.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(documents))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64), [None] * batch.num_rows
            outlines, bands = [None] * batch.num_rows, [None] * batch.num_rows
            for row, members in text_sets(batch.column(1)):
                sizes[row], nodes[row], keys[row] = len(members), set_digest(members), join_keys(members, frequent.value).view(np.int64)
                outlines[row], bands[row] = outline(members), band_keys(members).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(nodes, mask=sizes == 0), pa.array(keys, pa.list_(pa.int64())), pa.array(outlines, pa.binary()), pa.array(bands, pa.list_(pa.int32()))], ["doc_id", "size", "node", "keys", "outline", "bands"])

    measured = checkpointed(texts.mapInArrow(measure, "doc_id long, size long, node long, keys array<long>, outline binary, bands array<int>"))
    nodes = measured.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("size").alias("size"), F.min("outline").alias("outline"))
    lists = measured.where("node IS NOT NULL").select("node", "size", F.explode("keys").alias("key")).distinct()
    drawn = F.xxhash64(F.pmod("key", F.lit(CENTRES)), "node")
    centres = lists.groupBy("key").agg(F.min_by(F.struct("node", "size"), F.struct(drawn, "node")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = checkpointed(lists.join(centres, "key").select("key", "node", "size", F.col("centre.node").alias("centre"), F.col("centre.size").alias("centre_size")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_pylist()  # another row may have the same id and another text
            found = [(nodes[row], _packed(members)) for row, members in text_sets(batch.column(1)) if set_digest(members) == nodes[row]]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found], pa.binary())], ["node", "members"])

    def sets_of(wanted: DataFrame) -> DataFrame:
        holders = checkpointed(wanted.join(nodes, "node").select("node", "doc_id"))
        return _texts_of(texts, holders.select("doc_id")).join(holders, "doc_id").select("node", "text").mapInArrow(pack, "node long, members binary")

    to_centre = met.where("node <> centre").where(_sizes_fit("size", "centre_size")).select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    links = checkpointed(_linked(_plausible(to_centre, nodes), sets_of))
    labels = connected(links)

    listed = _apart(met.join(labels, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("component")))
    dealt = listed.where(F.col("n") > LONG_LIST).select("node", "size", "component").distinct()
    bands = measured.join(dealt.select("node"), "node", "left_semi").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = _apart(dealt.join(bands, "node").select(F.explode(F.col("bands").cast("array<long>")).alias("key"), "node", "size", "component"))
    short = listed.union(banded.select(listed.columns)).where(F.col("n") <= LONG_LIST)
    other = short.select("key", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("component").alias("b_component"))
    crossing = short.join(other, "key").where("node < b AND component <> b_component").where(_sizes_fit("size", "b_size")).select(F.col("node").alias("a"), "b").distinct()
    found = _linked(_plausible(crossing, nodes), sets_of).union(_linked_in_blocks(banded.where(F.col("n") > LONG_LIST), nodes, sets_of))
    labels = connected(links.union(found))

    named = measured.select("doc_id", "size", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, one of each group of near duplicates: that with the smallest id."""
    components = near_duplicate_components(documents, id_column)
    dropped = components.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, F.col(id_column) == F.col("_dropped"), "left_anti")
