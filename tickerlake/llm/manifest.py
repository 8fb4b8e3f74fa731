"""A Merkle manifest of a dataset: one root digest, and per row a proof of membership.

Rows are the leaves of one binary tree per group, in the order of their ids.
The groups' roots are the leaves of a last tree, whose root stands for the
whole dataset. A node is the digest of its two children, the last one of a
level maybe of one child.

Each tree is cut into superblocks of neighbouring leaves. Going up, every
superblock is reduced to one node, and these nodes are cut into superblocks
again, until a tree has one node. Going down, each superblock meets the one
row that holds the path from its node to the root, in a cogroup; the task
rebuilds the block's own levels and joins each leaf's siblings there with the
path outside. For the leaves the same task also folds the rows' present
digests along their proofs. So no task holds more than one superblock, however
large a group is.

NULL ids come first and a NULL group is a group of its own. Rows of equal id
are ordered by their leaf; rows equal in all columns are leaves of their own. A
row enters its tree as a digest, whatever the length of its text. An empty
table gives an empty result. Columns that aren't named take no part.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stages import checkpointed

# A superblock has 2**LEVELS leaves.
LEVELS = 8

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in these
_KEY = ["tree", "block"]


def row_digest(columns: tuple[str, ...] = DOCUMENT_COLUMNS) -> Column:
    """Digest of a row: each value with its length in bytes, so that none can run into the next; NULL as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], in_tree: int, height: int) -> list[list[str]]:
    """The levels of a superblock from ``nodes`` up; one that holds its whole tree ends at the root."""
    levels = [nodes]
    while len(nodes) > 1 if in_tree <= 1 << height else len(levels) <= height:
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """Per level, bottom up, the other child of a leaf's ancestor: ``<`` to its left, ``>`` to its right, empty if none."""
    path = []
    for nodes in levels[:-1]:
        other = place ^ 1
        path.append(("<" if other < place else ">") + nodes[other] if other < len(nodes) else "")
        place >>= 1
    return path


def _fold(digest: str, path: list[str]) -> str:
    for step in path:
        other = step[1:]
        digest = _digest(other + digest if step[:1] == "<" else digest + other)
    return digest


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``place`` of each node in its tree and the tree's ``size``, by a sort that spreads every tree over tasks."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    marked = checkpointed(ordered.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    stretches = marked.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                                 F.sum("_rows").over(Window.partitionBy("tree")).alias("size"))
    placed = marked.withColumn("_part", part).join(stretches, ["tree", "_part"])
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _blocked(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", height))


def _reduced(nodes: DataFrame, height: int) -> DataFrame:
    """The superblocks' nodes: tree, place, size and digest, one level of superblocks further up."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        top = _levels(block.sort_values("place")["digest"].tolist(), first["size"], height)[-1]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [(first["size"] - 1 >> height) + 1], "digest": top})

    return _blocked(nodes, height).groupBy(*_KEY).applyInPandas(reduce, "tree string, place long, size long, digest string")


def _joined(nodes: DataFrame, above: DataFrame, height: int, finish: Callable[[pd.DataFrame, list[list[str]], pd.Series], pd.DataFrame], schema: str) -> DataFrame:
    """Cogroup each superblock with the path above it; ``finish`` gets its rows, their whole paths and that row."""

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, outer = block.sort_values("place"), outer.iloc[0]
        levels = _levels(block["digest"].tolist(), block["size"].iloc[0], height)
        return finish(block, [_siblings(levels, place) + list(outer["path"]) for place in range(len(block))], outer)

    outer = above.withColumnRenamed("place", "block")
    return _blocked(nodes, height).groupBy(*_KEY).cogroup(outer.groupBy(*_KEY)).applyInPandas(join, schema)


def _tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves' superblock nodes, tier by tier, up to one node per tree."""
    tiers = [checkpointed(_reduced(leaves, height))]
    while tiers[-1].where("size > 1").limit(1).count():
        tiers.append(checkpointed(_reduced(tiers[-1], height)))
    return tiers


def _paths(tiers: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """From the trees' roots with their outer paths down to the lowest tier's nodes with theirs."""
    schema = "tree string, place long, path array<string>, subroot string, root string"

    def with_path(block: pd.DataFrame, paths: list[list[str]], outer: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "path": pd.Series(paths, block.index, dtype=object),
                             "subroot": outer["subroot"], "root": outer["root"]})

    for nodes in reversed(tiers[:-1]):
        top = _joined(nodes, top, height, with_path, schema)
    return top


def verified_manifest(rows: DataFrame, id_column: str = "doc_id", group_column: str = "lang", height: int = LEVELS) -> DataFrame:
    """Build the manifest of the rows' ``leaf`` digests and check their ``present_leaf`` against it.

    Returns the id, leaf, subroot (of its group), root, proof_sha256 (digest of
    the siblings up to the root), folded_root (what the present digest gives
    along that proof) and whether this is the root. A superblock is ``height``
    levels high.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column)), F.lit(""))  # NULL before all others
    leaves = checkpointed(rows.select(tree.alias("tree"), F.col(id_column).alias("id"), F.col("leaf").alias("digest"), F.col("present_leaf").alias("present")))
    # pandas would turn whole ids beside a NULL into floats.
    placed = _numbered(leaves, "id", "digest").withColumn("id", F.col("id").cast("string"))
    tiers = _tiers(placed, height)

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _numbered(subroots, "group")
    upper = _tiers(groups.drop("group"), height)
    root = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def ends(block: pd.DataFrame, paths: list[list[str]], outer: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tree": block["group"], "place": 0, "path": pd.Series(paths, block.index, dtype=object), "subroot": block["digest"], "root": outer["root"]})

    tops = _joined(groups, _paths(upper, root, height), height, ends, "tree string, place long, path array<string>, subroot string, root string")

    def prove(block: pd.DataFrame, paths: list[list[str]], outer: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "id": block["id"], "leaf": block["digest"], "subroot": outer["subroot"], "root": outer["root"],
            "proof_sha256": [_digest("".join(step[1:] for step in path)) for path in paths],
            "folded_root": [_fold(digest, path) for digest, path in zip(block["present"], paths)]})

    id_type = rows.schema[id_column].dataType
    proofs = _joined(placed, _paths(tiers, tops, height), height, prove, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.select(F.col("id").cast(id_type).alias(id_column), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
