"""A Merkle tree over a table, by which any row of a copy can be checked against one digest.

Rows are the leaves. The leaves of each source hang together in a tree of sixteen-fold nodes,
and the roots of these trees in another one. Trees are cut into blocks of four levels, stored
in van Emde Boas order: the upper half of the levels first, then each subtree of the lower
half, and every half likewise. Where a node lies follows from its level and number alone.
Block roots are the leaves of the next, far smaller, tier of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fleetscope.llm.common import stored
from fleetscope.operators.counting import numbered

FANOUT = 16

#: Levels of nodes in a block, and the leaves that it has room for.
LEVELS = 4
BLOCK = FANOUT ** (LEVELS - 1)

#: A digest is kept as its 64 hex digits, which is how it enters the next one.
CELL = 64

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def place(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes number ``index`` at ``depth`` below the root lie in a tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return place(depth, index, upper)
    subtree, within = np.divmod(index, FANOUT ** (depth - upper))
    return size(upper) + subtree * size(levels - upper) + place(depth - upper, within, levels - upper)


def levels_for(leaves: int) -> int:
    """Levels of the block, or of the whole tree where it needs fewer, whose tree has so many leaves."""
    levels = 1
    while levels < LEVELS and FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build(leaves: list[str], levels: int) -> bytes:
    """The nodes of a block in their places; the root comes first."""
    cells, level = np.zeros(size(levels), f"S{CELL}"), np.array(leaves, f"S{CELL}")
    for depth in reversed(range(levels)):
        cells[place(depth, np.arange(len(level)), levels)] = level
        if depth:
            level = np.array([digest(level[i : i + FANOUT].tobytes()) for i in range(0, len(level), FANOUT)])
    return cells.tobytes().rstrip(b"\0")


def below_root(cells: bytes, leaves: int, levels: int) -> list[bytes]:
    """The digests of each level of a block, from the leaves to the children of the root."""
    nodes, found = np.frombuffer(cells, f"S{CELL}"), []
    for depth in reversed(range(1, levels)):
        found.append(nodes[place(depth, np.arange(leaves), levels)].tobytes())
        leaves = -(-leaves // FANOUT)
    return found


def siblings(levels: list[bytes], index: int) -> Iterator[tuple[bytes, bytes]]:
    """On each level the digests left and right of the node on the way from leaf ``index`` to the root."""
    for nodes in levels:
        begin = index - index % FANOUT
        yield nodes[CELL * begin : CELL * index], nodes[CELL * (index + 1) : CELL * (begin + FANOUT)]
        index //= FANOUT


def leaf(values: list[Column]) -> Column:
    """The digest of a row: each value as text after its number of bytes and a colon, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@F.pandas_udf(BinaryType())
def built(leaves: pd.Series, total: pd.Series) -> pd.Series:
    return pd.Series([build(nodes, levels_for(n)) for nodes, n in zip(leaves, total, strict=True)])


def forest(leaves: DataFrame) -> list[DataFrame]:
    """Build a tree for each ``tree`` of ``leaves (tree, position, total, leaf, ...)``.

    Returns the tiers of blocks, lowest first. A block row has its ``tree``, its number
    ``block``, the ``total`` of leaves of its tree in this tier, its ``leaves`` in order with
    their further columns, ``cells`` and ``root``.
    """
    tiers = []
    while True:
        block = F.floor(F.col("position") / BLOCK).alias("block")
        further = [c for c in leaves.columns if c not in ("tree", "position", "total")]
        blocks = leaves.groupBy("tree", "total", block).agg(F.array_sort(F.collect_list(F.struct("position", *further))).alias("leaves"))
        blocks = blocks.withColumn("cells", built("leaves.leaf", "total"))
        tiers.append(stored(blocks.withColumn("root", F.substring("cells", 1, CELL).cast("string"))))
        more = tiers[-1].where(F.col("total") > BLOCK)
        if more.isEmpty():
            return tiers
        leaves = more.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("leaf"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``(tree, root)`` of every tree; it is the root of the only block that the tree has in its highest tier."""
    found = [blocks.where(F.col("total") <= BLOCK).select("tree", "root") for blocks in tiers]
    for others in found[1:]:
        found[0] = found[0].unionByName(others)
    return found[0]


ABOVE = "struct<subroot:string,top:string,left:array<string>,right:array<string>>"


def _children(frames: Iterator[pd.DataFrame], extra: str) -> Iterator[pd.DataFrame]:
    """For each leaf of the blocks, the digests beside its way to the root of all."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            levels = below_root(row.cells, len(row.leaves), levels_for(row.total))
            out = []
            for index, node in enumerate(row.leaves):
                beside = [(left.decode(), right.decode()) for left, right in siblings(levels, index)]
                left, right = ([*(pair[i] for pair in beside), *row.above[side]] for i, side in enumerate(("left", "right")))
                above = {"subroot": row.above["subroot"], "top": row.above["top"], "left": left, "right": right}
                out.append((row.tree, node["position"], node.get(extra), above))
            yield pd.DataFrame(out, columns=["tree", "block", "name", "above"])


def ways(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks, each with what lies beside and above its root; ``tops (tree, above)`` says so for whole trees."""
    below = None
    for blocks in reversed(tiers):
        found = blocks.where(F.col("total") <= BLOCK).join(tops, "tree")
        if below is not None:
            found = found.unionByName(blocks.where(F.col("total") > BLOCK).join(below, ["tree", "block"]))
        below = children(found).drop("name")
    return found


def children(blocks: DataFrame, name: str = "") -> DataFrame:
    return blocks.select("tree", "total", "leaves", "cells", "above").mapInPandas(
        lambda frames: _children(frames, name), f"tree string, block long, name string, above {ABOVE}"
    )


def _checked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each row its proof, and the root that follows from its copy and the proof."""
    for frame in frames:
        for row in frame.itertuples(index=False):
            levels, out = below_root(row.cells, len(row.leaves), levels_for(row.total)), []
            above = [(left.encode(), right.encode()) for left, right in zip(row.above["left"], row.above["right"], strict=True)]
            for index, node in enumerate(row.leaves):
                beside = [*siblings(levels, index), *above]
                folded = (node["copy"] or node["leaf"]).encode()
                for left, right in beside:
                    folded = digest(left + folded + right)
                proof = digest(b"".join(part for pair in beside for part in pair))
                out.append((node["id"], node["leaf"], row.above["subroot"], row.above["top"], proof.decode(), folded.decode()))
            yield pd.DataFrame(out, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = COLUMNS,
    id_column: str = "doc_id",
    tree_column: str = "source",
    copies: dict[str, str] | None = None,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """The blocks of a table's trees: those over the rows of each source, and those over the sources' roots.

    Rows stand by source, then id, both ascending with null first. ``copies`` names, for some of
    the ``columns``, the column that holds the value found in a copy; where a copy differs, its
    digest is kept beside the original's. Rows that repeat are leaves of their own, in the order
    of their digests. Columns that aren't named don't count. An empty table has no block.
    """
    own = leaf([F.col(c) for c in columns])
    differs, copy = F.lit(False), F.lit(None).cast("string")
    if copies:
        for name, found in copies.items():
            differs = differs | ~F.col(name).eqNullSafe(F.col(found))
        copy = F.when(differs, leaf([F.col(copies.get(c, c)) for c in columns]))
    # Null and the empty text are different sources, and null comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    rows = stored(docs.select(tree.alias("tree"), F.col(id_column).alias("id"), own.alias("leaf"), copy.alias("copy")))

    def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
        ranked = numbered(leaves, ["tree"], order, "position").withColumn("position", F.col("position") - 1)
        return ranked.withColumnRenamed("position_last", "total")

    trees = forest(placed(rows, ["id", "leaf"]))
    tops = roots(trees).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"))
    return trees, forest(placed(tops, ["name"]))


def proofs(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Prove each row of ``docs`` against the root of all, and check the copies that ``options`` name (see ``manifest``).

    Returns the id, ``leaf``, the ``subroot`` of its source, the ``root``, ``proof_sha256`` (the
    digest of all siblings on the way up, level by level and left to right), ``folded_root``
    (what the copy's leaf and these siblings come to) and ``verified``, whether that is the root.
    An empty table has no rows to prove.
    """
    trees, tops = manifest(docs, id_column=id_column, **options)
    none = F.array().cast("array<string>")
    start = F.struct(F.lit(None).cast("string").alias("subroot"), F.col("root").alias("top"), none.alias("left"), none.alias("right"))
    upper = children(ways(tops, roots(tops).select("tree", start.alias("above"))), "name")
    sources = upper.join(roots(trees).select(F.col("tree").alias("name"), "root"), "name")
    sources = sources.select(F.col("name").alias("tree"), F.col("above").withField("subroot", F.col("root")).alias("above"))
    blocks = ways(trees, stored(sources))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = blocks.select("total", "leaves", "cells", "above").mapInPandas(_checked, schema)
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_column)
