"""A manifest of a dataset as a tree of digests, and proofs taken from it.

Every row is a leaf. Per group (say, the source of a document) sixteen
neighbouring nodes at a time are hashed into one until one is left, and the
groups' roots are joined into one root in the same way. A row with its proof
then shows whether it belongs to the dataset, without any other row.

The tree is cut into aligned blocks of up to 4096 leaves, each built in one
task, whose roots are the leaves of the next layer of blocks. A block keeps its
nodes in van Emde Boas order: the tree is split at half its height, and the upper
part and then every lower part are stored whole, each in the same order. A walk
from a leaf to the root so stays within few stretches of memory, whatever the
size of a cache line or a disk page.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.session import store

FANOUT = 16
#: Levels of nodes in a full block; the lowest holds 4096 leaves.
LEVELS = 4
LEAVES = FANOUT ** (LEVELS - 1)

BLOCK = "group string, block long, size long, root string, nodes binary"
SIBLINGS = pa.struct({"before": pa.string(), "after": pa.string()})


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text;
    a null as a dash. Different rows so never give the same input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(level: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of a level (0: the root) are stored."""
    if levels == 1:
        return index
    upper = levels // 2
    if level < upper:
        return address(level, index, upper)
    below = FANOUT ** (level - upper)
    part, inside = np.divmod(index, below)
    return tree_size(upper) + part * tree_size(levels - upper) + address(level - upper, inside, levels - upper)


def block_levels(size: int, leaves: int) -> int:
    """Levels of a block with so many leaves, in a layer of ``size`` nodes. Only
    the last block of a group may stop as soon as one node is left."""
    if size > LEAVES:
        return LEVELS
    levels = 1
    while leaves > FANOUT ** (levels - 1):
        levels += 1
    return levels


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_block(digests: list[str], levels: int) -> tuple[str, bytes]:
    """The root of a block, and all its nodes in their stored order."""
    nodes = np.zeros((tree_size(levels), 32), np.uint8)
    for level in range(levels - 1, -1, -1):
        at = address(level, np.arange(len(digests)), levels)
        nodes[at] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
        if level:
            digests = [_digest("".join(digests[i : i + FANOUT])) for i in range(0, len(digests), FANOUT)]
    return digests[0], nodes.tobytes()


def siblings(stored: bytes, levels: int, leaves: int, wanted: np.ndarray) -> list[tuple[list[str], list[str]]]:
    """Per level from the leaves up, what stands before and after the node above
    each wanted leaf, within its run of sixteen."""
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    found = []
    for level in range(levels - 1, 0, -1):
        text = nodes[address(level, np.arange(leaves), levels)].tobytes().hex()
        starts, run = wanted * 64, FANOUT * 64
        found.append(([text[s - s % run : s] for s in starts.tolist()], [text[s + 64 : s - s % run + run] for s in starts.tolist()]))
        wanted, leaves = wanted // FANOUT, -(-leaves // FANOUT)
    return found


@dataclass
class Manifest:
    """A dataset's digests: ``leaves`` and ``groups`` by position, each with its
    layers of blocks, and the ``root`` of all (None for an empty dataset)."""

    leaves: DataFrame
    layers: list[DataFrame]
    groups: DataFrame
    group_layers: list[DataFrame]
    root: str | None


def place(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their position in their group and the group's size.

    Rows are dealt out by ranges of (group, *keys), so a group of any size
    spreads over many tasks; only counts per task and group are summed up.
    """
    order = ["group", *keys]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = store(dealt.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves").withColumn("task", F.shiftright("at", 33))
    parts = dealt.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        "group",
        "task",
        F.expr("sum(n) OVER (PARTITION BY group ORDER BY task) - n - first").alias("shift"),
        F.expr("sum(n) OVER (PARTITION BY group)").alias("size"),
    )
    return dealt.join(parts, ["group", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _build_blocks(nodes: DataFrame) -> DataFrame:
    """The blocks above nodes (group, position, size, digest)."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        node = table.slice(0, 1).to_pylist()[0]
        root, stored = build_block(table["digest"].to_pylist(), block_levels(node["size"], len(table)))
        columns = {"group": node["group"], "block": node["position"] // LEAVES, "size": node["size"], "root": root, "nodes": stored}
        return pa.table({name: [value] for name, value in columns.items()})

    return nodes.select("group", "position", "size", "digest").groupBy("group", _block()).applyInArrow(build, BLOCK)


def _block() -> Column:
    return F.expr(f"position div {LEAVES}")


def build_layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the nodes, blocks over their roots, and so on, until every
    group has one root. Each layer has a 4096th of the rows below it."""
    layers = []
    while True:
        layers.append(store(_build_blocks(nodes), "digest-blocks"))
        joined = layers[-1].where(F.col("size") > LEAVES)
        if joined.isEmpty():
            return layers
        nodes = joined.select(
            "group", F.col("block").alias("position"), F.ceil(F.col("size") / LEAVES).cast("long").alias("size"), F.col("root").alias("digest")
        )


def _tops(layers: list[DataFrame]) -> DataFrame:
    """The root of each group."""
    tops = [layer.where(F.col("size") <= LEAVES).select("group", "root") for layer in layers]
    return tops[0] if len(tops) == 1 else tops[0].union(_tops(layers[1:]))


def build_manifest(leaves: DataFrame, group_col: str = "source", id_col: str = "doc_id", leaf_col: str = "leaf") -> Manifest:
    """The manifest of a table with one digest a row.

    Leaves stand in the order of ``id_col``, nulls first, and groups in that of
    their names' bytes, the null group first. Repeated ids are ordered by their
    digest, and equal rows are leaves of their own. All columns are kept for the
    proofs, so leave long ones out. Tables are written to the checkpoint folder.
    """
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("group"),
        F.col(id_col).alias("id"),
        F.col(leaf_col).alias("digest"),
        F.struct("*").alias("row"),
    )
    placed = place(rows, ["id", "digest"])
    layers = build_layers(placed)
    groups = place(_tops(layers).select(F.lit("all").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest")), ["name"])
    group_layers = build_layers(groups)
    top = _tops(group_layers).first()
    return Manifest(placed, layers, groups, group_layers, top and top["root"])


def _attach(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with their proof: the siblings within their block, and then the
    proof of the block itself, which ``blocks`` hold in the column ``proof``."""

    def attach(left: pa.Table, right: pa.Table) -> pa.Table:
        block = right.to_pylist()[0]
        leaves = min(LEAVES, block["size"] - block["block"] * LEAVES)
        wanted = left["position"].to_numpy() % LEAVES
        levels = siblings(block["nodes"], block_levels(block["size"], leaves), leaves, wanted)
        sides = []
        for side, name in enumerate(("before", "after")):
            above = [s[name] for s in block["proof"]]
            own = zip(*(level[side] for level in levels)) if levels else [()] * len(left)
            sides.append(pa.array([text for row in own for text in (*row, *above)], pa.string()))
        length = len(levels) + len(block["proof"])
        steps = pa.StructArray.from_arrays(sides, fields=list(SIBLINGS))
        offsets = np.arange(len(left) + 1, dtype="int32") * length
        return left.append_column("proof", pa.ListArray.from_arrays(offsets, steps)).append_column(
            "subroot", pa.array([block["subroot"]] * len(left), pa.string())
        )

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    schema = f"{names}, proof array<struct<before: string, after: string>>, subroot string"
    return nodes.groupBy("group", _block()).cogroup(blocks.groupBy("group", "block")).applyInArrow(attach, schema)


def _descend(nodes: DataFrame, layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with proofs, worked out from the top layer down. ``tops`` holds
    the proof of each group's root."""
    above = None
    for layer in reversed(layers):
        blocks = layer.where(F.col("size") <= LEAVES).join(tops, "group")
        if above is not None:
            inner = layer.where(F.col("size") > LEAVES).withColumn("position", F.col("block"))
            blocks = blocks.unionByName(_attach(inner, above).drop("position"))
        above = blocks
    return _attach(nodes, above)


def prove(manifest: Manifest) -> DataFrame:
    """The leaves with all their columns, their group's root as ``subroot``, and
    their ``proof``: per level, the digests before and after the node above the
    leaf, joined. Existing columns of these two names are replaced."""
    none = F.array().cast("array<struct<before: string, after: string>>")
    top = _tops(manifest.group_layers).select("group", F.col("root").alias("subroot"), none.alias("proof"))
    groups = _descend(manifest.groups, manifest.group_layers, top)
    tops = groups.select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "proof")
    proved = _descend(manifest.leaves.select("group", "position", "row"), manifest.layers, tops)
    kept = [F.col("row")[name].alias(name) for name in proved.schema["row"].dataType.names if name not in ("subroot", "proof")]
    return proved.select(*kept, "subroot", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof. It equals the
    manifest's root only if the leaf is unchanged."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_text(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
