"""The manifest compared with a tree built in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paygrid.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and all siblings of each node in one text."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            run = nodes[i - i % 16 : i - i % 16 + 16]
            for leaf in below[i]:
                proofs[leaf] += "".join(run[: i % 16] + run[i % 16 + 1 :])
        below = [sum(below[i : i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_addresses_fill_a_block_without_gaps(levels):
    found = np.concatenate([merkle.address(level, np.arange(16**level), levels) for level in range(levels)])
    assert sorted(found) == list(range(merkle.tree_size(levels)))
    # A lower part is stored in one stretch, its root first.
    if levels == 4:
        part = np.concatenate([merkle.address(2, np.array([7]), 4), merkle.address(3, np.arange(7 * 16, 8 * 16), 4)])
        assert sorted(part) == list(range(part[0], part[0] + 17))


def test_proofs_equal_those_of_a_plain_tree(spark):
    # A group over two layers of blocks, small ones, and null groups and ids.
    sizes = {"hot": 4100, "é": 17, "b": 16, "a": 1, None: 3}
    rows = [(None if name is None and i == 0 else i, name, f"{name}{i // 2}") for name, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, proof string").repartition(7)
    leaves = table.withColumn("leaf", merkle.leaf("doc_id", "source", "proof")).withColumn("position", F.lit("kept"))
    manifest = merkle.build_manifest(leaves)
    proofs = merkle.prove(manifest)
    found = {
        (r.source, r.doc_id): r
        for r in proofs.select("*", merkle.siblings_text(F.col("proof")).alias("text"), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    }
    assert len(found) == len(rows) and {r.position for r in found.values()} == {"kept"}

    def field(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = [None, "a", "b", "hot", "é"]
    trees = {g: plain_tree([digest("".join(map(field, r))) for r in rows if r[1] == g]) for g in groups}
    root, above = plain_tree([trees[g][0] for g in groups])
    assert manifest.root == root
    for group, rest in zip(groups, above):
        for row, proof in zip([r for r in rows if r[1] == group], trees[group][1]):
            got = found[group, row[0]]
            assert (got.subroot, got.text, got.folded) == (trees[group][0], proof + rest, root)


def test_changed_rows_are_found_and_repeated_rows_kept(spark):
    table = spark.createDataFrame([(1, "s", "x"), (1, "s", "x"), (2, "s", None)], "doc_id long, source string, text string")
    leaves = table.select("*", merkle.leaf("doc_id", "text").alias("leaf"), merkle.leaf("doc_id", F.upper("text")).alias("now"))
    manifest = merkle.build_manifest(leaves)
    rows = merkle.prove(manifest).select("doc_id", (merkle.fold(F.col("now"), F.col("proof")) == manifest.root).alias("same")).collect()
    assert sorted((r.doc_id, r.same) for r in rows) == [(1, False), (1, False), (2, True)]


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string")
    manifest = merkle.build_manifest(leaves)
    assert manifest.root is None and merkle.prove(manifest).count() == 0
