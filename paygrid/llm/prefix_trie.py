"""The trie of conversations: what a model saves by reading shared beginnings once.

Each distinct sequence of first turns is a node. Conversations are dealt out in
the order of their turns, so that a node's members stand together. Every shard
turns them into a padded matrix of turn ids, sorts its rows, and marks in each
column where a node starts: where this column or one before it changes. Only the
nodes on the first and last path of a shard can go on in a neighbour; these few
are put together afterwards. A beginning shared by any number of conversations,
or a conversation repeated any number of times, so spreads over many shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.session import store

#: Conversations and turns in one shard, about; bounds a task's memory.
SHARD = 200_000
#: Turns compared at a time, so that one long conversation doesn't widen all rows.
WIDTH = 16
#: Stands where a conversation has no further turn; sorts before all ids.
NONE = -(1 << 63)

EMPTY = hashlib.sha256(b"").hexdigest()

PATH = "array<struct<a: bigint, b: bigint, size: bigint>>"
COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Nodes that lie within a shard are ready but for a parent that doesn't; the
#: others have a name (node), and a shard ends with a row of its outer paths.
PARTS = f"{COUNTS}, parent_conv_id long, ends_sha256 string, node string, parent string, ends string, shard int, first {PATH}, last {PATH}"
JOINTS = f"{COUNTS}, node string, parent string"
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Shard:
    """The nodes of some conversations, by depth and in the order of their turns.

    ``ids`` has two columns and a row for each turn; the turns of conversation i
    are rows offsets[i] to offsets[i + 1]. ``sizes`` holds their lengths.
    """

    def __init__(self, convs: np.ndarray, offsets: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.convs, self.ids, self.sizes = convs, ids, sizes
        lengths = np.diff(offsets)
        rows = np.argsort(convs, kind="stable")
        group = np.zeros(len(rows), np.int64)
        self.first = self.last = rows[0]
        self.levels = [self._level(rows, lengths[rows] == 0, np.zeros(1, np.int64), group[:1], np.zeros(1, np.int64))]
        for done in range(0, int(lengths.max()), WIDTH):
            going = lengths[rows] > done
            rows, group = rows[going], group[going]
            width = min(WIDTH, int(lengths[rows].max()) - done)
            turns = offsets[rows][:, None] + np.arange(done, done + width)
            there = np.arange(done, done + width) < lengths[rows][:, None]
            matrix = np.where(there[:, :, None], ids[np.where(there, turns, 0)], NONE).reshape(len(rows), -1)
            order = np.lexsort([convs[rows], *matrix.T[::-1], group])
            rows, group, matrix, turns, there = rows[order], group[order], matrix[order], turns[order], there[order]
            # The outer paths go on among the members of their last node.
            self.first = rows[0] if not done or lengths[self.first] > done else self.first
            self.last = rows[-1] if not done or lengths[self.last] > done else self.last
            changed = np.diff(group, prepend=-1) != 0
            for k in range(width):
                pair = matrix[:, 2 * k : 2 * k + 2]
                changed[1:] |= (pair[1:] != pair[:-1]).any(axis=1)
                # Conversations that have ended stand before the members.
                members, starts = np.flatnonzero(there[:, k]), np.flatnonzero(changed & there[:, k])
                begin = np.searchsorted(members, starts)
                ended = lengths[rows[members]] == done + k + 1
                self.levels.append(self._level(rows[members], ended, begin, group[starts], turns[starts, k]))
                group[members] = np.repeat(np.arange(len(starts)), np.diff(begin, append=len(members)))
        self._sum_up()

    def _level(self, rows: np.ndarray, ended: np.ndarray, begin: np.ndarray, parent: np.ndarray, turn: np.ndarray) -> dict[str, np.ndarray]:
        """Nodes whose members are ``rows`` from ``begin`` to the next one's."""
        return {
            "parent": parent,
            "turn": turn,
            "n_convs": np.diff(begin, append=len(rows)),
            "conv_id": np.minimum.reduceat(self.convs[rows], begin),
            "ends": rows[ended],
            "cuts": np.append(0, np.cumsum(np.add.reduceat(ended.astype(np.int64), begin))),
        }

    def _sum_up(self) -> None:
        """Sums over each node's subtree, from the deepest nodes up; and which
        nodes other shards may share."""
        for level in self.levels:
            size = np.zeros(1, np.int64) if level is self.levels[0] else self.sizes[level["turn"]]
            level |= {"n_children": np.zeros_like(level["parent"]), "n_leaves": np.zeros_like(level["parent"])}
            level["saved_tokens"] = (level["n_convs"] - 1) * size
        for above, level in zip(self.levels[-2::-1], self.levels[:0:-1]):
            level["n_leaves"] += level["n_children"] == 0
            np.add.at(above["n_children"], level["parent"], 1)
            np.add.at(above["n_leaves"], level["parent"], level["n_leaves"])
            np.add.at(above["saved_tokens"], level["parent"], level["saved_tokens"])
        top = self.levels[0]
        top["n_leaves"] += top["n_children"] == 0
        top["outer"] = np.ones(1, bool)
        for above, level in zip(self.levels, self.levels[1:]):
            level["outer"] = above["outer"][level["parent"]]
            level["outer"][1:-1] = False

    def nodes(self) -> Iterator[dict]:
        """A row of PARTS for each node."""
        names, above = {}, None
        for depth, level in enumerate(self.levels):
            ends, cuts = list(map(str, self.convs[level["ends"]].tolist())), level["cuts"].tolist()
            parents, outer, here = level["parent"].tolist(), level["outer"].tolist(), {}
            for i, counts in enumerate(zip(*(level[name].tolist() for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")))):
                row = dict(zip(("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), counts), depth=depth)
                text = ",".join(ends[cuts[i] : cuts[i + 1]])
                row["parent"] = names.get(parents[i]) if depth else None
                if outer[i]:
                    here[i] = row["node"] = name_node(row["parent"], self.ids[level["turn"][i]] if depth else None)
                    row["ends"] = text or None
                else:
                    row["ends_sha256"] = hashlib.sha256(text.encode()).hexdigest() if text else EMPTY
                    row["parent_conv_id"] = None if row["parent"] is not None else int(above["conv_id"][parents[i]])
                yield row
            names, above = here, level


def name_node(parent: str | None, turn: np.ndarray | None) -> str:
    """A name that all shards give to the same node."""
    return "" if turn is None else hashlib.sha256(parent.encode() + np.asarray(turn, "<i8").tobytes()).hexdigest()


def _joints(last: list[dict], first: list[dict]) -> Iterator[dict]:
    """What two neighbouring shards have both counted, for each node they share:
    ``last`` is the last path of one and ``first`` the first of the next."""
    shared = next((k for k, (x, y) in enumerate(zip(last, first)) if (x["a"], x["b"]) != (y["a"], y["b"])), min(len(last), len(first)))
    below = sum(turn["size"] for turn in last[:shared])
    node = parent = None
    for depth in range(shared + 1):
        turn = last[depth - 1] if depth else None
        parent, node = node, name_node(node, turn and (turn["a"], turn["b"]))
        yield {
            "depth": depth, "node": node, "parent": parent, "n_convs": 0, "n_children": -(depth < shared),
            "n_leaves": -(len(last) == shared), "saved_tokens": below,
        }
        below -= turn["size"] if turn else 0


def _table(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_pylist(rows, schema).to_batches()


def _shard_parts(paths: DataFrame) -> DataFrame:
    """Rows of PARTS from each partition of ``paths`` (conv_id, path)."""
    turn = pa.struct({name: pa.int64() for name in ("a", "b", "size")})
    longs = dict.fromkeys(("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"), pa.int64())
    texts = dict.fromkeys(("ends_sha256", "node", "parent", "ends"), pa.string())
    schema = pa.schema(longs | texts | {"shard": pa.int32(), "first": pa.list_(turn), "last": pa.list_(turn)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(whole) if (whole := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        path = table["path"].combine_chunks()
        offsets = np.append(0, np.cumsum(path.value_lengths().to_numpy()))
        a, b, sizes = (x.to_numpy() for x in path.flatten().flatten())
        shard, number = Shard(table["conv_id"].to_numpy(), offsets, np.stack([a, b], axis=1), sizes), TaskContext.get().partitionId()
        rows = [{"shard": number, "first": path[int(shard.first)].as_py(), "last": path[int(shard.last)].as_py()}]
        for row in shard.nodes():
            rows.append(row | {"shard": number})
            if len(rows) == 20_000:
                yield from _table(rows, schema)
                rows = []
        yield from _table(rows, schema)

    return paths.mapInArrow(run, PARTS)


def _counted_twice(parts: DataFrame) -> DataFrame:
    """Corrections for the nodes that neighbouring shards share; one row a shard is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            dict.fromkeys(("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64())
            | dict.fromkeys(("node", "parent"), pa.string())
        )
        for batch in batches:
            for pair in batch.to_pylist():
                yield from _table(list(_joints(pair["last"], pair["next"])), schema)

    pairs = parts.where("first IS NOT NULL").select("last", F.expr("lead(first) OVER (ORDER BY shard)").alias("next"))
    return pairs.where("next IS NOT NULL").mapInArrow(run, JOINTS)


def _hash_ends(parts: DataFrame) -> DataFrame:
    """The digest of the conversations that end at each shared node.

    A digest needs its text in order, so each node's is made by one task, which
    reads one piece of text from each shard and keeps none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = name, hashlib.sha256()
                state.update(ends.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema({"node": pa.string(), "ends_sha256": pa.string()})
    texts = parts.where("ends IS NOT NULL").select("node", "shard", "ends")
    return texts.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(run, "node string, ends_sha256 string")


def _turn_id(turn: Column) -> Column:
    """128 bits for a role and text, and the characters of the text."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.struct(
        F.greatest(F.xxhash64(role, text), F.lit(NONE + 1)).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.char_length(text).cast("long").alias("size"),
    )


def conversation_trie(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations in ``convs``.

    ``turns_col`` is an array of structs with role and text, null for none; a
    null role or text counts as empty. Ids must be whole numbers; repeated
    conversations all count. A node is named by its depth and its smallest
    member (conv_id); parent_conv_id is its parent's, null for the root. n_convs
    conversations begin with it. n_leaves and saved_tokens are sums over the
    subtree: saved_tokens adds up, in characters, each last turn that needs no
    second reading. ends_sha256 is the digest of the ids, joined by commas, of
    conversations that end there. No conversations, no nodes.
    """
    path = F.transform(F.coalesce(F.col(turns_col), F.array()), _turn_id).alias("path")
    paths = store(convs.select(F.col(id_col).cast("long").alias("conv_id"), path), "conversation-paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    parts = store(_shard_parts(paths.repartitionByRange(math.ceil(total / shard) or 1, "path", "conv_id")), "trie-parts")

    twice = _counted_twice(parts)
    shared = parts.where("node IS NOT NULL").select(twice.columns).unionByName(twice)
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), *sums)
    shared = store(shared.join(_hash_ends(parts), "node", "left").fillna(EMPTY, ["ends_sha256"]), "trie-shared")
    inner = parts.where("node IS NULL AND conv_id IS NOT NULL")
    open_ones = inner.where("parent IS NOT NULL").drop("parent_conv_id").select(shared.columns).unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent IS NULL").select(RESULT).unionByName(open_ones.join(parents, "parent", "left").select(RESULT))
