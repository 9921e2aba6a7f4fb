"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with bins of variable capacity: the longest piece goes
first into the open bin that it fills best. If none has room, a bin opens of
the size with the least cost for each unit that it can still be filled with.
At the end every bin shrinks to the smallest permitted length that holds its
contents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs besides its length, in units of length.
OVERHEAD = 32
#: Documents that one task packs together; bounds its memory.
SHARD_DOCS = 100_000

BIN = "bin_id string, capacity long, used long, doc_ids array<long>, pieces array<struct<doc_id: long, start: long, length: long>>"


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """(capacity, indexes of the lengths in it) for each bin.

    No length may exceed the largest capacity; lengths of 0 take no room.
    """
    sizes = sorted(capacities)
    left = sum(lengths)
    bins: list[list[int]] = []
    used: list[int] = []
    # room[n]: open bins with n units free; bit n of ``free`` is set if any.
    room: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    free = 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        length = lengths[i]
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space = min((s for s in sizes if s >= length), key=lambda s: ((s + overhead) / max(1, min(s, left)), s))
            chosen = len(bins)
            bins.append([])
            used.append(0)
        bins[chosen].append(i)
        used[chosen] += length
        room[space - length].append(chosen)
        free |= 1 << (space - length)
        left -= length
    return [(next(s for s in sizes if s >= n), members) for n, members in zip(used, bins)]


def pack_documents(
    docs: DataFrame,
    length_col: str,
    id_col: str = "doc_id",
    capacities: tuple[int, ...] = CAPACITIES,
    overhead: int = OVERHEAD,
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """One row per sequence: bin_id, its capacity, the units used, doc_ids, and
    pieces (doc_id, start, length) in the order they fill it.

    A document longer than the largest capacity is cut into pieces. Every row
    of ``docs`` is packed, repeated rows as often as they occur; rows of null,
    zero or negative length are packed as empty pieces, so no id is lost. Rows
    are dealt evenly to tasks that pack up to about ``shard_docs`` each,
    whatever their ids. Each task can leave one bin of any size part-filled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.greatest(F.lit(0), F.coalesce(F.col(length_col), F.lit(0))).cast("long").alias("length"))
    shards = max(1, math.ceil(rows.count() / shard_docs))
    largest = max(capacities)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        pieces = [
            (None if doc == "" else int(doc), start, min(largest, length - start))
            for batch in batches
            for doc, length in zip(batch["doc_id"], batch["length"])
            for start in range(0, max(1, length), largest)
        ]
        out = []
        for k, (capacity, members) in enumerate(pack([p[2] for p in pieces], capacities, overhead)):
            inside = [pieces[i] for i in members]
            out.append(
                (
                    f"{shard}-{k}", capacity, sum(p[2] for p in inside), list(dict.fromkeys(p[0] for p in inside)),
                    [{"doc_id": d, "start": s, "length": n} for d, s, n in inside],
                )
            )
            if len(out) == 5000:
                yield pd.DataFrame(out, columns=["bin_id", "capacity", "used", "doc_ids", "pieces"])
                out = []
        if out:
            yield pd.DataFrame(out, columns=["bin_id", "capacity", "used", "doc_ids", "pieces"])

    # Ids go as text, since pandas would round a long next to a null.
    return rows.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).repartition(shards).mapInPandas(run, BIN)
