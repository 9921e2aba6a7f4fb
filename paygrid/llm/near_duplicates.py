"""Group near-duplicate documents by MinHash.

Texts with equal shingle sets form one class, so copies cost one comparison
at most. Classes that share a band of their MinHash signature land in one
bucket. Its most typical member is first compared with the others, which forms
stars and joins most groups cheaply. Where a bucket still holds several groups,
every link between them is then found: small buckets compare all members that
are apart, and members of large ones meet on their rarest shingles, which two
similar sets can't avoid sharing. Candidates are confirmed on their full
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.llm.minhash import band_keys, signature
from paygrid.llm.shingles import mix, shingle_set
from paygrid.operators.components import connected_components
from paygrid.session import store

#: Least similarity of two linked texts, in percent of the union of their shingles.
MIN_SIMILARITY = 75
#: Buckets with up to this many members compare all that are apart.
SMALL_BUCKET = 16
#: Counters for how many texts hold a shingle; shingles that share one only look more common.
COUNTERS = 1 << 20
#: Set sizes within this factor form one size class.
SIZE_STEP = 1.03
#: Tables of keys with up to this many rows (about 30 MB) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 400_000

_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("class", T.StringType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def _class_of(shingles: np.ndarray) -> str:
    """128 bits that stand for a set of shingles; an empty set has none."""
    if not len(shingles):
        return ""
    return "".join(f"{int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64)):016x}" for salt in (0, 0x5851F42D4C957F2D))


@F.pandas_udf(_SKETCH)
def sketch(texts: pd.Series) -> pd.DataFrame:
    """Set size, class and bands of each whole text."""
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        bands = band_keys(signature(shingles)).view(np.int64) if len(shingles) else []
        rows.append((len(shingles), _class_of(shingles), bands))
    return pd.DataFrame(rows, columns=["n_shingles", "class", "bands"])


def _similar(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def similar(leaves: pd.Series, centres: pd.Series) -> pd.Series:
        out, last, centre = [], None, None
        for text, other in zip(leaves, centres):
            if other != last:  # rows of one centre come together
                last, centre = other, shingle_set(other)
            leaf = shingle_set(text)
            common = len(np.intersect1d(leaf, centre, assume_unique=True))
            out.append(100 * common >= percent * (len(leaf) + len(centre) - common))
        return pd.Series(out, dtype="bool")

    return similar


def _small(keys: DataFrame) -> DataFrame:
    """The keys, marked for a broadcast if they are few enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _stars(members: DataFrame) -> DataFrame:
    """Candidate pairs (leaf, centre): each bucket's most typical member, which
    is in many full buckets, with the others."""
    centres = store(members.groupBy("band").agg(F.max_by("class", F.struct("weight", "class")).alias("centre")), "centres")
    pairs = members.select("band", F.col("class").alias("leaf")).join(centres, "band").where("leaf != centre")
    return store(pairs.select("leaf", "centre").distinct(), "candidates")


def _between(rows: DataFrame, key: str, possible: Column | None = None) -> DataFrame:
    """All pairs (leaf, centre) of classes that share a key but no label, and
    are ``possible``; there the leaf's columns begin with leaf_.

    The most frequent label of a key is its main one. Its members are only
    compared with those outside of it, so a large group costs no square.
    """
    counted = rows.groupBy(key, "label").agg(F.count("*").alias("n"))
    mixed = counted.groupBy(key).agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    rows = store(rows.join(mixed.where("labels > 1").select(key, "main"), key), "mixed-keys")
    leaves = rows.where("label != main").select(key, *(F.col(c).alias(f"leaf_{c}") for c in rows.columns if c not in (key, "main")))
    apart = F.expr("label != leaf_label AND (label = main OR leaf_class < class)")
    pairs = leaves.join(rows, key).where(apart if possible is None else apart & possible)
    return pairs.select(F.col("leaf_class").alias("leaf"), F.col("class").alias("centre")).distinct()


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """About how many of the texts hold a shingle, by its lowest bits; never too few."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle_set(text) % np.uint64(COUNTERS)).astype(np.int64), 1)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    parts = texts.select("text").mapInPandas(count, "counts binary").rdd
    return parts.map(lambda row: np.frombuffer(row["counts"], dtype=np.int32)).treeReduce(np.add)


def rare_keys(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which two sets share at least one if they are similar enough,
    the place of each key's shingle in the order, and whether the key is of the
    set's own size class.

    With all shingles in one order, two sets of sizes m <= n that have c in
    common share one among the first n - c + 1 of the larger set and the first
    m - c + 1 of the smaller. Similar sets have c >= p (m + n) / (100 + p), so
    a set gives its first shingles for each size class that the smaller set can
    be in. The order puts rare shingles first, so few other sets share them.
    """
    size = len(shingles)
    rarity = counts[(shingles % np.uint64(len(counts))).astype(np.int64)]
    order = np.lexsort((shingles, rarity))
    shingles, rarity = shingles[order], rarity[order]
    least = max(1, -(-percent * size // 100))
    keys, places = [], []
    for step in range(_size_class(least), _size_class(size) + 1):
        smaller = max(least, math.floor(SIZE_STEP**step))
        common = max(1, -(-percent * (smaller + size) // (100 + percent)))
        first = shingles[: max(0, size - common + 1)]
        # A shingle that no other text holds can't be shared.
        shared = np.flatnonzero(rarity[: len(first)] > 1)
        keys.append(mix(first[shared] ^ np.uint64(step)))
        places.append(shared)
    homes = np.arange(sum(map(len, keys))) >= sum(map(len, keys[:-1]))
    return np.concatenate(keys), np.concatenate(places), homes


def _size_class(size: int) -> int:
    return math.floor(math.log(size) / math.log(SIZE_STEP) + 1e-9)


def _sharing_rare(texts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (leaf, centre) that hold every link between the texts of
    different labels."""
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    @F.pandas_udf("size long, keys array<long>, places array<long>, homes array<boolean>")
    def rare(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            shingles = shingle_set(text)
            keys, places, homes = rare_keys(shingles, counts.value, percent)
            rows.append((len(shingles), keys.view(np.int64), places, homes))
        return pd.DataFrame(rows, columns=["size", "keys", "places", "homes"])

    found = texts.select("class", "label", rare("text").alias("rare"))
    found = found.select("class", "label", "rare.size", F.inline(F.arrays_zip("rare.keys", "rare.places", "rare.homes")).alias("key", "place", "home"))
    # What stands before the first common shingle of both sets isn't common.
    common = F.ceil(percent * (F.col("size") + F.col("leaf_size")) / (100 + percent) - 1e-6)
    possible = (F.col("size") - F.col("place") >= common) & (F.col("leaf_size") - F.col("leaf_place") >= common)
    found = store(found, "rare-shingles")
    # Sets only meet in the size class of the smaller one.
    home = found.where("home").select("key").distinct()
    return _between(found.join(home, "key", "left_semi").drop("home"), "key", possible)


def _remaining(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (leaf, centre) that hold every link between the groups
    of a bucket."""
    mixed = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    members = store(members.join(mixed.select("band"), "band", "left_semi"), "mixed-buckets")
    pairs = _between(members.where(F.col("size") <= SMALL_BUCKET).select("band", "class", "label"), "band")
    crowd = store(members.where(F.col("size") > SMALL_BUCKET).select("class", "label").distinct(), "crowded-classes")
    if crowd.limit(1).count():
        crowded = store(texts.join(_small(crowd), "class"), "crowded-texts")
        pairs = pairs.unionByName(_sharing_rare(crowded, percent)).distinct()
    return store(pairs, "candidates")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough, as edges."""
    leaves = _small(pairs).join(texts.select(F.col("class").alias("leaf"), F.col("text").alias("leaf_text")), "leaf")
    both = leaves.join(texts.select(F.col("class").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return both.where(_similar(percent)("leaf_text", "centre_text")).select(F.col("leaf").alias("src"), F.col("centre").alias("dst"))


def _row_key(id_col: str, text_col: str) -> Column:
    """The same for rows that repeat both id and text only."""
    return F.concat_ws(":", F.col(id_col).cast("string"), F.md5(F.coalesce(F.col(text_col), F.lit(""))))


def _groups(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """near_duplicates with the key of each row."""
    keyed = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    rows = store(keyed.withColumn("s", sketch("text")).select("doc_id", "row_key", "s.*"), "sketches")
    filled = rows.where("n_shingles > 0")
    band = filled.groupBy("class").agg(F.first("bands").alias("bands")).select("class", F.explode("bands").alias("band"))
    buckets = store(band.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = store(band.join(buckets, "band"), "members")
    weights = store(members.groupBy("class").agg(F.sum("size").alias("weight")), "weights")
    members = store(members.join(weights, "class").select("band", "class", "size", "weight"), "weighted-members")
    # One text for each class that may have a partner.
    first = store(filled.groupBy("class").agg(F.min("row_key").alias("row_key")), "first-of-class")
    wanted = first.join(weights.select("class"), "class", "left_semi")
    texts = store(keyed.select("row_key", "text").join(_small(store(wanted, "wanted")), "row_key").dropDuplicates(["class"]).select("class", "text"), "texts")

    links, labels = store(_confirmed(_stars(members), texts, percent), "links"), None
    if links.limit(1).count():
        labels = connected_components(links).withColumnRenamed("v", "class")
        members = members.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    else:
        members = members.withColumn("label", F.col("class"))
    found = store(_confirmed(_remaining(members, texts, percent), texts, percent), "links")
    if found.limit(1).count():
        labels = connected_components(links.unionByName(found)).withColumnRenamed("v", "class")

    names = filled.groupBy("class").agg(F.min("doc_id").alias("first_id"))
    if labels is not None:
        linked = store(names.join(labels, "class"), "linked-classes")
        best = store(linked.groupBy("label").agg(F.min("first_id").alias("group_id")), "groups")
        linked = store(linked.join(best, "label").select("class", "group_id"), "group-of-class")
        names = names.join(linked, "class", "left").select("class", F.coalesce("group_id", "first_id").alias("first_id"))
    grouped = filled.join(store(names, "class-names"), "class")
    alone = rows.where("n_shingles = 0").withColumn("first_id", F.col("doc_id"))
    return grouped.unionByName(alone).select(
        "doc_id", "row_key", "n_shingles", F.col("first_id").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = MIN_SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    component_id is the smallest id among all documents reachable over links;
    kept marks the document that has it. A text without words is linked with
    nothing and is its own component. Rows that repeat an id each get their
    own result. Rows without an id join groups but never name one, unless no
    member has an id; then component_id is null and all members are kept.
    """
    return _groups(docs, id_col, text_col, percent).drop("row_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group, and one of rows that repeat it."""
    kept = _groups(docs, id_col, text_col, percent).where("kept").groupBy(F.col("row_key").alias("_row_key"))
    kept = store(kept.agg((F.count("*") > 1).alias("_repeated")), "kept-rows")
    found = docs.withColumn("_row_key", _row_key(id_col, text_col)).join(_small(kept), "_row_key")
    if not kept.where("_repeated").limit(1).count():
        return found.select(docs.columns)
    once = found.where("_repeated").dropDuplicates(["_row_key"])
    return found.where("NOT _repeated").unionByName(once).select(docs.columns)
