"""Find credentials in texts and tell live ones from copied examples.

Three patterns give the certain finds: assignments to a secret's name, cloud
access keys and long hexadecimal runs. Long mixed runs of letters and digits
are only suspects. Every value is then counted over the whole corpus: one that
few owners use looks live, one that many owners or distinct texts share is an
example that people copy. Suspects count as secrets only when they look live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.session import store

#: In order of precedence where two spans start together.
KINDS = ("assign", "access", "hex", "suspect")
#: A value with more owners than this is an example.
LIVE_OWNERS = 2
#: A suspect in more repositories than this is no credential of its owner.
LIVE_REPOSITORIES = 20

_ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SUSPECT = re.compile(r"[A-Za-z0-9_+=-]{20,}")

_SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.LongType()), T.StructField("value", T.LongType())]
    )
)


def _entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _looks_random(value: str) -> bool:
    return (
        any(c.isdigit() for c in value)
        and any(c.islower() for c in value)
        and any(c.isupper() for c in value)
        and _entropy(value) >= 3.5
    )


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all finds in a text, in code points."""
    text = text or ""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = bytearray(len(text))
    for start, _, end, _ in found:
        taken[start:end] = b"\1" * (end - start)
    for m in _SUSPECT.finditer(text):
        if _looks_random(m[0]) and 1 not in taken[m.start() : m.end()]:
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _fingerprint(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@F.pandas_udf(_SPANS)
def candidates(texts: pd.Series) -> pd.Series:
    """The finds of each text; values leave the worker as hashes only."""
    return pd.Series(
        [
            [{"start": a, "kind": k, "end": b, "value": _fingerprint(v)} for a, k, b, v in find_candidates(text)]
            for text in texts
        ]
    )


def _text_key(text_col: str) -> Column:
    return F.md5(F.coalesce(F.col(text_col), F.lit("")))


def secrets_by_text(
    docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str | None = None
) -> DataFrame:
    """One row per distinct text with finds: text_key (MD5 of the text) and
    spans (start, kind, end, n_owners, n_repositories, live), sorted.

    Owners and repositories are counted over all rows; nulls count as none.
    Without a ``repository_col`` each distinct text is a repository, so copies
    of a text don't make its values look like examples.
    Suspects that don't look live are left out, certain finds never are.
    """
    found = docs.select(
        _text_key(text_col).alias("text_key"),
        F.col(owner_col).alias("owner"),
        (F.col(repository_col) if repository_col else _text_key(text_col)).alias("repository"),
        candidates(F.col(text_col)).alias("spans"),
    )
    found = store(found.where(F.size("spans") > 0), "secrets")
    users = store(
        found.select("owner", "repository", F.explode(F.array_distinct(F.col("spans.value"))).alias("value"))
        .groupBy("value")
        .agg(F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories")),
        "secret-users",
    )
    live = (F.col("n_owners") <= LIVE_OWNERS) & (F.col("n_repositories") <= LIVE_REPOSITORIES)
    return (
        found.groupBy("text_key")
        .agg(F.first("spans").alias("spans"))
        .select("text_key", F.inline("spans"))
        .join(users, "value")
        .withColumn("live", live)
        .where((F.col("kind") < KINDS.index("suspect")) | F.col("live"))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "n_owners", "n_repositories", "live"))).alias("spans"))
    )


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str | None = None,
    output: str = "secrets",
) -> DataFrame:
    """``docs`` without its text, with the text's secrets in ``output``.

    Each row gets the array of spans that ``secrets_by_text`` describes,
    repeated rows too; null and empty texts get an empty array.
    """
    spans = store(secrets_by_text(docs, text_col, owner_col, repository_col), "secret-spans")
    keyed = docs.withColumn("_text_key", _text_key(text_col)).drop(text_col, output)
    spans = spans.select(F.col("text_key").alias("_text_key"), F.col("spans").alias(output))
    empty = F.array().cast(spans.schema[output].dataType)
    return keyed.join(spans, "_text_key", "left").drop("_text_key").withColumn(output, F.coalesce(F.col(output), empty))


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        parts, at = [], 0
        for span in found:
            if span["end"] > at:
                parts += [text[at : max(at, span["start"])], "<SECRET>" if span["start"] >= at else ""]
                at = span["end"]
        out.append("".join(parts) + text[at:])
    return pd.Series(out)


def mask_secrets(
    docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str | None = None
) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``<SECRET>``.

    All rows and columns stay. Texts without finds never leave their task;
    only the others are joined with their spans.
    """
    spans = store(secrets_by_text(docs, text_col, owner_col, repository_col), "secret-spans").select(
        F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans")
    )
    suspicious = F.size(candidates(F.col(text_col))) > 0
    masked = (
        docs.where(suspicious)
        .withColumn("_text_key", _text_key(text_col))
        .join(spans, "_text_key", "left")
        .withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(_masked(F.col(text_col), F.coalesce("_spans", F.array().cast(spans.schema["_spans"].dataType)))))
        .select(docs.columns)
    )
    return docs.where(~suspicious).unionByName(masked)
