"""Text helpers that reproduce Python string semantics with Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/split() see it: Unicode White_Space
# plus the four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
# A "word character" as Python's re module sees it in text patterns.
WORD_CHAR = r"[\p{L}\p{N}_]"


def java_literal(text: str) -> str:
    """Quote ``text`` so that a Java regular expression matches it literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, ...)."""
    return F.regexp_replace(col, r"(?U)^" + _WS + r"+|" + _WS + r"+$", "")


def collapse_ws(col: Column) -> Column:
    """Strip and turn every inner white-space run into one space."""
    return F.regexp_replace(strip_ws(col), r"(?U)" + _WS + r"+", " ")


def title_runs(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    This is Python's ``str.title``: ``node.js`` becomes ``Node.Js``, unlike
    Spark's ``initcap`` which only starts words after spaces.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def null_if_token(col: Column, tokens: list[str]) -> Column:
    """Null out text that is one of the given missing-value tokens."""
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def split_items(col: Column, separator: str = ",") -> Column:
    """Split a joined list on a literal separator (an empty array for null)."""
    return F.coalesce(F.split(col, java_literal(separator)), F.array().cast("array<string>"))


def skill_items(col: Column, stop_items: list[str]) -> Column:
    """Comma-joined skills as trimmed, lower-cased items, without stop items
    and items shorter than two characters."""
    items = F.transform(split_items(col), lambda s: F.lower(strip_ws(s)))
    return F.filter(items, lambda s: (F.length(s) > 1) & ~s.isin(stop_items))
