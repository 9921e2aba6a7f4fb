"""Numeric helpers: Python-compatible rounding and number mining in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"


def py_round(col: Column, places: int) -> Column:
    """Round like Python's ``round``: on the exact binary value, ties to even.

    ``format_number`` formats with the exact binary expansion and half-even
    rounding; Spark's ``round``/``bround`` work on the shortest decimal
    representation instead and disagree at ties such as 2.675.
    """
    return F.regexp_replace(F.format_number(col, places), ",", "").cast("double")


def fixed_text(col: Column, places: int) -> Column:
    """The value written with ``places`` decimals, as Python's ``f"{x:.nf}"``."""
    return F.regexp_replace(F.format_number(col, places), ",", "")


def numbers_in(col: Column) -> Column:
    """Every unsigned number in the text, as doubles, in order."""
    found = F.regexp_extract_all(col, F.lit(NUMBER_PATTERN), F.lit(0))
    return F.transform(found, lambda x: x.cast("double"))


def mean_of_numbers(col: Column) -> Column:
    """Mean of every unsigned number in the text; null when there is none."""
    nums = numbers_in(col)
    total = F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(nums) > 0, total / F.size(nums))


def md5_bucket(col: Column) -> Column:
    """The first 8 hex digits of the MD5 of the text, as an unsigned integer.

    DuckDB computes the same value with ``('0x' || md5(x)[1:8])::bigint``,
    so splits and samples built on it are reproducible outside Spark.
    """
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint")


def exact_mean(col: Column, scale: int = 2) -> Column:
    """Mean whose value does not depend on partitioning or row order.

    Values are summed as decimals, so the rounding of the result cannot move
    when partial sums arrive in a different order.
    """
    return F.avg(col.cast(f"decimal(30,{scale})")).cast("double")
