"""Listing field rules: experience, city, posting date, employer tier,
seniority, role family and metro."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygrid.dictionaries import (
    CITY_ALIASES,
    COMPANY_TIERS,
    DEFAULT_ROLE_FAMILY,
    DEFAULT_SENIORITY,
    DEFAULT_TIER,
    REMOTE_LOCATIONS,
    ROLE_FAMILIES,
    SENIORITY_MARKERS,
    TIER_ORDINAL,
    TITLE_NOISE_TERMS,
    UNKNOWN_COMPANY_VALUES,
)
from paygrid.functions.numbers import mean_of_numbers, py_round
from paygrid.functions.text import WORD_CHAR, collapse_ws, java_literal, strip_ws, title_runs

UNKNOWN = "Unknown"
_RELATIVE_DATE = r"(?iU)^([0-9]+)\s+(day|days|week|weeks|month|months)\s+ago"
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def experience_years(col: Column) -> Column:
    """Years of experience from free text: 0 for freshers, else the mean of
    every number to one decimal (units are ignored)."""
    return (
        F.when(col.isNull(), F.lit(None).cast("double"))
        .when(F.lower(col).contains("fresher"), F.lit(0.0))
        .otherwise(py_round(mean_of_numbers(col), 1))
    )


def city_from_location(col: Column) -> Column:
    """The text before the first comma, trimmed; remote-work variants become
    ``Remote`` and a missing location ``Unknown``."""
    first = strip_ws(F.substring_index(col, ",", 1))
    return (
        F.when(col.isNull(), F.lit(UNKNOWN))
        .when(F.lower(collapse_ws(first)).isin(REMOTE_LOCATIONS), F.lit("Remote"))
        .otherwise(first)
    )


def posting_date(col: Column, as_of: Column) -> Column:
    """Resolve ``N day(s)/week(s)/month(s) ago`` against ``as_of`` and keep a
    leading ISO date; anything else, or an impossible date, is null."""
    text = strip_ws(col)
    n = F.regexp_extract(text, _RELATIVE_DATE, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(text, _RELATIVE_DATE, 2))
    days_per_unit = F.when(unit.startswith("day"), 1).when(unit.startswith("week"), 7).otherwise(30)
    # Dates start with the year 1; anything before it is null.
    span = F.date_diff(as_of, F.lit("0001-01-01").cast("date")).cast("bigint")
    days = F.least(n, span + 1) * days_per_unit
    relative = F.when(n.isNotNull() & (days <= span), F.date_sub(as_of, F.least(days, span).cast("int")))
    iso = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    return (
        F.when(text.rlike(_RELATIVE_DATE), relative)
        .when(text.rlike(_ISO_DATE_PREFIX), iso)
        .otherwise(F.lit(None).cast("date"))
    )


def _any_fragment(text: Column, fragments: list[str]) -> Column:
    """True when any fragment occurs in the text as a plain substring.

    One alternation of quoted literals keeps the generated code small; a
    long chain of ``contains`` tests overflows whole-stage code generation.
    """
    return text.rlike("|".join(java_literal(f) for f in fragments))


def company_tier(col: Column, tiers=COMPANY_TIERS, default: str = DEFAULT_TIER) -> Column:
    """Pay tier of an employer by prioritised substring fragments."""
    name = F.lower(strip_ws(col))
    expr = F.when(col.isNull() | name.isin(UNKNOWN_COMPANY_VALUES), F.lit(default))
    for label, fragments in tiers:
        expr = expr.when(_any_fragment(name, fragments), F.lit(label))
    return expr.otherwise(F.lit(default))


def tier_ordinal(col: Column) -> Column:
    """Model ordinal of a tier label; unknown labels count 0."""
    expr = F.lit(0)
    for label, value in TIER_ORDINAL.items():
        expr = F.when(col == label, F.lit(value)).otherwise(expr)
    return expr


def seniority(title: Column) -> Column:
    """Seniority 0-4 from markers standing between spaces in the raw title."""
    padded = F.concat(F.lit(" "), F.lower(F.coalesce(title, F.lit(""))), F.lit(" "))
    expr = None
    for level, markers in SENIORITY_MARKERS:
        hit = _any_fragment(padded, [f" {m} " for m in markers])
        expr = F.when(hit, F.lit(level)) if expr is None else expr.when(hit, F.lit(level))
    return expr.otherwise(F.lit(DEFAULT_SENIORITY))


# Noise terms longest first, so "internship" is removed before "intern".
_NOISE_PATTERN = (
    "(?iu)(?<!" + WORD_CHAR + ")("
    + "|".join(java_literal(t) for t in sorted(TITLE_NOISE_TERMS, key=len, reverse=True))
    + ")(?!" + WORD_CHAR + ")"
)


def role_family(title: Column) -> Column:
    """One of the role families (or ``Other Tech``) from a title, after
    removing seniority and noise words; families are tried in priority order
    by substring."""
    text = F.lower(strip_ws(F.coalesce(title, F.lit(UNKNOWN))))
    text = collapse_ws(F.regexp_replace(text, _NOISE_PATTERN, " "))
    expr = None
    for family, keywords in ROLE_FAMILIES:
        hit = _any_fragment(text, keywords)
        expr = F.when(hit, F.lit(family)) if expr is None else expr.when(hit, F.lit(family))
    return expr.otherwise(F.lit(DEFAULT_ROLE_FAMILY))


def metro(city: Column, aliases: dict[str, str] = CITY_ALIASES) -> Column:
    """Fold suburbs and spellings into their metro; title-case other cities."""
    alias_map = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    name = strip_ws(F.coalesce(city, F.lit(UNKNOWN)))
    alias = F.try_element_at(alias_map, F.lower(name))
    return F.coalesce(alias, title_runs(name))


def title_group_key(title: Column) -> Column:
    """First three words of the lower-cased title after every character
    outside a-z, 0-9 and space becomes a space."""
    cleaned = F.regexp_replace(F.lower(title), "[^a-z0-9 ]", " ")
    words = F.split(F.trim(cleaned), " +")
    return F.array_join(F.slice(words, 1, 3), " ")
