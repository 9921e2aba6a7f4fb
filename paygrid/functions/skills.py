"""Whole-word skill tagging of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygrid.dictionaries import SKILL_TERMS
from paygrid.functions.text import WORD_CHAR, java_literal

# Characters that match s, k and i when case is ignored, but that lower() keeps
# or turns into something else.
_FOLD_FROM, _FOLD_TO = "ſKİı", "skii"

_BETWEEN_WORDS = WORD_CHAR.replace("[", "[^", 1) + "+"


def skill_label(term: str) -> str:
    """Display label of a term: short terms upper-case, others title-case."""
    return term.upper() if len(term) <= 3 else term.title()


def skill_pattern(term: str) -> str:
    """Whole-word pattern of a term in lower-cased text (no word character on
    either side, in the Unicode sense)."""
    return "(?<!" + WORD_CHAR + ")" + java_literal(term) + "(?!" + WORD_CHAR + ")"


def tag_skills(text: Column, terms: list[str] | None = None) -> Column:
    """Labels of the dictionary terms named in the text, in dictionary order.

    The lower-cased text is split into words once, and terms of one word are
    looked up among them. Only terms with a space, dot or hyphen are searched
    by a regular expression, in texts that a substring test lets through.
    """
    terms = SKILL_TERMS if terms is None else terms
    folded = F.lower(F.translate(text, _FOLD_FROM, _FOLD_TO))
    compound = [term for term in terms if not term.isalnum()]
    phrases = [F.when(folded.contains(term) & folded.rlike(skill_pattern(term)), F.lit(term)) for term in compound]
    named = F.split(folded, _BETWEEN_WORDS)
    if phrases:
        named = F.concat(named, F.array_compact(F.array(*phrases)))
    # The first argument's order is kept.
    found = F.array_intersect(F.array(*map(F.lit, terms)), named)
    labels = F.create_map(*(F.lit(part) for term in dict.fromkeys(terms) for part in (term, skill_label(term))))
    seen = F.array_distinct(F.transform(found, lambda term: F.element_at(labels, term)))
    return F.coalesce(seen, F.array().cast("array<string>"))
