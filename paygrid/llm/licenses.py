"""Recognise licence wording in texts with token automata.

A licence is a template of words with two marks: ``[words]`` is optional and
``{n}`` stands for up to n words of any kind, such as a name or a year. Each
template becomes a small automaton over words; a text holds the licence where
the automaton accepts a run of its words, so all mandatory wording must match
exactly. Words are those of ``passages.words_of``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.passages import merge_spans, words_of

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, template): usual notices, and the openings of full licence texts.
TEMPLATES = [
    ("mit-notice", "[this {4} is] [released] [licensed] [distributed] under the [terms of the] MIT license"),
    ("apache-2.0", "licensed under the Apache license [version] 2.0 [the license]"),
    ("gpl-notice", "[this {4} is] licensed under the [terms of the] GNU [lesser] [affero] general public license [as published by the free software foundation] [either] version {1}"),
    ("cc-by", "licensed under [a] [the] CC BY [NC] [SA] [ND] {2} [license]"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [noncommercial] [sharealike] [noderivatives] {2} [international] license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [the software] to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    ),
    (
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
]

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
    "score double"
)


class Automaton:
    """States 0..n; from each, steps (word or None for any word, next state)."""

    def __init__(self, template: str) -> None:
        self.steps: list[list[tuple[bytes | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        mandatory: list[bytes] = []
        opened: int | None = None
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened = self._last()
            elif part == "]":
                self.skips[opened].append(self._last())
                opened = None
            elif part[0] == "{":
                first = self._last()
                for _ in range(int(part[1:-1])):
                    self._add(None)
                for state in range(first, self._last()):
                    self.skips[state].append(self._last())
            else:
                for word in words_of(part):
                    self._add(word)
                    if opened is None:
                        mandatory.append(word)
        #: The rarest-looking mandatory word: texts without it can't match.
        self.anchor = max(mandatory, key=len)
        self.starts = {word for state in self._reach({0}) for word, _ in self.steps[state]}

    def _last(self) -> int:
        return len(self.steps) - 1

    def _add(self, word: bytes | None) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self.steps.append([])
        self.skips.append([])

    def _reach(self, states: set[int]) -> set[int]:
        """The states, and those behind optional parts that follow them."""
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accept(self, words: list[bytes], start: int) -> int | None:
        """End of the longest accepted run of words from ``start``, if any."""
        states, end = self._reach({0}), None
        for at in range(start, len(words)):
            word = words[at]
            states = self._reach({to for s in states for want, to in self.steps[s] if want is None or want == word})
            if not states:
                break
            if self._last() in states:
                end = at + 1
        return end


class LicenseFinder:
    """All phrases and templates, compiled."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> None:
        self.phrases = [(words_of(phrase), label) for phrase, label in phrases.items()]
        self.automata = [(label, Automaton(template)) for label, template in templates]

    def find(self, text: str | None) -> tuple:
        """The values of RESULT for one text."""
        words = words_of(text)
        present = set(words)
        places, labels, spans = [], set(), []
        for phrase, label in self.phrases:
            if present.issuperset(phrase):
                for at in _positions(words, phrase[0]):
                    if words[at : at + len(phrase)] == phrase:
                        places.append(at)
                        labels.add(label)
                        spans.append((at, at + len(phrase)))
        full = set(labels)
        for label, automaton in self.automata:
            if automaton.anchor in present:
                for word in automaton.starts & present:
                    for at in _positions(words, word):
                        if (end := automaton.accept(words, at)) is not None:
                            full.add(label)
                            spans.append((at, end))
        covered = sum(b - a for a, b in merge_spans(spans))
        return (
            len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels), sorted(full),
            covered / len(words) if words else 0.0,
        )


def _positions(words: list[bytes], word: bytes) -> list[int]:
    return [i for i, w in enumerate(words) if w == word]


def find_licenses(docs: DataFrame, text_col: str = "text", output: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``output``: n_words; n_base, first_word and
    last_word of the phrases' places; base_labels; labels (templates too); and
    score, the share of the text's words that is licence wording.

    Each row gets its own result, repeated rows too. Null and empty texts have
    no words, null places and score 0. An existing column ``output`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def find(texts: pd.Series) -> pd.DataFrame:
        finder = LicenseFinder()
        frame = pd.DataFrame([finder.find(text) for text in texts], columns=[c.split()[0] for c in RESULT.split(", ")])
        return frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(output, find(F.col(text_col)))
