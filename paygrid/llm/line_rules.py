"""Quality rules for texts: repetition, and lines that a host repeats.

All work is done by Spark's own functions. Lines are normalised and hashed,
the distinct documents of each host that hold a line are counted, lines above
the limit are taken as boilerplate and removed from the texts, and a document
that loses too many of its words that way is rejected. Copies of one text count as one document, so a
text doesn't turn into boilerplate by being copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.session import store

MIN_WORDS = 50
#: Most words, in percent, that may stand in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate in more distinct documents of a host than this, however large the host is.
LINE_DOCS = 20
#: Least share of its words that a document must keep.
MIN_LEFT = 0.3

_SPACE = r"[ \t-\r]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for the row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are sorted by hash, which puts equal ones side by side; the places
    of those with an equal neighbour are then sorted, and each covers the
    words up to the next place, three at most.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")),
    )

    def places(ordered: Column) -> Column:
        def repeated(window: Column, k: Column) -> Column:
            before, after = F.get(ordered, k - 1)["h"], F.get(ordered, k + 1)["h"]
            return F.coalesce((window["h"] == before) | (window["h"] == after), F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda window: window["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n,
        )

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.sort_array(windows), lambda w: _let(places(w), covered)))


def _normal_lines(text: Column) -> Column:
    """The text's lines in order, without regard to case, numbers and spacing."""
    normal = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[ \t\x0B\f\r]+", " ")
    return F.transform(F.split(normal, "\n"), lambda line: F.trim(line))


def _lines(text: Column) -> Column:
    """Hash and number of words of each line that has a word, in order."""
    return F.transform(
        F.filter(_normal_lines(text), lambda line: line != ""),
        lambda line: F.struct(F.xxhash64(line).alias("line"), (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words")),
    )


def _without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines whose hashes are in ``dropped``."""
    return _let(
        _normal_lines(text),
        lambda normal: F.array_join(
            F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(dropped, F.xxhash64(F.get(normal, i)))), "\n"
        ),
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text, nulls counting as empty:
    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\u000b\f\r")) != "")
    measures = _let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    return docs.withColumns(
        {
            "_measures": measures,
            "n_symbols": (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"),
            "n_dup_lines": _let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        }
    ).withColumns({name: F.col("_measures")[name] for name in ("n_words", "word_chars", "n_repeat_words")}).drop("_measures")


def apply_rules(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", host_col: str = "source") -> DataFrame:
    """The id of every document with its measures, the rules' verdicts and its cleaned text.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEAT_PERCENT of
    them in repeated windows. n_boilerplate: words in lines that more than
    LINE_DOCS distinct documents of the host hold. clean_text: the text without
    those lines. kept: not base_failed, and at least MIN_LEFT of the words are left.
    Every row gets its result, repeated rows too. Null texts are empty and
    fail; rows without a host share one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), text.alias("text")
    ).withColumn("copy", F.xxhash64("text", F.length("text")))
    lines = store(
        texts.select("host", "copy", _lines(F.col("text")).alias("lines")).dropDuplicates(["host", "copy"]), "text-lines"
    )
    common = store(
        lines.select("host", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") > LINE_DOCS)
        .select("host", "line"),
        "common-lines",
    )
    lost = store(
        lines.select("host", "copy", F.inline("lines"))
        .join(common, ["host", "line"])
        .groupBy("host", "copy")
        .agg(F.sum("words").alias("n_boilerplate"), F.collect_set("line").alias("dropped")),
        "boilerplate-words",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_boilerplate") >= MIN_LEFT * F.col("n_words")
    return (
        text_measures(texts)
        # There may be as many texts with boilerplate as texts, too many to broadcast.
        .join(lost.hint("merge"), ["host", "copy"], "left")
        .withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & left).alias("kept"), "n_boilerplate",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without_lines(F.col("text"), F.col("dropped"))).alias("clean_text"),
        )
    )
