"""Quality rules as a short-circuit cascade of DataFrame expressions.

Each rule is a condition that rejects a text. A sample of texts tells how many characters a rule
reads and how many texts it rejects; the cascade then asks the rule first that rejects most for its
reading, and no later rule looks at a text that an earlier one has rejected. The order changes the
speed alone: a text is kept if no rule rejects it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldscope.llm.frames import keyed

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A regular expression takes about this many times as long for a character as a plain replacement.
PATTERN_COST = 3


class Rule(NamedTuple):
    """A condition that rejects a text, and its cost in characters read."""

    rejects: Column
    cost: Column


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\t\n\v\f\r", "     "), " "), "")


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur at least twice."""

    def covered(pairs: Column) -> Column:
        def value(i):
            return F.get(pairs, i)["value"]

        twice = F.filter(pairs, lambda pair, i: pair["value"].eqNullSafe(F.when(i > 0, value(i - 1))) | pair["value"].eqNullSafe(value(i + 1)))
        starts = F.sort_array(F.transform(twice, lambda pair: pair["at"]))
        return let(starts, lambda s: F.aggregate(F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda n, step: n + step))

    def count(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(pairs, covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = let(hashes, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(WINDOW)))))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(0)


def _text_length_without(text: Column, marks: str) -> Column:
    return F.length(F.translate(text, marks, ""))


def measured(texts: DataFrame) -> DataFrame:
    """``key, id, text`` with counts of words, their characters, symbols, repeated lines and repeated words.

    A null text counts as an empty one. Characters are code points. A repeated line has a word and
    equals an earlier line; repeated words lie in windows of five words found more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\v\f\r", "")) > 0)
    counts = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words")))
    rows = texts.select("key", "id", text.alias("text"), counts.alias("counts"), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return rows.select(
        "key", "id", "text", "counts.n_words",
        _text_length_without(F.col("text"), " \t\n\v\f\r").cast("long").alias("word_chars"),
        (F.length("text") - _text_length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        "n_dup_lines", "counts.n_repeat_words",
    )


def rules() -> dict[str, Rule]:
    """The rules for a row of :func:`measured`, by name. Comparing counts costs as much as one character."""
    text, n = F.col("text"), F.col("n_words")
    counted, once = F.lit(1), 1 + F.length("text")
    matched = 1 + PATTERN_COST * F.length("text")
    capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
    return {
        "few words": Rule(n < 10, counted),
        "repeated words": Rule(100 * F.col("n_repeat_words") > 20 * n, counted),
        "many symbols": Rule(10 * F.col("n_symbols") > n, counted),
        "repeated lines": Rule(3 * F.col("n_dup_lines") > F.size(F.split(text, "\n")), once),
        "long or short words": Rule(~F.col("word_chars").between(2 * n, 20 * n), counted),
        "capitals": Rule(2 * capitals > F.col("word_chars"), matched),
        "exclamations": Rule(2 * (F.length(text) - _text_length_without(text, "!?")) > n, once),
        "few letters": Rule(2 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < F.col("word_chars"), matched),
    }


def cascade(sample: DataFrame, rules: dict[str, Rule]) -> list[str]:
    """The names of the rules, those first that reject most rows of a sample for what they cost.

    Rules that reject nothing go by their cost, and ties by name, so one sample always gives one order.
    """
    measures = [F.struct(F.count_if(rule.rejects).alias("rejected"), F.sum(rule.cost).alias("cost")) for rule in rules.values()]
    found = dict(zip(rules, sample.agg(F.array(*measures)).first()[0]))
    return sorted(rules, key=lambda name: (-found[name].rejected / (found[name].cost or 1), found[name].cost or 0, name))


def judged(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """:func:`measured` rows of ``docs`` with ``kept``: whether no rule rejects the text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts are
    rejected for their few words. Rows that repeat an id are judged each. At most ``sample_rows``
    texts are drawn to order the rules.
    """
    texts, conditions = keyed(docs), rules()
    rows = measured(texts)
    order = cascade(measured(texts.sample(0.05, seed=1).limit(sample_rows)), conditions)
    rejected = F.when(conditions[order[0]].rejects, True)
    for name in order[1:]:
        rejected = rejected.when(conditions[name].rejects, True)
    return rows.withColumn("kept", ~rejected.otherwise(False)).drop("text")
