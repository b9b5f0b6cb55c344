"""Quality rules: a table of thresholds compiled into one projection over each text.

Every measure is a built-in Spark expression over the row itself, so a scan with these rules needs
no shuffle and no Python worker, however large a text or a source is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shared import BLANKS, let, set_aside
from chandlery.sources import read_table

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine er für im ist mit nicht sich sie und von zu "
    "au avec dans de du en est et il la le les par pas pour que qui sur un une "
    "al como con del el es las lo los más no para por se su una y"
).split()


class Threshold(NamedTuple):
    """One rule: ``part / whole`` must lie within the limits; texts with ``whole`` = 0 pass."""

    name: str
    part: str
    whole: str
    at_least: float = 0.0
    at_most: float = float("inf")


# Limits that running prose in any of the four languages keeps by a wide margin.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", 1.5, 20.0),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.3),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Threshold("shouted_words", "n_shouted", "n_words", at_most=0.5),
)


def _repeated_window_words(words: Column, size: int) -> Column:
    """Words that lie in a ``size``-word window occurring at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"])))
        first = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(starts, first, lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")))["n"]

    def within(hashed: Column) -> Column:
        last = F.size(hashed) - (size - 1)
        neighbours = F.arrays_zip(*[F.slice(hashed, k + 1, last) for k in range(size)])
        windows = F.transform(neighbours, lambda x: F.xxhash64(x))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) <= size, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), within))


def measures(text: Column, window: int = 5) -> Column:
    """A struct of counts over the whole text; null counts as empty."""

    def over_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            _repeated_window_words(words, window).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(F.rtrim(w, F.lit(".,;:!?"))).isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(words, lambda w: (F.upper(w) == w) & w.rlike(r"\p{Lu}{2}"))).alias("n_shouted"))

    def over_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    def over_text(whole: Column) -> Column:
        def length_without(chars: str) -> Column:
            return F.char_length(F.translate(whole, chars, ""))

        words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
        lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")
        return F.struct(
            let(words, over_words).alias("words"), let(lines, over_lines).alias("lines"),
            length_without(BLANKS).alias("word_chars"),
            (F.char_length(whole) - length_without(SYMBOLS)).alias("n_symbols"))

    # One expression that Spark keeps whole: a bare struct would be computed anew for each field read.
    return let(F.coalesce(text, F.lit("")), over_text)


def failed_rules(thresholds: Sequence[Threshold], counts: Column) -> Column:
    """The names of the rules that a struct of counts breaks, as one array expression."""
    broken = []
    for rule in thresholds:
        part, whole = counts[rule.part], counts[rule.whole]
        outside = (part < whole * rule.at_least)
        if rule.at_most != float("inf"):
            outside |= part > whole * rule.at_most
        broken.append(F.when((whole > 0) & outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


COUNTS = {"n_words": "words", "word_chars": None, "n_symbols": None, "n_lines": "lines", "n_dup_lines": "lines",
          "n_repeat_words": "words", "n_stop_words": "words", "n_shouted": "words"}  # each with its part of ``measures``


def verdict(text: Column, thresholds: Sequence[Threshold] = THRESHOLDS, min_words: int = 10,
            max_repeat_percent: int = 20) -> Column:
    """A struct of the counts, ``base_failed``, ``failed_rules`` and ``kept`` for one text.

    It is a single expression, so a filter on ``kept`` that Spark moves below the projection still
    measures every text once, not once for each count the verdict refers to.
    """
    def judged(counts: Column) -> Column:
        failed = ((counts["n_words"] < min_words)
                  | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]))
        return let(failed_rules(thresholds, counts), lambda rules: F.struct(
            *[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"), rules.alias("failed_rules"),
            (~failed & (F.size(rules) == 0)).alias("kept")))

    def flat(measured: Column) -> Column:
        return F.struct(*[(measured[part][c] if part else measured[c]).cast("long").alias(c) for c, part in COUNTS.items()])

    return let(measures(text), lambda measured: let(flat(measured), judged))


def score_quality(documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text: str = "text",
                  min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Add the counts, ``base_failed``, ``failed_rules`` and ``kept`` to every row of ``documents``.

    A row fails outright with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of its words in repeated windows; the thresholds judge the rest.
    A null or empty text has no words and so fails. Repeated rows are judged alike; input columns
    named like an added one are replaced.
    """
    added = [*COUNTS, "base_failed", "failed_rules", "kept"]
    rows, held = set_aside(documents, (text,), added)
    judged = verdict(F.col(text), thresholds, min_words, max_repeat_percent)
    return (rows.withColumn("_verdict", judged)
            .select("*", *[F.col(f"_verdict.{c}") for c in added]).select(*held, *added))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.drop("text")


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns. Null and empty texts go."""
    return documents.where(verdict(documents["text"])["kept"])
