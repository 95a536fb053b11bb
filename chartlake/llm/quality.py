"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one measure of the text; a document is kept if all measures lie within
their bounds. Measures and rules are column expressions, so the whole check runs where the
text is scanned and needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import shingle_hashes, word_list

#: Words per window when looking for repeated passages within a text.
WINDOW = 8
#: Characters that mark markup, code or debris rather than prose.
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

#: Very common words of English, French, German and Spanish prose.
STOP_WORDS = """
the of and to in a is that for on with as by at this be are from or was not it an have
de la le les et des un une du en que qui dans pour est sur au par pas
der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch
el los las y del se por con no su al lo mi
""".split()


class Rule(NamedTuple):
    """A measure and the least and greatest value it may have; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


#: Production thresholds. Ratios are per word unless the name says otherwise.
RULES = [
    Rule("n_words", 20, None),
    Rule("repeat_ratio", None, 0.3),
    Rule("mean_word_chars", 2, 12),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("stutter_ratio", None, 0.2),
    Rule("dup_line_ratio", None, 0.5),
]
#: The rules that alone decide ``base_failed``.
BASE = ("n_words", "repeat_ratio")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``MEASURES`` and, per text, stop words, stutters and lines.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words inside any 8-word window found at least twice in the text. A null text has
    no words and no lines. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, hashes, marks, starts = map(F.col, ("_words", "_hashes", "_marks", "_starts"))
    repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return (
        df.withColumn("_words", word_list(body))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
        .withColumn("_hashes", F.when(F.size(words) >= WINDOW, shingle_hashes(words, WINDOW))
                    .otherwise(F.array().cast("array<bigint>")))
        # Windows sorted by hash put equal ones side by side; few texts have any.
        .withColumn("_marks", F.when(repeated, F.array_sort(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_starts", F.array_sort(F.transform(
            F.filter(marks, lambda x, i: (x.h == F.get(marks, i + 1).h).eqNullSafe(True)
                     | ((i > 0) & (x.h == F.get(marks, i - 1).h)).eqNullSafe(True)),
            lambda x: x.i)))
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.translate(body, BLANKS, "")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        # Each start covers its window up to where the next one begins.
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform(starts, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))).cast("long")),
            F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)))
        .withColumn("n_stop_words", F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"))
        .withColumn("n_stutters", F.size(F.filter(
            words, lambda w, i: ((i > 0) & (w == F.get(words, i - 1))).eqNullSafe(True))).cast("long"))
        .drop("_words", "_lines", "_hashes", "_marks", "_starts"))


def ratios() -> dict[str, Column]:
    """What each rule name measures, from the counts. A text without words has ratio 0."""
    def per(count: str, of: str = "n_words") -> Column:
        return F.when(F.col(of) > 0, F.col(count) / F.col(of)).otherwise(0.0)

    return {
        "n_words": F.col("n_words"),
        "repeat_ratio": per("n_repeat_words"),
        "mean_word_chars": per("word_chars"),
        "symbol_ratio": per("n_symbols"),
        "stop_word_ratio": per("n_stop_words"),
        "stutter_ratio": per("n_stutters"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
    }


def broken(rules: list[Rule]) -> Column:
    """The names of the rules that a row breaks, from its counts."""
    measure = ratios()
    out = []
    for r in rules:
        value, tests = measure[r.measure], []
        if r.least is not None:
            tests.append(value < r.least)
        if r.most is not None:
            tests.append(value > r.most)
        out.append(F.when(tests[0] if len(tests) == 1 else tests[0] | tests[1], F.lit(r.measure)))
    return F.array_compact(F.array(*out))


def judged(df: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add the measures, ``broken_rules``, ``base_failed`` and ``kept`` to every row."""
    base = F.array(*[F.lit(x) for x in BASE])
    return (
        with_measures(df, text)
        .withColumn("broken_rules", broken(rules))
        .withColumn("base_failed", F.arrays_overlap("broken_rules", base))
        .withColumn("kept", F.size("broken_rules") == 0))
