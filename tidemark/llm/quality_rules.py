"""Heuristic quality rules: a table of thresholds evaluated as one Spark projection.

``RULES`` is data.  Each row names a measure of a text and the range it must lie
in; ``judge`` turns the table into column expressions, so Spark evaluates all
rules in one pass over the text without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

#: Languages whose function words are known, as codes of the column ``lang``.
STOP_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "for", "have", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "des", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "un", "une",
    "con", "de", "del", "el", "en", "las", "los", "no", "para", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; ``measure`` is SQL over the counts of ``measure_text``.

    A rule with ``languages`` holds only for texts in one of them.
    """

    name: str
    measure: str
    low: float
    high: float
    languages: tuple[str, ...] = ()


RULES = (
    Rule("mean_word_length", "word_chars / n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols / n_words", 0.0, 0.1),
    Rule("exclamations_per_word", "n_exclamations / n_words", 0.0, 0.2),
    Rule("stop_word_share", "n_stop_words / n_words", 0.02, 1.0, STOP_LANGUAGES),
    Rule("repeated_line_share", "n_dup_lines / n_lines", 0.0, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that the text has at least twice.

    Windows are compared by a 64-bit hash.  Only texts with a repeated window pay
    for sorting them: equal windows are then neighbours, and each repeated one
    covers three words, or fewer up to the next repeated start.
    """
    starts = F.expr("transform(slice(_words, 1, n_words - 2), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))")
    windows = df.withColumn("_windows", F.when(F.col("n_words") >= 3, starts))
    by_hash = F.expr("""CASE WHEN size(array_distinct(_windows)) < size(_windows)
                        THEN sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END""")
    places = F.expr("""sort_array(transform(filter(_sorted, (x, j) ->
        coalesce(x.h = get(_sorted, j - 1).h, false) OR coalesce(x.h = get(_sorted, j + 1).h, false)), x -> x.i))""")
    covered = F.expr("""aggregate(transform(_places, (p, j) -> least(3, coalesce(get(_places, j + 1) - p, 3))),
                        0L, (total, x) -> total + x)""")
    return (windows.withColumn("_sorted", by_hash).withColumn("_places", places)
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_places"))


def measure_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules are stated in: words, their characters, symbols, lines and repeats.

    A NULL text counts as an empty one: all its counts are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.split(F.btrim(whole, F.lit(SPACE)), f"{SPACE_CLASS}+")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    split = df.withColumn("_words", F.filter(words, lambda w: w != "")).withColumn("_lines", lines)
    counted = (split.withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", _occurrences(whole, r"[^#*$%&|<>]+"))
               .withColumn("n_exclamations", _occurrences(whole, r"[^!]+"))
               .withColumn("n_stop_words", F.expr(f"size(filter(_words, w -> lower(w) IN ({stop})))").cast("long"))
               .withColumn("n_lines", F.size("_lines").cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    return _repeat_words(counted).drop("_words", "_lines")


def _occurrences(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``broken_rules`` (names) and ``kept``.

    A text without words breaks no ratio rule but fails the base rule.  The share of
    stop words counts only where ``lang`` is a language with a list of them (also
    with a region, as in en-GB), not where it is another one or NULL.
    """
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]*", 0))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    broken = F.array_compact(F.array(*(
        F.when((language.isin(*r.languages) if r.languages else F.lit(True))
               & ~F.expr(f"try_divide({r.measure.replace(' / ', ', ')})").between(r.low, r.high), r.name) for r in rules)))
    return (measured.withColumn("base_failed", base).withColumn("broken_rules", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_verdicts(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(measure_text(documents.select("doc_id", "text", "lang"))).drop("text", "lang")


def keep_good(documents: DataFrame) -> DataFrame:
    """Documents that pass every rule, with their columns unchanged.

    Rows are dropped by exploding an empty array: Spark would push a filter below
    the projections that measure the text and repeat their work many times over.
    """
    names = documents.columns
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row"))
    judged = judge(measure_text(held.select("_row", F.col("_row.text").alias("text"), F.col("_row.lang").alias("lang"))))
    passed = judged.select("_row", F.explode(F.when(F.col("kept"), F.array(F.lit(True)))))
    return passed.select("_row.*")
