"""Quality rules: a threshold table compiled into one Spark projection.

``measure`` counts what the rules need with built-in functions only; ``RULES`` bounds the
ratios of those counts; ``judge`` turns the table into one boolean expression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.common import SPACES, computed_once, words

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by this at from or an are "
    "der die das und zu den von mit ist des im für auf dem nicht ein eine als auch sich "
    "le la les de du et en un une que est pour qui dans pas sur au par avec "
    "el los las y una por con para del se es su al lo no"
).split()
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures that a kept document has within [low, high]."""

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


#: Minimum words of a document, and the largest share of words in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols per word", "n_symbols", "n_words", high=0.25),
    Rule("share of stop words", "n_stop_words", "n_words", low=0.02),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", high=0.8),
)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` plus its measures (all long): n_words,
    word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (equal to an earlier
    one), n_stop_words and n_repeat_words (words in a 3-word window found twice or more).

    Null, empty and blank texts measure 0 throughout. Rows are judged one by one, so
    repeated rows get equal measures; other columns stay untouched inside ``row``."""
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    base = docs.select(F.struct("*").alias("row")).select(
        "row", words(text).alias("w"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
    )

    def window_key(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("hash"), i.alias("at"))

    n = F.size("w")
    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    sorted_keys = base.withColumn("keys", F.sort_array(F.transform(starts, window_key)))

    def position(key: Column) -> Column:
        return key["at"]

    def same(a: Column, b: Column) -> Column:
        """Whether two keys stand for equal windows: first by hash, then word by word."""
        equal = a["hash"] == b["hash"]
        for k in range(3):
            equal = equal & (F.get("w", position(a) + k) == F.get("w", position(b) + k))
        return F.coalesce(equal, F.lit(False))

    found_twice = F.filter("keys", lambda key, i: same(key, F.get("keys", i + 1)) | same(key, F.get("keys", i - 1)))
    repeated = sorted_keys.withColumn("at", F.sort_array(F.transform(found_twice, position)))
    # A repeated window adds the words up to the next repeated window, three at most.
    covered = F.aggregate(
        F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return computed_once(repeated.select(
        "row", n.cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _stop_words().alias("n_stop_words"), covered.cast("long").alias("n_repeat_words"),
    ))


def _stop_words() -> Column:
    """How many of the words ``w`` are stop words: those that leaving them all out removes."""
    return (F.size("w") - F.size(F.filter("w", lambda w: ~F.lower(w).isin(STOP_WORDS)))).cast("long")


def judge() -> tuple[Column, Column]:
    """(base_failed, kept) over the measures: too short or mostly repeated; and neither
    that nor outside any rule of the table."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))

    def holds(rule: Rule) -> Column:
        part, whole = F.col(rule.part), F.col(rule.whole)
        within = part >= rule.low * whole
        return within if rule.high == float("inf") else within & (part <= rule.high * whole)

    return base_failed, ~base_failed & reduce(Column.__and__, map(holds, RULES))


def quality_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document (``row``) with its measures, ``base_failed`` and ``kept``."""
    base_failed, kept = judge()
    return measure(docs, text_col).select("*", base_failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return quality_report(docs, text_col).where("kept").select("row.*")
