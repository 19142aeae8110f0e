"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

All statistics of a text are column expressions over its words and lines, so the whole
filter runs inside one projection, without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import WORD, read_documents

#: Common function words by language; a fifth of the words of running text are among them, lists and junk have few.
STOP_WORDS_OF = {
    "en": "the of and to in a is that it was for on are with as be this by",
    "fr": "le la les de des et en un une du que qui est dans pour pas",
    "de": "der die das und zu den von mit ist nicht ein eine auf",
    "es": "el los las y que se del por con una su para al es",
}
STOP_WORDS = sorted({word for words in STOP_WORDS_OF.values() for word in words.split()})


@dataclass(frozen=True)
class Rule:
    """A text fails when ``value`` lies outside ``low`` to ``high``; ``value`` is SQL over the statistics."""

    name: str
    value: str
    low: float | None = None
    high: float | None = None


#: The thresholds, in the order in which a failure is named.
RULES = (
    Rule("word_count", "n_words", low=20),
    Rule("repeated_words", "100 * n_repeat_words / n_words", high=30),
    Rule("word_length", "word_chars / n_words", low=2, high=15),
    Rule("symbols", "n_symbols / n_words", high=0.5),
    Rule("duplicate_lines", "n_dup_lines / n_lines", high=0.5),
    Rule("stop_words", "n_stop_words / n_words", low=0.05),
    Rule("capitals", "n_capitals / n_words", high=0.6),
)


def _window_hashes(words: Column, window: int) -> Column:
    """One hash per run of ``window`` words."""
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(1), F.size(words) - (window - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))


def _repeated(windows: Column) -> Column:
    """Where windows start that occur twice or more, in order; ``windows`` are sorted pairs of hash and start."""
    n = F.size(windows)
    nothing = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i")))
    before = F.concat(nothing, F.slice(windows, 1, n - 1))
    after = F.concat(F.slice(windows, 2, n), nothing)
    same = F.zip_with(F.zip_with(windows, before, lambda w, x: F.struct(w.alias("w"), (w["h"] == x["h"]).alias("hit"))), after, lambda w, x: F.when(w["hit"] | (w["w"]["h"] == x["h"]), w["w"]["i"]))
    return F.sort_array(F.filter(same, lambda i: i.isNotNull()))


def _covered(starts: Column, window: int) -> Column:
    """How many words lie in windows that begin at ``starts``."""
    following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2**31 - 1)))
    return F.aggregate(F.zip_with(starts, following, lambda s, t: F.least(t - s, F.lit(window))), F.lit(0), lambda total, x: total + x)


def _has_stop_words(docs: DataFrame, body: Column) -> Column:
    """Whether ``STOP_WORDS_OF`` covers a text's language; where ``lang`` is null or missing, whether it is mostly in Latin letters."""
    latin = 2 * F.regexp_count(body, F.lit("[A-Za-z]")) >= F.regexp_count(body, F.lit(r"\p{L}"))
    if "lang" not in docs.columns:
        return latin
    return F.when(F.col("lang").isNull(), latin).otherwise(F.col("lang").isin(*STOP_WORDS_OF))


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text", window: int = 8) -> DataFrame:
    """``keep`` and the counts that rules are written in, one row per row of ``docs``; a null text counts as empty.

    ``n_stop_words`` counts in any letter case and is null for languages without a list of stop words.
    Columns that later ones use more than once are projected first, so each is computed once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    staged = docs.select(
        *keep,
        F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("__words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("__lines"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("[A-Z]{2,}")).cast("long").alias("n_capitals"),
        _has_stop_words(docs, body).alias("__listed"),
    )
    staged = staged.withColumn("__windows", _window_hashes(F.col("__words"), window))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    pairs = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    staged = staged.withColumn("__sorted", F.when(repeats, F.sort_array(pairs))).withColumn("__starts", _repeated(F.col("__sorted")))
    return staged.select(
        *keep, F.size("__words").cast("long").alias("n_words"), F.length(F.array_join("__words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("__starts"), window), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        F.when(F.col("__listed"), F.size(F.filter("__words", lambda w: F.lower(w).isin(*STOP_WORDS)))).cast("long").alias("n_stop_words"),
        "n_capitals",
    )


def failed_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """The name of the first rule that a row of statistics fails, or null; a ratio to zero fails nothing."""
    checks = []
    for rule in rules:
        value = F.expr(f"try_divide({rule.value.replace('/', ',')})" if "/" in rule.value else rule.value)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < F.lit(rule.low))
        if rule.high is not None:
            outside = outside | (value > F.lit(rule.high))
        checks.append(F.when(outside, F.lit(rule.name)))
    return F.coalesce(*checks)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Statistics, ``failed`` (the first rule broken, or null) and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no words and fail ``word_count``. Repeated rows and null ids
    are judged each for itself. ``lang``, where there is one, says whether stop words can be
    judged; other columns are ignored.
    """
    return text_statistics(docs, ["doc_id"]).withColumn("failed", failed_rule(rules)).withColumn("kept", F.col("failed").isNull())


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Applies the quality rules to all documents."""
    base = F.coalesce(F.col("failed").isin("word_count", "repeated_words"), F.lit(False))
    return apply_rules(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept",
        "failed", "n_lines", "n_stop_words", "n_capitals",
    )
