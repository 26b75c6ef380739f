"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text. :func:`apply_rules` turns the table into
columns of a single projection, without user functions, shuffles or joins, so
the cost is one scan however many rules there are.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and return. Defined results: a null or empty text has no words and
fails the rule for length; a measure that divides by nothing is 0; repeated rows
are judged alike; other columns stay untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\\x20\\x09-\\x0D]"
WINDOW = 8

#: The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that it for was on are as with be by at this from or "
    "der die und das den von zu mit ist im ein eine auf nicht sich dem des für "
    "le la les de des et un une du en que qui est pour dans sur par au "
    "el los las y del se por con para una es lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("word_length", "word_chars / n_words", low=2, high=15),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("exclamations", "n_exclaims / n_words", high=0.2),
    Rule("few_stop_words", "n_stop_words / n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.3),
    Rule("repeated_words", "n_repeat_words / n_words", high=0.3),
)

#: SQL of each count over a struct `t`: the text without nulls, its words, and its lines that have a word.
COUNTS = {
    "n_words": "size(t.words)",
    "n_lines": "size(t.lines)",
    "word_chars": rf"length(regexp_replace(t.text, '{SPACE}+', ''))",
    "n_symbols": "length(t.text) - length(translate(t.text, '#*$%&|<>', ''))",
    "n_exclaims": "length(t.text) - length(replace(t.text, '!', ''))",
    "n_dup_lines": "size(t.lines) - size(array_distinct(t.lines))",
    "n_stop_words": "size(filter(t.words, w -> lower(w) IN ({})))".format(", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))),
}


def _let(name: str, value: str, result: str) -> str:
    """``result`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def repeated_words() -> str:
    """SQL for the number of words in windows of ``WINDOW`` words that occur twice or more.

    Windows are hashed. Only if two hashes are equal, they are sorted with their
    positions; equal neighbours then give the repeated windows, and a fold over
    their positions counts each covered word once.
    """
    window = ", ".join(f"h[i + {k}]" for k in range(WINDOW))
    windows = f"transform(sequence(0, size(h) - {WINDOW}), i -> xxhash64({window}))"
    repeated = "filter(s, (x, i) -> get(s, i - 1).h = x.h OR get(s, i + 1).h = x.h)"
    covered = (
        f"aggregate(sort_array(transform({repeated}, x -> x.at)), struct(0 AS n, -{WINDOW} AS last), "
        f"(a, at) -> struct(a.n + least({WINDOW}, at - a.last) AS n, at AS last), a -> a.n)"
    )
    found = _let("s", "sort_array(transform(v, (x, i) -> struct(x AS h, i AS at)))", covered)
    counted = _let("v", windows, f"CASE WHEN size(array_distinct(v)) = size(v) THEN 0 ELSE {found} END")
    return _let("h", "transform(t.words, w -> xxhash64(w))", f"CASE WHEN size(h) < {WINDOW} THEN 0 ELSE {counted} END")


def measure(table: DataFrame, text: str = "text") -> DataFrame:
    """``table`` with a struct column ``measures`` that holds every count of a text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, rf"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = ", ".join(f"CAST({sql} AS bigint) AS {name}" for name, sql in (COUNTS | {"n_repeat_words": repeated_words()}).items())
    parts = F.array(F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines")))
    return table.withColumn("__parts", parts).withColumn("measures", F.expr(f"transform(__parts, t -> struct({counts}))[0]")).drop("__parts")


def failures(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the struct ``measures`` breaks."""

    def broken(rule: Rule) -> Column:
        value = F.expr(f"coalesce({_measured(rule.measure)}, 0)")
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def _measured(sql: str) -> str:
    top, _, under = sql.partition(" / ")
    return f"try_divide(measures.{top}, measures.{under})" if under else f"measures.{top}"


def apply_rules(table: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``table`` with ``measures`` and ``failed``, the names of the broken rules."""
    return measure(table, text).withColumn("failed", failures(rules))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return apply_rules(docs).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (F.size("failed") == 0)).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )
