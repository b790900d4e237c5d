"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule is a column expression that says whether a text is rejected.  A
sample of the documents is run through each rule alone, which gives its time
and the share it rejects; the cascade then asks the rules in the order of
rejections per second, and a document leaves at the first rule it breaks.  The
order changes the cost only, never the verdict.

Null and empty texts have no words and are rejected.  Repeated rows are judged
alike, and columns beyond ``text`` are not looked at.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.llm.tables import SPACES, bind, characters, read, window_hashes, words
from homesignal.plans.workspace import materialize

WINDOW = 8
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: From a text and its number of words to whether the text is rejected.
Rule = Callable[[Column, Column], Column]


def spaced(text: Column) -> Column:
    """The text with spaces around each character of the scripts that don't put any between words.

    These take three bytes a character, so texts with less than one and a half on average,
    which hold few of them at most, stay as they are without a search.
    """
    return F.when(F.octet_length(text) > 1.5 * F.length(text), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(hashes: Column) -> Column:
    """Words inside windows that the text holds twice or more.

    Only texts with a repeated window pay for the sort that finds the windows;
    the words they cover are the gaps between them, eight at most.
    """

    def starts(pairs: Column) -> Column:
        same = lambda p, j: F.coalesce(F.get(pairs, j)["h"] == p["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda p, j: same(p, j - 1) | same(p, j + 1)), lambda p: p["i"]))

    def covered(found: Column) -> Column:
        gap = lambda p, j: F.coalesce(F.least(p - F.get(found, j - 1), F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(found, gap), F.lit(0), lambda total, x: total + x)

    def counted(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(repeats, bind(ordered, lambda pairs: bind(starts(pairs), covered))).otherwise(0)

    return bind(hashes, counted)


#: What makes a text fit for no training set, whatever its subject.
CONTENT_RULES: Mapping[str, Rule] = {
    "symbols": lambda t, n: characters(t, SYMBOLS) > 0.1 * n,
    "exclamations": lambda t, n: characters(t, "!") > 0.5 * n,
    "capitals": lambda t, n: F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", "")) > 0.4 * F.length(t),
    "few_letters": lambda t, n: F.length(F.regexp_replace(t, r"\p{L}+", "")) > 0.6 * F.length(t),
    "word_length": lambda t, n: F.length(t) > 20 * n,
    "duplicate_lines": lambda t, n: duplicate_lines(t) > 0.5 * F.size(F.split(t, "\n")),
}

#: Too short, or too much of it repeated word for word.
LENGTH_RULES: Mapping[str, Rule] = {
    "few_words": lambda t, n: n < MIN_WORDS,
    "repeated_words": lambda t, n: 100 * repeated_words(window_hashes(words(spaced(t)), WINDOW)) > MAX_REPEATED_PERCENT * n,
}


@dataclass(frozen=True)
class RuleCost:
    name: str
    seconds: float
    rejected: float


def measure_rules(docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[RuleCost]:
    """Each rule's seconds and rejected share on a sample, best ratio first.

    The sample has about ``sample_rows`` rows whatever the size of the table.
    Each rule runs twice and the faster run counts, less the time of a query
    that only reads the sample, so that compilation isn't taken for cost.
    """
    total = docs.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = docs.select(text.alias("text")).sample(fraction, seed=7).repartition(4)
    sample = materialize(drawn.withColumn("n_words", F.size(words(F.col("text")))), "rule-sample")

    def run(reject: Column) -> tuple[float, float]:
        times = []
        for _ in range(2):
            began = time.perf_counter()
            share = sample.agg(F.avg(reject.cast("double"))).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), share or 0.0

    idle, _ = run(F.length("text") < 0)
    found = []
    for name, rule in rules.items():
        seconds, rejected = run(rule(F.col("text"), F.col("n_words")))
        found.append(RuleCost(name, max(seconds - idle, 1e-4), rejected))
    return sorted(found, key=lambda c: (-c.rejected / c.seconds, c.seconds))


def passes(text: Column, n_words: Column, rules: Mapping[str, Rule], order: list[str]) -> Column:
    """True if no rule rejects the text; a rule is asked only if those before it passed."""
    kept = F.lit(True)
    for name in reversed(order):
        kept = F.when(rules[name](text, n_words), F.lit(False)).otherwise(kept)
    return kept


def filter_quality(docs: DataFrame, rules: Mapping[str, Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged.

    In texts written in scripts without spaces between words, such as Chinese, Japanese
    and Thai, each character counts as a word.
    """
    rules = {**LENGTH_RULES, **CONTENT_RULES} if rules is None else rules
    order = [c.name for c in measure_rules(docs, rules, sample_rows)]
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.where(bind(F.size(words(spaced(text))), lambda n: passes(text, n, rules, order)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept.

    A document fails on length if it has under 20 words or if over 30% of its
    words lie in repeated eight-word windows; the content rules decide on the
    others.
    """
    docs = read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = [c.name for c in measure_rules(docs, CONTENT_RULES)]
    tokens = docs.withColumn("tokens", words(F.col("text")))
    counts = tokens.select(
        "doc_id",
        "text",
        F.size("tokens").cast("long").alias("n_words"),
        (F.length("text") - characters(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        characters(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(window_hashes(F.col("tokens"), WINDOW)).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counts.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(F.col("text"), F.col("n_words"), CONTENT_RULES, order)).alias("kept"),
    )
