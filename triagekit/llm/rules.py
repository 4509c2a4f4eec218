"""Quality rules as a cascade that stops at the first rule a text fails.

Rules are plain column expressions.  On a sample each rule's cost (the time it
takes) and selectivity (the share of texts it rejects) are measured, and rules
run in order of rejections per cost.  The order changes the time only: a text
is kept when it passes every rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.common import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Texts on which the rules are timed, on average.
SAMPLE_TEXTS = 3000
#: Words in a stretch over which distinct words are counted.
STRETCH = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def word_chars(found: Column) -> Column:
    return F.length(F.array_join(found, "")).cast("long")


def matches(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` belong to a character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def distinct_words(found: Column) -> Column:
    """Distinct words of every stretch of ``STRETCH`` words, added up.

    Their share of all words does not fall with the length of a text.
    """
    stretches = F.sequence(F.lit(0), F.greatest(F.size(found) - 1, F.lit(0)), F.lit(STRETCH))
    return F.aggregate(stretches, F.lit(0), lambda total, i: total + F.size(
        F.array_distinct(F.slice(found, i + 1, STRETCH))))


def repeated_words(found: Column, n: int = 3) -> Column:
    """Words inside a window of ``n`` words that occurs twice or more."""
    count = F.size(found)
    windows = F.when(count >= n, F.transform(
        F.sequence(F.lit(0), F.greatest(count - n, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(n)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            equal = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(s, lambda x, k: equal(x, k + 1) | ((k > 0) & equal(x, F.greatest(k - 1, F.lit(0)))))
            return F.size(F.array_distinct(F.flatten(F.transform(
                twice, lambda x: F.array(*[x["i"] + k for k in range(n)])))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, places))
    return let(windows, covered).cast("long")


def base_rules(text: Column, found: Column) -> dict[str, Column]:
    """Rules on length and repetition: true means the text fails."""
    return {
        "few_words": F.size(found) < 50,
        "repeated_words": 100 * repeated_words(found) > 50 * F.size(found),
    }


def further_rules(text: Column, found: Column) -> dict[str, Column]:
    """Rules on the look of a text with words: true means the text fails."""
    n = F.size(found)
    return {
        "symbols": 5 * matches(text, SYMBOLS) > n,
        "exclamations": 2 * matches(text, "!") > n,
        "capitals": 100 * matches(text, r"\p{Lu}") > 40 * word_chars(found),
        "word_length": (word_chars(found) < 3 * n) | (word_chars(found) > 12 * n),
        "few_distinct_words": 100 * distinct_words(found) < 15 * n,
        "repeated_lines": 2 * repeated_lines(text) > F.size(F.split(text, "\n")),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample, best first.

    ``docs`` has the columns the rules use.  Each task draws its own part of
    the sample, so no text moves.
    """
    sample = stored(docs.sample(min(1.0, sample_texts / max(docs.count(), 1)), seed=0))

    def timed(rule: Column) -> tuple[float, int]:
        query = sample.select(F.count_if(rule))
        start = time.perf_counter()
        rejected = query.first()[0]
        return time.perf_counter() - start, rejected

    timed(F.lit(False))
    idle = timed(F.length("text") < 0)[0]
    found = {name: timed(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule a text fails, or null; later rules do not run."""
    first, *rest = order
    out = F.when(rules[first], F.lit(first))
    for name in rest:
        out = out.when(rules[name], F.lit(name))
    return out


def with_words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("_text", text).withColumn("_words", words(text))


def passing_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text passes all rules; null and empty texts fail."""
    text, found = F.col("_text"), F.col("_words")
    rules = base_rules(text, found) | further_rules(text, found)
    order = order_rules(with_words(docs.select("text")), rules)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # one expression: a filter on a derived column would split the text anew at every use
    failed = let(words(text), lambda x: cascade(base_rules(text, x) | further_rules(text, x), order))
    return docs.where(failed.isNull())


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures of every text, whether it fails the base rules, and the verdict of all.

    Null and empty texts have no words and fail.
    """
    text, found = F.col("_text"), F.col("_words")
    rules = further_rules(text, found)
    docs = with_words(docs.select("doc_id", "text"))
    order = order_rules(docs.select("text", "_text", "_words"), rules)
    measured = docs.select(
        "doc_id", "_text", "_words", F.size(found).cast("long").alias("n_words"), word_chars(found).alias("word_chars"),
        matches(text, SYMBOLS).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"),
        repeated_words(found).alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = F.when(F.col("base_failed"), False).otherwise(cascade(rules, order).isNull())
    return measured.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
