"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule; a policy is a named, versioned set of
rules, so a new policy or an ablation only combines stored bits and never
reads a text again.  All of it runs inside Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.sources.tables import read_table

SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Rule name and SQL condition of failure over the measurements.  A rule's bit
# is its place in this list, so new rules go to the end.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("capitals", "10 * n_capitals > 6 * word_chars"),
    ("repeated_line_text", "100 * n_dup_line_chars > 30 * n_line_chars"),
]
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}

POLICIES = {
    "base": BIT["few_words"] | BIT["repeated_passages"],
    "web_v1": BIT["few_words"] | BIT["repeated_passages"] | BIT["symbols"] | BIT["repeated_lines"] | BIT["capitals"],
    # Weighs repeated lines by their length: a short line that comes twice does not condemn a text of few lines.
    "web_v2": BIT["few_words"] | BIT["repeated_passages"] | BIT["symbols"] | BIT["repeated_line_text"] | BIT["capitals"],
}


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often or deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in ``words``."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(keys: Column) -> Column:
        """Each repeated window adds the words up to the next repeated window's start."""
        by_key = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def starts(ordered: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(ordered, i)["key"] == F.get(ordered, j)["key"], F.lit(False))
            repeated = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(repeated, lambda x: x["at"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return bind(bind(by_key, starts), total)

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(bind(hashes, windows), count)).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` of ``doc_id`` and ``text`` with a struct ``measured`` of the text's figures."""
    text = F.coalesce("text", F.lit(""))
    chars = lambda lines: F.length(F.array_join(lines, "")).cast("bigint")

    def figures(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            bind(lines, lambda x: bind(F.array_distinct(x), lambda once: F.struct(
                F.size(x).alias("n"), F.size(once).alias("distinct"), chars(x).alias("chars"), chars(once).alias("distinct_chars"),
            ))).alias("lines"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(text, SPACES), "")
    return docs.withColumn("measured", bind(words, figures))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document: its measurements and ``failures``, a bit for each rule in ``RULES`` it fails.

    ``docs`` needs ``doc_id`` and ``text``.  A null text counts as empty, and
    a text without words fails ``few_words`` alone.  Repeated rows and null
    ids are judged like any other row; other columns are ignored.
    """
    m = measured(docs.select("doc_id", "text"))
    figures = m.select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols",
        (F.col("measured.lines.n") - F.col("measured.lines.distinct")).cast("bigint").alias("n_dup_lines"),
        "measured.n_repeat_words", F.col("measured.lines.n").cast("bigint").alias("n_lines"), "measured.n_capitals",
        F.col("measured.lines.chars").alias("n_line_chars"),
        (F.col("measured.lines.chars") - F.col("measured.lines.distinct_chars")).alias("n_dup_line_chars"),
    )
    bits = [F.when(F.expr(failed), F.lit(BIT[name])).otherwise(F.lit(0)) for name, failed in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return figures.withColumn("failures", failures.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents failing it, and those kept if only that rule were dropped."""
    mask = POLICIES[policy]
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(bit).alias("bit")) for name, bit in BIT.items() if bit & mask])
    return (
        patterns.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("kept_without_rule"),
        )
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of ``documents`` with the verdicts of the base and the web policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("web_v2").alias("kept"), "n_lines", "n_capitals", "failures",
        "n_line_chars", "n_dup_line_chars",
    )


def passing_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text fails no rule of the web policy."""
    columns = docs.columns
    ids = F.struct(*columns)
    ledger = rule_ledger(docs.select(ids.alias("doc_id"), "text"))
    return ledger.where(passes("web_v2")).select("doc_id.*")
