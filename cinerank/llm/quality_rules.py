"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one number whose bits say which rules failed.  A policy is a named set of
rules; applying another policy, or asking what a single rule changes, reads
the stored bits and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A condition, over the measurements, under which a text fails."""

    name: str
    fails: str


#: The position of a rule is its bit, so new rules go to the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "5 * n_symbols > n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
    Rule("very_long_words", "word_chars > 20 * n_words"),
    Rule("shouting", "10 * n_exclaimed > 3 * n_words"),
)

#: What each version of the policy enforces.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a text of the ledger passes a policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def _repeated_words(windows: str) -> Column:
    """Words covered by three-word windows that stand twice or more in the text.

    ``windows`` holds a hash per window.  Most texts have no equal ones, which
    a hash set tells.  In the others windows are sorted with their positions,
    so equal ones become neighbours; those positions are sorted again, and each
    covers the words up to the next one, three at most.
    """
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(F.expr(f"""
        aggregate(
          transform(
            array(sort_array(flatten(transform(
              array(sort_array(transform({windows}, (window, i) -> struct(window, i as at)))),
              sorted -> transform(
                filter(sorted, (w, k) -> w.window = get(sorted, k - 1).window
                                      or w.window = get(sorted, k + 1).window),
                w -> w.at))))),
            at -> aggregate(
              transform(at, (p, k) -> least(3, coalesce(get(at, k + 1) - p, 3))),
              0, (total, n) -> total + n)),
          0, (total, n) -> total + n)"""))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every whole text.

    Returns ``id_col``, n_words, word_chars (characters in words), n_symbols
    (of ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (such lines
    equal to an earlier one), n_repeat_words (see ``_repeated_words``),
    n_exclaimed (words ending in two exclamation marks) and failures.  Words
    are runs without ASCII white space.  One row per input row, null ids and
    repeated rows included; a null text has no words, so it fails
    too_few_words.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select(
        "id", "text",
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    windows = F.expr("""transform(slice(words, 1, greatest(size(words) - 2, 0)),
                                  (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))""")
    measured = split.select("*", windows.alias("windows")).select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("windows").cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"!!(?=[\x20\x09-\x0D]|\z)")).cast("long").alias("n_exclaimed"))
    # A generator of one row: filters on the outcome are not rewritten into copies of all the above.
    measured = measured.select("id", F.inline(F.array(F.struct(*measured.columns[1:]))))
    failures = " | ".join(f"if({rule.fails}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES))
    return measured.withColumn("failures", F.expr(failures)).withColumnRenamed("id", id_col)


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects: ``rule``, ``rejected`` and ``rejected_alone``.

    rejected_alone counts the texts that would pass without the rule.  Texts
    are first counted per combination of failures, so the rest of the work
    does not depend on their number.  An empty ledger gives zeros.
    """
    enforced = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES)
                if rule.name in POLICIES[policy]]
    combinations = (rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("failed"))
                    .agg(F.count("*").alias("texts")))
    counts = combinations.agg(*[
        F.struct(F.lit(name).alias("rule"),
                 F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("texts"))),
                            F.lit(0)).alias("rejected"),
                 F.coalesce(F.sum(F.when(F.col("failed") == bit, F.col("texts"))),
                            F.lit(0)).alias("rejected_alone")).alias(name)
        for name, bit in enforced])
    return counts.select(F.inline(F.array(*[name for name, _ in enforced])))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, and whether the current policy keeps it."""
    rows = ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
        "n_lines", "n_exclaimed", "failures")
