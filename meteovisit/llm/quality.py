"""A ledger of quality rules: every rule is evaluated once, policies are read from the stored bits.

Each document gets its measurements and one integer whose bits name the
rules that it fails.  A policy is a set of rules, so trying another one, or
asking what a rule costs, needs the ledger but never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteovisit.llm.common import GAP_CHARACTERS, split_words, text_or_empty

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The bit of a rule is its place here; new rules go to the end so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "shouting": "2 * n_exclamations > n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
BASE_RULES = ("few_words", "repeated_passages")
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "symbols", "shouting", "long_words", "repeated_lines"),
}


def mask(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; ``windows`` holds a hash per start."""
    def covered(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"]
        repeats = F.filter(ordered, lambda w, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        starts = F.array_sort(F.transform(repeats, lambda w: w["at"]))
        from_each = lambda s: F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW))))
        widths = F.get(F.transform(F.array(starts), from_each), F.lit(0))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        F.get(F.transform(F.array(ordered), covered), F.lit(0)))


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and ``failed_rules`` (one bit per rule of :data:`RULES`) of every document.

    A null text counts as empty and so fails ``few_words``.  Rows are judged
    one by one: repeated rows get equal results, other columns are ignored.
    """
    text = F.col("text")
    without = lambda characters: F.length(F.translate(text, characters, ""))
    measured = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .withColumn("hashes", F.transform(split_words(text), lambda w: F.xxhash64(w)))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(GAP_CHARACTERS))) > 0))
        .withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))))
        .select(
            "doc_id",
            F.size("hashes").cast("long").alias("n_words"),
            without(GAP_CHARACTERS).cast("long").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.length(text) - without("!")).cast("long").alias("n_exclamations"))
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablate_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and those that it alone rejects.

    Documents are first counted per combination of bits, at most two to the
    number of rules rows, so the ledger is read once for all rules.
    """
    whole = mask(POLICIES[policy])
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(whole)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[policy]]))
    return combinations.select("failed", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule"))
