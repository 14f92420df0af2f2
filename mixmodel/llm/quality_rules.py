"""Quality rules kept as a ledger of failure bits.

``quality_ledger`` measures every document and evaluates every rule once; the
result holds the measurements and one bit per failed rule. Which documents are
kept is decided afterwards: a policy is a named, versioned set of rules, and
``apply_policy`` compares its bit mask with the ledger. ``policy_ablation``
tells from the same bits what each rule of a policy costs, without reading a
text again. Everything is built from Spark SQL functions.

Defined results: a null text counts as an empty one and fails ``few_words``; repeated
rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Rule name and the condition on the measurements under which a text fails. The
#: position is the rule's bit, so new rules are only ever added at the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols_per_word", "10 * n_symbols > 3 * n_words"),
    ("capital_letters", "10 * n_capitals > 4 * word_chars"),
    ("shouted_words", "10 * n_exclamations > 3 * n_words"),
    ("duplicate_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    ("short_words", "10 * word_chars < 15 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
)

#: Versioned policies; a published one is never changed.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repetition-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(name for name, _ in RULES),
}


def policy_mask(policy: str) -> int:
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def _occurrences(text: Column, pattern: str) -> Column:
    return (F.size(F.split(text, pattern, -1)) - 1).cast("long")


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measurements and ``failed_rules``.

    The input's own columns stay as they are, whatever their names (a column
    already called ``quality`` is replaced).
    """
    # Each step is a projection of its own that the next one reads several
    # times, so Spark computes the arrays once per document.
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"])
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    step = docs.select(own.alias("own"), text.alias("text"),
                       F.array_remove(F.split(text, WHITESPACE), "").alias("words"))
    heads = F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    step = step.select(
        "own", "text", "words",
        F.transform(heads, lambda w, i: F.xxhash64(
            w, *[F.get("words", i + k) for k in range(1, WINDOW)])).alias("hashes"))
    # Only a text whose window hashes repeat can hold a repeated window; there the
    # windows themselves are compared, so equal hashes of different words do no harm.
    windows = F.transform(heads, lambda w, i: F.struct(
        F.concat_ws(" ", w, *[F.get("words", i + k) for k in range(1, WINDOW)]).alias("w"),
        i.alias("i")))
    step = step.select(
        "own", "text", "words",
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"),
               F.sort_array(windows)).alias("sorted"))
    same = lambda x, at: F.coalesce(F.get("sorted", at)["w"] == x["w"], F.lit(False))
    repeated = F.filter(
        F.transform("sorted", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])),
        F.isnotnull)
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["total"] + F.least(F.lit(WINDOW), i + WINDOW - acc["end"])).alias("total"),
            (i + WINDOW).alias("end")),
        lambda acc: acc["total"])
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    step = step.select(
        "own", "text", "words", lines.alias("lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))
    # Exploding one row keeps Spark from copying all of the above into a filter on the ledger.
    measured = step.select("own", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _occurrences(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        _occurrences(F.col("text"), "!").alias("n_exclamations")))).alias("measured")
    ).select("own", "measured.*")
    measures = measured.columns[1:]
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select(
        "own", F.struct(*measures, failed.cast("long").alias("failed_rules")).alias("quality")
    ).select("own.*", "quality")


def apply_policy(ledger: DataFrame, policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return ledger["quality"]["failed_rules"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, that fail it alone, and that
    would be kept without it. One aggregation over the ledger's bits."""
    mask = policy_mask(policy)
    failed = F.col("quality.failed_rules").bitwiseAND(F.lit(mask))
    rules = [(i, name) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    counts = ledger.agg(
        F.count_if(failed == 0).alias("kept"),
        *[F.count_if(failed.bitwiseAND(F.lit(1 << i)) != 0).alias(f"failed_{i}") for i, _ in rules],
        *[F.count_if(failed == (1 << i)).alias(f"alone_{i}") for i, _ in rules])
    per_rule = F.array(*[
        F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"),
                 F.col(f"failed_{i}").alias("n_failed"), F.col(f"alone_{i}").alias("n_failed_alone"),
                 (F.col("kept") + F.col(f"alone_{i}")).alias("n_kept_without"))
        for i, name in rules])
    return counts.select(F.inline(per_rule))
