"""License detection by ordered signature rules, in Spark SQL functions.

Texts are normalised to lower-case words. A text without any rule's keyword is
done; in the others only the rules whose keyword occurs are matched. A
detection inside a longer one is dropped, and of detections over the same words
the rule that comes first wins.

Defined results: a null text is an empty one, without words or labels; repeated
rows are scanned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixmodel.llm.license_rules import BASE_PHRASES, GATE, RULES

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(pattern: Column) -> Column:
    """First and past-the-last word of every match of ``pattern`` in ``words``."""
    between = F.split("words", pattern, -1)
    matched = F.regexp_extract_all("words", pattern, F.lit(0))
    sizes = F.arrays_zip(
        F.transform(between, _spaces).alias("gap"), F.transform(matched, _spaces).alias("inner"))
    start = F.struct(F.lit(-1).alias("word"), F.array().cast("array<struct<first:int,stop:int>>").alias("found"))
    # Words are counted by the spaces before them; the last gap has no match after it.
    return F.aggregate(
        sizes, start,
        lambda acc, x: F.struct(
            (acc["word"] + x["gap"] + F.coalesce(x["inner"], F.lit(0))).alias("word"),
            F.when(x["inner"].isNull(), acc["found"]).otherwise(F.array_append(acc["found"], F.struct(
                (acc["word"] + x["gap"]).alias("first"),
                (acc["word"] + x["gap"] + x["inner"] + 1).alias("stop")))).alias("found")),
        lambda acc: acc["found"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``base`` (places of the base phrases: ``first``, ``label``)
    and ``detections`` (``first``, ``stop``, ``label``, ``confidence``)."""
    rules = F.array(*[
        F.struct(F.lit(i).alias("priority"), F.lit(pattern).alias("pattern"), F.lit(keyword).alias("keyword"),
                 F.lit(label).alias("label"), F.lit(confidence).alias("confidence"))
        for i, (pattern, keyword, label, confidence) in enumerate(RULES)])
    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), SEPARATORS), "")
    step = docs.select(F.col(id_col), split.alias("split"))
    step = step.select(id_col, F.size("split").cast("long").alias("n_words"),
                       F.concat(F.lit(" "), F.array_join("split", " "), F.lit(" ")).alias("words"))
    gate = F.lit(False)
    for part in GATE:
        gate = gate | F.contains("words", F.lit(part))
    step = step.select("*", gate.alias("gate"))
    none = F.array().cast("array<struct<first:int,label:string>>")

    def places_of(phrase: str, label: str) -> Column:
        return F.transform(_places(F.lit(f"(?<= ){phrase}(?= )")),
                           lambda p: F.struct(p["first"].alias("first"), F.lit(label).alias("label")))

    base = F.concat(*[F.when(F.contains("words", F.lit(phrase)), places_of(phrase, label)).otherwise(none)
                      for phrase, label in BASE_PHRASES])
    found = F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains("words", r["keyword"])),
        lambda r: F.transform(_places(r["pattern"]), lambda p: F.struct(
            p["first"].alias("first"), p["stop"].alias("stop"), r["priority"].alias("priority"),
            r["label"].alias("label"), r["confidence"].alias("confidence")))))
    empty = F.array().cast(
        "array<struct<first:int,stop:int,priority:int,label:string,confidence:double>>")
    step = step.select(
        id_col, "n_words",
        F.when(F.col("gate"), base).otherwise(none).alias("base"),
        F.when(F.col("gate"), found).otherwise(empty).alias("found"))
    covers = lambda o, d: (o["first"] <= d["first"]) & (o["stop"] >= d["stop"]) & (
        (o["stop"] - o["first"] > d["stop"] - d["first"]) | (o["priority"] < d["priority"]))
    kept = F.filter("found", lambda d: ~F.exists("found", lambda o: covers(o, d)))
    return step.select(id_col, "n_words", "base", kept.alias("detections"))
