"""Column profiles and missing-value counts of a raw table.

Exact quartiles take two scans of the table. The first brackets each quantile
with a bounded-error sketch (``percentile_approx``) beside the other statistics;
the second counts the distinct values inside the brackets and what lies between
them. The order statistics are then searched for in that stored, much smaller
table: each step counts its values in a fixed number of ranges and goes on in the
range that holds the wanted rank. No task ever sorts or holds a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixmodel.session import cut_lineage

QUARTILES: tuple[float, ...] = (0.25, 0.5, 0.75)
#: Ranges that one step of the search for an order statistic tells apart.
SEARCH_RANGES = 1000
PROFILE_SCHEMA = ("column_name string, min double, q1 double, median double, mean double, "
                  "q3 double, max double, nulls bigint")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def null_counts(df: DataFrame, missing_text: str = "NA") -> DataFrame:
    """Missing values per column: null, or exactly ``missing_text`` in a text
    column. One aggregation pass, then one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        cond = F.col(f.name).isNull()
        if isinstance(f.dataType, T.StringType):
            cond = cond | (F.col(f.name) == missing_text)
        aggs.append(F.count_if(cond).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m_{f.name}").alias("missing"),
                 F.col("_rows").alias("rows"))
        for f in df.schema.fields
    ])))


def _moments(df: DataFrame, cols: Sequence[str]) -> dict:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.count(x).alias(f"{c}__n"),
                 F.count_if(x.isNull()).alias(f"{c}__nulls")]
    return aggs


def column_profile_approx(df: DataFrame, cols: Sequence[str] | None = None,
                          accuracy: int = 10000) -> DataFrame:
    """Min, quartiles, mean, max and nulls per numeric column; min, max, mean
    and nulls are exact, quartiles are column values within ``1/accuracy``
    of the exact rank."""
    cols = list(cols or numeric_columns(df))
    aggs = _moments(df, cols)
    for c in cols:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy)
                    .alias(f"{c}__q"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__q")[0].alias("q1"), F.col(f"{c}__q")[1].alias("median"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__q")[2].alias("q3"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__nulls").alias("nulls"))
        for c in cols
    ])))


def _brackets(sketch: Sequence[float]) -> list[tuple[float, float]]:
    """Disjoint ascending ranges that cover the (low, high) pairs of ``sketch``."""
    out: list[tuple[float, float]] = []
    for low, high in sorted(zip(sketch[::2], sketch[1::2])):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _value_counts(df: DataFrame, brackets: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """Rows (column ``c``, ``low``, ``high``, ``n``): each distinct value inside a bracket, and all
    values of each gap between brackets together. Partial aggregation keeps what is shuffled small."""
    spots = []
    for i, (name, spans) in enumerate(brackets.items()):
        x = F.col(name).cast("double")
        place, inside = F.lit(0), F.lit(False)
        for low, high in spans:
            place = place + (x >= low).cast("int") + (x > high).cast("int")
            inside = inside | x.between(low, high)
        spots.append(F.struct(F.lit(i).alias("c"), place.alias("place"), F.when(inside, x).alias("v"), x.alias("x")))
    return (df.select(F.inline(F.array(*spots))).filter(F.col("x").isNotNull()).groupBy("c", "place", "v")
            .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count(F.lit(1)).alias("n"))
            .drop("place", "v"))


def _order_statistics(counts: DataFrame, wanted: list[tuple[int, int]],
                      ranges: int = SEARCH_RANGES) -> dict[tuple[int, int], float]:
    """The value at each (column number, rank from 0), by narrowing the range that holds it."""
    spark = counts.sparkSession
    found: dict[tuple[int, int], float] = {}
    # Where each search stands: the range of values left and the rank within it.
    left = {w: (-math.inf, math.inf, w[1]) for w in set(wanted)}
    while left:
        searches = list(left)
        table = spark.createDataFrame(
            [(i, c, *left[c, r][:2]) for i, (c, r) in enumerate(searches)], "i int, c int, a double, b double")
        half = lambda c: F.col(c) / 2  # so that no difference overflows
        step = F.floor((half("low") - half("a")) / (half("b") - half("a")) * ranges)
        spread = counts.join(F.broadcast(table), "c").filter("low BETWEEN a AND b").withColumn(
            "range", F.when((F.col("a") > -math.inf) & (F.col("a") < F.col("b")), step).otherwise(0))
        # The lowest and the highest entry fall in different ranges, so each step narrows.
        rows = spread.groupBy("i", "range").agg(
            F.min("low").alias("low"), F.max("low").alias("last"), F.max("high").alias("high"),
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).orderBy("i", "low").collect()
        for i, search in enumerate(searches):
            *_, rank = left.pop(search)
            for r in (r for r in rows if r.i == i):
                if rank < r.n:
                    break
                rank -= r.n
            if r.parts == 1:
                # A gap is only ever asked for its first or last value.
                found[search] = r.low if rank == 0 else r.high
            else:
                left[search] = r.low, r.last, rank
    return found


def column_profile(df: DataFrame, cols: Sequence[str] | None = None,
                   accuracy: int = 100000) -> DataFrame:
    """Exact min, quartiles, mean, max and null count per numeric column.

    The p-quantile of n sorted values lies at position p (n - 1), counted from 0,
    and interpolates between its neighbours. A column without values has none."""
    cols = list(cols or numeric_columns(df))
    slack = 3.0 / accuracy  # the sketch is off by a rank share of 1 / accuracy at most
    asked = [b for p in QUARTILES for b in (max(p - slack, 0.0), min(p + slack, 1.0))]
    first = df.agg(*_moments(df, cols), *[
        F.percentile_approx(F.col(c).cast("double"), asked, accuracy).alias(f"{c}__q") for c in cols]).first()
    known = [c for c in cols if first[f"{c}__n"]]
    wanted = {(i, p): p * (first[f"{c}__n"] - 1) for i, c in enumerate(known) for p in QUARTILES}
    ranks = [(i, rank) for (i, _), h in wanted.items() for rank in (math.floor(h), math.ceil(h))]
    value = _order_statistics(cut_lineage(_value_counts(
        df, {c: _brackets(first[f"{c}__q"]) for c in known})), ranks) if known else {}
    rows = []
    for c in cols:
        quartiles = [None] * 3
        if c in known:
            at = [(known.index(c), wanted[known.index(c), p]) for p in QUARTILES]
            pairs = [(value[i, math.floor(h)], value[i, math.ceil(h)], h % 1) for i, h in at]
            quartiles = [low + share * (high - low) for low, high, share in pairs]
        rows.append((c, first[f"{c}__min"], *quartiles[:2], first[f"{c}__mean"], quartiles[2],
                     first[f"{c}__max"], first[f"{c}__nulls"]))
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)
