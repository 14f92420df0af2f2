"""Exploratory aggregates over the tagged lines, read from the line rollup.

Each is a re-aggregation of the (segment, week, month, vertical) rollup, so
none of them touches the order lines again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions.dates import year_month_label


def gmv_by_year(tagged: DataFrame) -> DataFrame:
    return (tagged.groupBy(F.col("order_year").alias("year"))
            .agg(F.sum("gmv").cast("double").alias("gmv")))


def gmv_by_month_segment(tagged: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    return (tagged.groupBy("year", "month", *keys)
            .agg(F.sum("gmv").cast("double").alias("gmv"),
                 F.sum("lines").cast("bigint").alias("lines")))


def gmv_by_week_segment(tagged: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    return tagged.groupBy(*keys, "week").agg(F.sum("gmv").cast("double").alias("gmv"))


def units_by_week_segment(tagged: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    return tagged.groupBy(*keys, "week").agg(F.sum("units").cast("bigint").alias("units"))


def units_by_week_payment(tagged: DataFrame) -> DataFrame:
    """Units per week split by the cash-on-delivery flag; a split with no
    line gives no row."""
    per_week = tagged.groupBy("week").agg(
        F.sum("lines").alias("lines"), F.sum("cod_lines").alias("cod_lines"),
        F.sum("units").alias("units"), F.sum("cod_units").alias("cod_units"))
    split = per_week.select("week", F.inline(F.array(
        F.struct(F.lit(1).alias("is_cod"), F.col("cod_lines").alias("n"),
                 F.col("cod_units").alias("units")),
        F.struct(F.lit(0).alias("is_cod"), (F.col("lines") - F.col("cod_lines")).alias("n"),
                 (F.col("units") - F.col("cod_units")).alias("units")),
    )))
    return split.filter(F.col("n") > 0).select(
        "week", F.col("is_cod").cast("int"), F.col("units").cast("bigint"))


def sale_lines_by_week(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("week").agg(F.sum("sale_lines").cast("bigint").alias("sale_lines"))


def avg_discount_by_week(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("week").agg(
        F.try_divide(F.sum("promotion_off_sum"), F.sum("priced_lines")).alias("promotion_off"))


def gmv_by_week(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("week").agg(F.sum("gmv").cast("double").alias("gmv"))


def discount_vs_revenue(tagged: DataFrame) -> DataFrame:
    """Mean discount beside revenue per week, both from the same lines in one
    aggregation (no join)."""
    return tagged.groupBy("week").agg(
        F.try_divide(F.sum("promotion_off_sum"), F.sum("priced_lines")).alias("promotion_off"),
        F.sum("gmv").cast("double").alias("gmv"))


def peak_periods(tagged: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` years, months and weeks by revenue; ties go to the earlier
    period. One aggregation serves all three: each rollup row counts for its
    year, its month and its week."""
    def grain(name: str, period: Column, *order: str) -> Column:
        return F.struct(F.lit(name).alias("grain"), period.cast("string").alias("period"),
                        F.array(*[F.col(c).cast("int") for c in order]).alias("place"))

    spans = F.array(grain("year", F.col("order_year"), "order_year"),
                    grain("month", year_month_label("year", "month"), "year", "month"),
                    grain("week", F.col("week"), "week"))
    sums = (tagged.select("gmv", F.inline(spans)).groupBy("grain", "period", "place")
            .agg(F.sum("gmv").cast("double").alias("gmv")))
    best = Window.partitionBy("grain").orderBy(F.col("gmv").desc(), "place")
    return (sums.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
            .select("grain", "rank", "period", "gmv"))
