"""Scope, clean and derive per-line features of the order lines.

All rules are column expressions over one scan. The period and segment
filters are plain comparisons on stored columns, so Parquet receives them as
pushed filters; only the columns the analysis keeps are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions import dates, prices
from mixmodel.operators.joins import size_checked_broadcast

# Columns the analysis keeps once identifiers and unused columns are dropped;
# a null in any of them drops the line.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "order_date", "year", "month", "gmv", "units", "payment_type", "sla",
    "sub_category", "vertical", "product_mrp", "product_procurement_sla",
)

CLEAN_COLUMNS: tuple[str, ...] = (
    "order_ts", "year", "month", "week", "order_id", "order_item_id", "sub_category",
    "vertical", "gmv", "units", "product_mrp", "sla", "product_procurement_sla",
    "is_cod", "special_sale", "list_price", "promotion_off",
)


def filter_period(lines: DataFrame, start: tuple[int, int] = config.PERIOD_START,
                  end: tuple[int, int] = config.PERIOD_END) -> DataFrame:
    """Keep lines whose stored (year, month) lies in the analysed period."""
    return lines.filter(dates.in_period("year", "month", start, end))


def segment_filter(segments: Sequence[str] | None, column: str = "sub_category") -> Column:
    """Exact-text membership in ``segments``; ``None`` keeps every non-null one."""
    if segments is None:
        return F.col(column).isNotNull()
    return F.col(column).isin(list(segments))


def filter_segments(lines: DataFrame, segments: Sequence[str] | None = config.SEGMENTS,
                    column: str = "sub_category") -> DataFrame:
    return lines.filter(segment_filter(segments, column))


def complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """No kept column is null and the order time parses."""
    cond = dates.parse_order_time("order_date").isNotNull()
    for c in columns:
        if c != "order_date":
            cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(lines: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop lines with a missing kept value or an unparseable order time."""
    return lines.filter(complete(columns))


def revenue_bound() -> Column:
    """Positive list price and revenue within list price times units.

    A null in any operand is not true, so such lines drop; revenue 0 is kept.
    """
    return (F.col("product_mrp") > 0) & (F.col("gmv") <= F.col("product_mrp") * F.col("units"))


def filter_revenue_bound(lines: DataFrame) -> DataFrame:
    return lines.filter(revenue_bound())


def flag_sale_days(lines: DataFrame, calendar: DataFrame, ts: str = "order_ts",
                   out: str = "special_sale", calendar_rows: int | None = None) -> DataFrame:
    """1 when the order's date is a sale date, 0 when not, null without a time.

    A left join to the distinct sale dates, broadcast behind a row bound
    (``calendar_rows``, else a count); each line matches at most one date.
    """
    cal = size_checked_broadcast(
        calendar.select(F.col("sale_date").alias("_sale_date"), F.lit(1).alias("_hit")),
        row_bound=calendar_rows)
    joined = lines.join(cal, F.to_date(F.col(ts)) == F.col("_sale_date"), "left")
    flag = F.when(F.col(ts).isNotNull(), F.coalesce(F.col("_hit"), F.lit(0)))
    return joined.withColumn(out, flag.cast("int")).drop("_sale_date", "_hit")


def with_line_features(lines: DataFrame) -> DataFrame:
    """Derive week, payment flag, clamped procurement delay, unit price and
    discount on lines that already carry ``order_ts``."""
    return lines.withColumns({
        "week": dates.continuous_week("order_ts"),
        "is_cod": prices.is_cod("payment_type"),
        "product_procurement_sla": prices.clamp_negative("product_procurement_sla"),
        "list_price": prices.list_price("gmv", "units"),
    }).withColumn("promotion_off", prices.promotion_off("product_mrp", "list_price"))


def valid_order_lines(lines: DataFrame, segments: Sequence[str] | None = config.SEGMENTS,
                      start: tuple[int, int] = config.PERIOD_START,
                      end: tuple[int, int] = config.PERIOD_END) -> DataFrame:
    """Order lines of the analysed period and segments that pass every cleaning
    rule, with all their columns and the per-line features but the sale flag.

    Repeated lines stay repeated: they are real order lines as exported.
    """
    scoped = lines.filter(dates.in_period("year", "month", start, end)
                          & segment_filter(segments))
    valid = (scoped.withColumn("order_ts", dates.parse_order_time("order_date"))
             .filter(complete() & revenue_bound()))
    return with_line_features(valid)


def clean_order_lines(lines: DataFrame, calendar: DataFrame,
                      segments: Sequence[str] | None = config.SEGMENTS,
                      start: tuple[int, int] = config.PERIOD_START,
                      end: tuple[int, int] = config.PERIOD_END,
                      calendar_rows: int | None = None) -> DataFrame:
    """The valid order lines with the per-line features every later job uses."""
    featured = valid_order_lines(lines, segments, start, end)
    return flag_sale_days(featured, calendar, calendar_rows=calendar_rows).select(*CLEAN_COLUMNS)


REASONS: tuple[str, ...] = (
    "bad_time", "missing_value", "nonpositive_mrp", "revenue_above_bound",
    "unlisted_vertical", "unlisted_month", "kept",
)


def with_rejection_reason(lines: DataFrame, products: DataFrame, months: DataFrame,
                          product_rows: int | None = None, month_rows: int | None = None) -> DataFrame:
    """Tag each line with the first cleaning rule it fails, or 'kept'.

    ``products`` holds the listed verticals and ``months`` the (year, month)
    pairs with a promoter score and media spend, without which a line can't
    enter the weekly panel. Both are broadcast after a size check.
    """
    listed = size_checked_broadcast(
        products.select(F.col("vertical").alias("_listed")).distinct(), row_bound=product_rows)
    known = size_checked_broadcast(
        months.select("year", "month", F.lit(True).alias("_month")).distinct(), row_bound=month_rows)
    joined = (lines.join(listed, F.col("vertical") == F.col("_listed"), "left")
              .join(known, ["year", "month"], "left"))
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        if c != "order_date":
            missing = missing | F.col(c).isNull()
    reason = (F.when(dates.parse_order_time("order_date").isNull(), "bad_time")
              .when(missing, "missing_value")
              .when(F.col("product_mrp") <= 0, "nonpositive_mrp")
              .when(F.col("gmv") > F.col("product_mrp") * F.col("units"), "revenue_above_bound")
              .when(F.col("_listed").isNull(), "unlisted_vertical")
              .when(F.col("_month").isNull(), "unlisted_month")
              .otherwise("kept"))
    return joined.select(*lines.columns, reason.alias("reason"))


def rejection_metrics(segments: Sequence[str], column: str = "sub_category") -> list[Column]:
    """Global aggregates giving lines and revenue per (segment, reason), for
    ``DataFrame.observe``: one pair per combination of a known segment and a
    cleaning outcome, so the whole report is a fixed, small set of numbers."""
    out = []
    for i, seg in enumerate(segments):
        for reason in REASONS:
            hit = (F.col(column) == F.lit(seg)) & (F.col("reason") == F.lit(reason))
            out.append(F.count_if(hit).alias(f"lines_{i}_{reason}"))
            out.append(F.sum(F.when(hit, F.col("gmv"))).cast("double")
                       .alias(f"gmv_{i}_{reason}"))
    return out


def rejection_report(spark: SparkSession, metrics: dict, segments: Sequence[str],
                     column: str = "sub_category") -> DataFrame:
    """The observed metrics as one row per (segment, reason) with lines."""
    rows = [(seg, reason, int(metrics[f"lines_{i}_{reason}"]), metrics[f"gmv_{i}_{reason}"])
            for i, seg in enumerate(segments) for reason in REASONS
            if metrics[f"lines_{i}_{reason}"]]
    return spark.createDataFrame(
        rows, f"{column} string, reason string, lines bigint, gmv_sum double")
