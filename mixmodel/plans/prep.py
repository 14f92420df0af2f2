"""Line-level and sheet jobs: scoping, cleaning rules, parsed fields.

Each function takes ``(spark, data_dir)``, reads the raw tables of that
folder with their declared schemas and returns the result DataFrame. Jobs
whose output is a stored table write it under the shared folder and return
the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions import dates, prices
from mixmodel.operators import cleaning, explore
from mixmodel.operators.profile import column_profile as _profile
from mixmodel.operators.profile import column_profile_approx as _profile_approx
from mixmodel.operators.profile import null_counts as _null_counts
from mixmodel.plans.outputs import write_table
from mixmodel.plans.study import Study
from mixmodel.session import scratch_path
from mixmodel.sources import sheets
from mixmodel.sources.tables import Inputs

log = logging.getLogger(__name__)

PROFILED_COLUMNS = ("year", "month", "order_id", "order_item_id", "gmv", "units", "sla",
                    "product_mrp", "product_procurement_sla")


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the analysed year, by their stored year and month."""
    lines = Inputs(spark, data_dir).order_lines
    return cleaning.filter_period(lines).select("order_item_id", "year", "month",
                                                "sub_category", "gmv")


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and missing revenue per modelled sub-category."""
    lines = cleaning.filter_segments(Inputs(spark, data_dir).order_lines)
    return lines.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gmv").cast("double").alias("gmv_sum"),
        F.count_if(F.col("gmv").isNull()).alias("null_gmv"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines complete in every kept column, with the parsed order time."""
    lines = cleaning.drop_incomplete(Inputs(spark, data_dir).order_lines)
    return lines.select("order_item_id", dates.parse_order_time("order_date").alias("order_ts"))


def filter_revenue_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = cleaning.filter_revenue_bound(Inputs(spark, data_dir).order_lines)
    return lines.select("order_item_id", "gmv", "units", "product_mrp")


def clamp_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    return lines.select("order_item_id", prices.clamp_negative("product_procurement_sla")
                        .cast("int").alias("product_procurement_sla"))


def encode_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    return lines.select("order_item_id", "payment_type", prices.is_cod().alias("is_cod"))


def parse_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    return lines.select("order_item_id", "order_date",
                        dates.parse_order_time("order_date").alias("order_ts"))


def _order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    return lines.select(F.to_date(dates.parse_order_time("order_date")).alias("order_day")) \
        .filter(F.col("order_day").isNotNull())


def continuous_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week numbers of every distinct order date in the analysed year."""
    days = _order_days(spark, data_dir).distinct()
    start = f"{config.PERIOD_START[0]}-{config.PERIOD_START[1]:02d}-01"
    end_y, end_m = config.PERIOD_END
    end = F.last_day(F.make_date(F.lit(end_y), F.lit(end_m), F.lit(1)))
    days = days.filter((F.col("order_day") >= F.lit(start).cast("date")) & (F.col("order_day") <= end))
    return days.select("order_day", dates.week_of_year("order_day").alias("week_of_year"),
                       dates.continuous_week("order_day").alias("week"))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day name and line count of every distinct valid order date."""
    return (_order_days(spark, data_dir).groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("order_day", dates.weekday_name("order_day").alias("weekday"), "line_count"))


def list_price_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    price = prices.list_price("gmv", "units")
    return lines.select("order_item_id", price.alias("list_price"),
                        prices.promotion_off("product_mrp", price).alias("promotion_off"))


def year_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Inputs(spark, data_dir).order_lines
    return (lines.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("line_count"))
            .select("year", "month", dates.year_month_label("year", "month").alias("label"),
                    "line_count"))


def flag_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day flag of every order line (null where the time does not parse)."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.order_lines.select(
        "order_item_id", dates.parse_order_time("order_date").alias("order_ts"))
    calendar = sheets.sale_calendar(inputs.sale_days)
    return cleaning.flag_sale_days(lines, calendar, calendar_rows=inputs.sale_days.count()) \
        .select("order_item_id", "special_sale")


def sale_calendar(spark: SparkSession, data_dir: str,
                  reject_path: str | None = None) -> DataFrame:
    """Distinct valid sale dates; every entry that does not parse is written
    to a reject table, whose path and size are logged."""
    days = Inputs(spark, data_dir).sale_days
    path = reject_path or scratch_path(spark, "sale_calendar_rejects")
    rejects = write_table(sheets.sale_calendar_rejects(days), path)
    bad = rejects.count()
    if bad:
        log.warning("sale calendar: %d entries are not dates; see %s", bad, path)
    return sheets.sale_calendar(days)


def nps_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.nps_monthly(Inputs(spark, data_dir).nps_sheet)


def media_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.media_weekly_rates(Inputs(spark, data_dir).media_sheet)


def clean_order_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Cleaned, featured order lines, stored partitioned by year and month."""
    study = Study(spark, data_dir)
    path = out_path or scratch_path(spark, "clean_order_lines")
    return write_table(study.clean, path, partition_by=("year", "month"))


def cleaning_rejections(spark: SparkSession, data_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Lines per segment and first failed cleaning rule; rejected lines go to
    a quarantine table with their reason.

    The report is observed on the quarantine write itself: every scoped line
    passes the observation before the kept ones are filtered out, so one
    scan of the order lines yields both the table and the counts.
    """
    inputs = Inputs(spark, data_dir)
    scoped = inputs.order_lines.filter(
        dates.in_period() & cleaning.segment_filter(config.SEGMENTS))
    products = sheets.product_list(inputs.product_sheet)
    months = sheets.nps_monthly(inputs.nps_sheet).join(
        sheets.media_weekly_rates(inputs.media_sheet), ["year", "month"], "left_semi")
    tagged = cleaning.with_rejection_reason(
        scoped, products, months, product_rows=inputs.product_sheet.count(),
        month_rows=12 * inputs.nps_sheet.count())
    counts = Observation("cleaning_rejections")
    observed = tagged.observe(counts, *cleaning.rejection_metrics(config.SEGMENTS))
    path = quarantine_path or scratch_path(spark, "order_lines_quarantine")
    write_table(observed.filter(F.col("reason") != "kept"), path, partition_by=("reason",))
    return cleaning.rejection_report(spark, counts.get, config.SEGMENTS)


def avg_mrp_by_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).avg_mrp


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).tags


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _null_counts(Inputs(spark, data_dir).order_lines)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(Inputs(spark, data_dir).order_lines, PROFILED_COLUMNS)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile_approx(Inputs(spark, data_dir).order_lines, PROFILED_COLUMNS)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).tagged


def gmv_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gmv_by_year(_tagged(spark, data_dir))


def gmv_by_month_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gmv_by_month_segment(_tagged(spark, data_dir))


def gmv_by_week_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gmv_by_week_segment(_tagged(spark, data_dir))


def units_by_week_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.units_by_week_segment(_tagged(spark, data_dir))


def units_by_week_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.units_by_week_payment(_tagged(spark, data_dir))


def sale_lines_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sale_lines_by_week(_tagged(spark, data_dir))


def avg_discount_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.avg_discount_by_week(_tagged(spark, data_dir))


def gmv_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gmv_by_week(_tagged(spark, data_dir))


def discount_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.discount_vs_revenue(_tagged(spark, data_dir))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.peak_periods(_tagged(spark, data_dir))

