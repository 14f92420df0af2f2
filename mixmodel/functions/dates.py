"""Date and time expressions on order lines.

All stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixmodel import config


def parse_order_time(text: Column | str) -> Column:
    """Order-time text to ``timestamp_ntz``; anything but a valid
    ``yyyy-MM-dd HH:mm:ss`` time (other layouts, 'NA', 30 February) is null.

    The layout check keeps the cast strict: the cast alone would accept
    dates without a time or single-digit fields.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(config.ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text with a four-digit year to a date, after trimming."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(config.DATE_PATTERN), F.try_to_date(trimmed, "yyyy-MM-dd")
    )


def week_of_year(ts: Column | str) -> Column:
    """Seven-day blocks counted from 1 January (not ISO weeks)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.floor((F.dayofyear(ts) - 1) / 7) + 1).cast("int")


def continuous_week(ts: Column | str,
                    base_year: int = config.WEEK_BASE_YEAR,
                    offset: int = config.WEEK_OFFSET) -> Column:
    """Week number running on across the new year: 2015-07-01 is 1,
    2015-12-31 is 28 and 2016-01-01 is 29."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (week_of_year(ts) + config.WEEKS_PER_YEAR * (F.year(ts) - base_year)
            - offset).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, Monday to Sunday."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "EEEE")


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """Unpadded label such as '2015-7'."""
    return F.concat_ws("-", F.col(year).cast("string") if isinstance(year, str) else year,
                       F.col(month).cast("string") if isinstance(month, str) else month)


def in_period(year: Column | str = "year", month: Column | str = "month",
              start: tuple[int, int] = config.PERIOD_START,
              end: tuple[int, int] = config.PERIOD_END) -> Column:
    """(year, month) lies from ``start`` to ``end`` inclusive.

    Written as plain comparisons so that Parquet scans receive it as a
    pushed filter.
    """
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    (y0, m0), (y1, m1) = start, end
    if y0 == y1:
        return (year == y0) & (month >= m0) & (month <= m1)
    cond = ((year == y0) & (month >= m0)) | ((year == y1) & (month <= m1))
    if y1 - y0 > 1:
        cond = cond | ((year > y0) & (year < y1))
    return cond
