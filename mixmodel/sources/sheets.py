"""Shape the exported worksheets into typed side tables.

Each sheet arrives as rows of text cells (``row_no``, ``c1`` .. ``cN``),
exactly as exported: titles, blank rows and notes included. These jobs find
headers and values by content, never by fixed row numbers. The sheets are
small and do not grow with the order lines; the few sheet-wide steps below
(finding the header row) run on a single partition of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions.dates import parse_date

_INT_TEXT = r"^-?\d+$"

# English month names by their first three letters, lower case.
MONTH_ABBREVIATIONS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}
MONTH_LABEL = r"^([A-Za-z]{3,})'(\d{2})$"


def _cells(sheet: DataFrame) -> list[str]:
    return [c for c in sheet.columns if c.startswith("c") and c[1:].isdigit()]


def _long_cells(sheet: DataFrame, first: int = 1) -> DataFrame:
    """Unpivot cells c<first>..cN to (row_no, pos, text)."""
    cells = [c for c in _cells(sheet) if int(c[1:]) >= first]
    return sheet.select(
        "row_no",
        F.inline(F.array(*[
            F.struct(F.lit(int(c[1:])).alias("pos"), F.col(c).alias("text")) for c in cells
        ])),
    )


def month_from_label(label: str = "label") -> tuple:
    """A label like ``Aug'15`` or ``Sept'15`` to (year, month); null if it
    does not parse."""
    text = F.trim(F.col(label))
    name = F.lower(F.regexp_extract(text, MONTH_LABEL, 1))
    yy = F.regexp_extract(text, MONTH_LABEL, 2)
    month_map = F.create_map(*[x for k, v in MONTH_ABBREVIATIONS.items()
                               for x in (F.lit(k), F.lit(v))])
    ok = text.rlike(MONTH_LABEL)
    month = F.when(ok, F.element_at(month_map, F.substring(name, 1, 3)))
    year = F.when(ok & month.isNotNull(), F.lit(2000) + yy.cast("int"))
    return year.cast("int"), month.cast("int")


def nps_monthly(nps_sheet: DataFrame) -> DataFrame:
    """One row per (year, month) with its promoter score.

    The label row is the row whose first cell reads 'Month'; the values are
    the next row by ``row_no``. When a month is listed twice the leftmost
    column counts.
    """
    cells = _cells(nps_sheet)[1:]
    ordered = Window.orderBy("row_no")
    rows = nps_sheet.select(
        "row_no",
        (F.lower(F.trim("c1")) == "month").alias("is_label"),
        F.array(*[F.col(c) for c in cells]).alias("labels"),
        F.lead(F.array(*[F.col(c) for c in cells])).over(ordered).alias("values"),
    ).filter("is_label")
    pairs = rows.select(
        F.posexplode(F.arrays_zip("labels", "values")).alias("pos", "cell")
    ).select("pos", F.col("cell.labels").alias("label"), F.col("cell.values").alias("value"))
    year, month = month_from_label("label")
    parsed = pairs.select(
        year.alias("year"), month.alias("month"), "pos",
        F.trim("value").try_cast("double").alias("nps"),
    ).filter(F.col("month").isNotNull())
    first = Window.partitionBy("year", "month").orderBy("pos")
    return (parsed.withColumn("_rn", F.row_number().over(first))
            .filter("_rn = 1").select("year", "month", "nps"))


def media_weekly_rates(media_sheet: DataFrame, rate: float = config.WEEKLY_RATE,
                       channels: dict[str, str] = config.CHANNEL_HEADERS,
                       zero_filled: tuple[str, ...] = config.ZERO_FILLED_CHANNELS) -> DataFrame:
    """Monthly spend per channel (crore) to weekly rupees, one row per month.

    The header row is the row whose first cell reads 'Year'. Channel columns
    are found by header text (trimmed, case ignored). Data rows come after the
    header and carry integer year and month cells; notes and blank rows give
    nothing. Blank Radio and Other months mean no spend; a blank in another
    channel stays null.
    """
    whole = Window.partitionBy()
    marked = media_sheet.withColumn(
        "_header_row", F.min(F.when(F.trim("c1") == "Year", F.col("row_no"))).over(whole))
    header = (_long_cells(marked.filter(F.col("row_no") == F.col("_header_row")), first=3)
              .select("pos", F.lower(F.trim("text")).alias("head")))
    wanted = F.create_map(*[x for name, head in channels.items()
                            for x in (F.lit(head.strip().lower()), F.lit(name))])
    header = header.select("pos", F.element_at(wanted, F.col("head")).alias("channel")) \
        .filter(F.col("channel").isNotNull())
    data = marked.filter(
        (F.col("row_no") > F.col("_header_row"))
        & F.trim("c1").rlike(_INT_TEXT) & F.trim("c2").rlike(_INT_TEXT)
    ).select(
        F.trim("c1").cast("int").alias("year"), F.trim("c2").cast("int").alias("month"),
        *[c for c in _cells(media_sheet) if int(c[1:]) >= 3],
    )
    values = data.select(
        "year", "month",
        F.inline(F.array(*[
            F.struct(F.lit(int(c[1:])).alias("pos"), F.col(c).alias("text"))
            for c in data.columns if c.startswith("c")
        ])),
    ).join(header, "pos")
    wide = (values.groupBy("year", "month").pivot("channel", list(channels))
            .agg(F.first(F.trim("text").try_cast("double"), ignorenulls=True)))
    out = []
    for name in channels:
        col = F.col(name) if name in wide.columns else F.lit(None).cast("double")
        value = col * F.lit(rate)
        if name in zero_filled:
            value = F.coalesce(value, F.lit(0.0))
        out.append(value.cast("double").alias(name))
    return wide.select("year", "month", *out)


def product_list(product_sheet: DataFrame) -> DataFrame:
    """(vertical, frequency) for the data rows of the product sheet.

    Data rows follow the header row (first cell 'Product') and carry an
    integer frequency. When a vertical is listed twice the lowest row counts.
    """
    whole = Window.partitionBy()
    rows = product_sheet.withColumn(
        "_header_row", F.min(F.when(F.trim("c1") == "Product", F.col("row_no"))).over(whole))
    data = rows.filter(
        (F.col("row_no") > F.col("_header_row")) & F.col("c1").isNotNull()
        & F.trim("c2").rlike(_INT_TEXT)
    ).select("row_no", F.col("c1").alias("vertical"),
             F.trim("c2").cast("bigint").alias("frequency"))
    first = Window.partitionBy("vertical").orderBy("row_no")
    return (data.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
            .select("vertical", "frequency"))


def sale_calendar(sale_days: DataFrame) -> DataFrame:
    """Distinct valid sale dates; entries that are not dates give no row."""
    return (sale_days.select(parse_date("sale_date").alias("sale_date"))
            .filter(F.col("sale_date").isNotNull()).distinct())


def sale_event_days(sale_days: DataFrame) -> DataFrame:
    """Distinct (event_name, sale_date) pairs with a valid date."""
    return (sale_days.select("event_name", parse_date("sale_date").alias("sale_date"))
            .filter(F.col("sale_date").isNotNull()).distinct())


def sale_calendar_rejects(sale_days: DataFrame) -> DataFrame:
    """The sale-calendar entries that do not parse as dates, as typed."""
    return (sale_days.filter(parse_date("sale_date").isNull())
            .select("sale_date", "event_name"))
