"""Line rollup, product tags and the weekly panel.

The order lines are scanned once. ``rollup_lines`` pre-aggregates them with a
map-side combine to one row per (segment, week, year, month, vertical); a hot
product or vertical therefore never reaches a shuffle as raw rows. Everything
downstream -- mean list price per vertical, tags, the weekly panel and the
exploratory aggregates -- reads that rollup, whose size is bounded by
segments x weeks x verticals and does not grow with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions import prices
from mixmodel.operators.joins import size_checked_broadcast

# Additive measures of the rollup. Means are rebuilt as sum / lines, those of prices and
# discounts as sum / priced_lines: a line without units has no unit price.
ROLLUP_SUMS: dict[str, str] = {
    "gmv": "gmv",
    "units": "units",
    "cod_lines": "is_cod",
    "sale_lines": "special_sale",
    "sla_sum": "sla",
    "mrp_sum": "product_mrp",
    "procurement_sla_sum": "product_procurement_sla",
    "list_price_sum": "list_price",
    "promotion_off_sum": "promotion_off",
}
MEAN_SOURCES: dict[str, str] = {
    "sla": "sla_sum",
    "product_mrp": "mrp_sum",
    "product_procurement_sla": "procurement_sla_sum",
    "list_price": "list_price_sum",
    "promotion_off": "promotion_off_sum",
}
PRICE_MEANS = ("list_price", "promotion_off")


def rollup_lines(clean: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    """Partial aggregate of cleaned lines per (keys, week, year, month, vertical).

    ``order_year`` is the calendar year of the order time (it follows from the
    week and adds no groups). ``cod_units`` splits volume by payment type.
    """
    sums = [F.sum(src).alias(name) for name, src in ROLLUP_SUMS.items()]
    return (clean.groupBy(*keys, "week", "year", "month",
                          F.year("order_ts").alias("order_year"), "vertical")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("list_price").alias("priced_lines"),
                 F.sum(F.when(F.col("is_cod") == 1, F.col("units")).otherwise(0)).alias("cod_units"),
                 *sums))


def avg_mrp_by_vertical(rollup: DataFrame) -> DataFrame:
    """Plain mean list price per vertical over the cleaned lines, pooled over
    segments, with the line count."""
    return (rollup.groupBy("vertical")
            .agg((F.sum("mrp_sum") / F.sum("lines")).alias("avg_mrp"),
                 F.sum("lines").alias("line_count")))


def product_tags(avg_mrp: DataFrame, products: DataFrame,
                 price: float = config.TIER_PRICE, freq: int = config.TIER_FREQUENCY) -> DataFrame:
    """Join listed verticals to their mean price and derive the eight tags.

    Inner join: verticals missing on either side give no row.
    """
    joined = products.join(avg_mrp.select("vertical", "avg_mrp"), "vertical")
    tags = prices.product_tags("avg_mrp", "frequency", price, freq)
    return joined.select("vertical", F.col("frequency").cast("bigint"), "avg_mrp",
                         *[expr.alias(name) for name, expr in tags.items()])


def tag_rollup(rollup: DataFrame, products: DataFrame, product_rows: int | None = None,
               price: float = config.TIER_PRICE, freq: int = config.TIER_FREQUENCY) -> DataFrame:
    """Attach the tags of ``product_tags`` to rollup rows; lines of unlisted
    verticals drop.

    The mean list price per vertical is a window over the rollup itself, so
    the order lines are read once; jobs that use no tag don't compute it. The
    product list is broadcast after a size check.
    """
    listed = rollup.join(size_checked_broadcast(products, row_bound=product_rows), "vertical")
    vertical = Window.partitionBy("vertical")
    priced = listed.withColumn("avg_mrp", F.sum("mrp_sum").over(vertical) / F.sum("lines").over(vertical))
    tags = prices.product_tags("avg_mrp", "frequency", price, freq)
    return priced.withColumns(tags).drop("avg_mrp", "frequency")


def weekly_panel(tagged: DataFrame, nps: DataFrame, media: DataFrame,
                 keys: Sequence[str] = config.SEGMENT_KEYS, nps_rows: int | None = None,
                 media_rows: int | None = None) -> DataFrame:
    """The weekly panel: one row per (keys, week) holding at least one line.

    Sums count lines (flags and tags are per line); means are plain means
    over lines; promoter score and spend take the week's largest monthly
    value. Lines of months missing from either monthly table drop.

    The monthly tables are broadcast after a size check, so the rollup is not
    shuffled for the joins; the aggregation combines map-side before its
    single exchange. (Partitioning by the segment alone before aggregating
    would spare the later window exchange, which moves only the panel's
    segments x weeks rows, at the price of shuffling uncombined rollup rows.)
    """
    monthly_media = media.select("year", "month", *config.CHANNELS)
    enriched = (tagged.join(size_checked_broadcast(nps, row_bound=nps_rows), ["year", "month"])
                .join(size_checked_broadcast(monthly_media, row_bound=media_rows),
                      ["year", "month"]))
    aggs = [
        F.sum("gmv").cast("double").alias("gmv"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("cod_lines").cast("bigint").alias("is_cod"),
        F.sum("sale_lines").cast("bigint").alias("special_sale"),
    ]
    aggs += [F.sum(F.col(t) * F.col("lines")).cast("bigint").alias(t) for t in config.TAG_COLUMNS]
    aggs += [F.try_divide(F.sum(src), F.sum("priced_lines" if name in PRICE_MEANS else "lines"))
             .cast("double").alias(name) for name, src in MEAN_SOURCES.items()]
    aggs += [F.max(c).cast("double").alias(c) for c in config.MAX_COLUMNS]
    return enriched.groupBy(*keys, "week").agg(*aggs).select(*keys, *config.PANEL_COLUMNS)
