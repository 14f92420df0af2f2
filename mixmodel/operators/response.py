"""How buyers respond: to prices, to sale events and to advertising over time.

The line-level operators read valid order lines (``cleaning.valid_order_lines``)
and reduce them before anything is joined or shuffled by product, customer or
day; no step gathers the rows of one product or customer in one place.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config
from mixmodel.functions.linalg import SegmentMoments
from mixmodel.operators import regression, timeseries

#: Prices of a product that differ by no more than this share are one price.
SAME_PRICE = 1e-9
#: Fits whose r2 differ by no more than this are equally good.
SAME_FIT = 1e-9


def product_price_elasticity(lines: DataFrame,
                             keys: Sequence[str] = ("sub_category", "fsn_id")) -> DataFrame:
    """Slope of ln(weekly units) on ln(weekly price) per product.

    Lines are combined per product and week before the shuffle, so a best
    seller costs no more than its weeks; the fit itself is a built-in aggregate,
    which suits millions of products. Without two weeks or two prices there is
    no slope; equal units give a slope of 0 and no r2.
    """
    weekly = lines.groupBy(*keys, "week").agg(F.sum("units").cast("double").alias("units"),
                                              F.sum("gmv").alias("gmv"))
    sold = (F.col("units") > 0) & (F.col("gmv") > 0)
    price = F.when(sold, F.col("gmv") / F.col("units"))
    x, y = F.log(price), F.when(sold, F.log("units"))
    fit = weekly.groupBy(*keys).agg(
        F.count(x).alias("weeks"), F.min(price).alias("low"), F.max(price).alias("high"),
        (F.min(y) == F.max(y)).alias("flat"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_syy(y, x).alias("syy"))
    fitted = (F.col("weeks") >= 2) & (F.col("high") > F.col("low") * (1 + SAME_PRICE))
    sxx, sxy, syy, flat = map(F.col, ("sxx", "sxy", "syy", "flat"))
    rest = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    error = F.sqrt(rest / (F.col("weeks") - 2) / sxx)
    return fit.select(
        *keys, "weeks",
        F.when(fitted, F.when(flat, 0.0).otherwise(sxy / sxx)).alias("elasticity"),
        F.when(fitted & (F.col("weeks") > 2), F.when(flat, 0.0).otherwise(error)).alias("std_error"),
        F.when(fitted & ~flat, F.least(sxy * sxy / (sxx * syy), F.lit(1.0))).alias("r2"))


def period_dates(start: tuple[int, int] = config.PERIOD_START,
                 end: tuple[int, int] = config.PERIOD_END) -> tuple[Column, Column]:
    """First and last day of the analysed months."""
    after = datetime.date(end[0] + end[1] // 12, end[1] % 12 + 1, 1)
    return F.lit(datetime.date(*start, 1)), F.lit(after - datetime.timedelta(days=1))


def sale_event_lift(lines: DataFrame, events: DataFrame, segments: Sequence[str] = config.SEGMENTS,
                    reach: int = 14, segment: str = "sub_category") -> DataFrame:
    """Daily revenue and mean discount during each sale event against the
    ordinary days within ``reach`` days of it, per segment.

    ``events`` holds (event_name, sale_date). The nearby days of an event are
    written out as dates, so the lines, summed per day first, are matched by an
    equality join rather than by a range.
    """
    first, last = period_dates()
    during = events.filter(F.col("sale_date").between(first, last)).select(
        "event_name", F.col("sale_date").alias("day"))
    near = F.sequence(F.greatest(F.date_sub("day", reach), first), F.least(F.date_add("day", reach), last))
    ordinary = (during.select("event_name", F.explode(near).alias("day")).distinct()
                .join(during.select("day").distinct(), "day", "left_anti"))
    spans = (during.withColumn("in_event", F.lit(True))
             .unionByName(ordinary.withColumn("in_event", F.lit(False)))
             .withColumn(segment, F.explode(F.array(*map(F.lit, segments)))))
    daily = lines.groupBy(segment, F.to_date("order_ts").alias("day")).agg(
        F.sum("gmv").alias("gmv"), F.sum("promotion_off").alias("off"),
        F.count("promotion_off").alias("lines"))

    def per(kind: bool, name: str) -> list[Column]:
        own = F.col("in_event") == kind
        total = lambda c: F.sum(F.when(own, F.coalesce(F.col(c), F.lit(0))))
        return [F.count_if(own).alias(f"{name}_days"),
                F.try_divide(total("gmv").cast("double"), F.count_if(own)).alias(f"{name}_daily_gmv"),
                F.try_divide(total("off").cast("double"), total("lines")).alias(f"{name}_discount")]

    sums = spans.join(daily, [segment, "day"], "left").groupBy("event_name", segment).agg(
        *per(True, "event"), *per(False, "baseline"))
    return sums.select(
        "event_name", segment, "event_days", "baseline_days", "event_daily_gmv", "baseline_daily_gmv",
        F.try_divide("event_daily_gmv", "baseline_daily_gmv").alias("lift"),
        "event_discount", "baseline_discount")


def carry_over_search(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                      target: str = "gmv", channels: Sequence[str] = config.CHANNELS,
                      rates: Sequence[int] = tuple(range(0, 100, 10))) -> DataFrame:
    """How well advertising stocks explain revenue, per segment and weekly
    carry-over rate (in percent), with the best rate marked.

    Each week is repeated for every rate, so one pass over the panel builds all
    stocks, and one grouped step fits them. Stocks that depend on others
    change nothing; a constant target has no r2 and no best rate.
    """
    by_rate = [*keys, "rate_pct"]
    tried = panel.select(*keys, "week", target, *channels, F.explode(F.array(
        *map(F.lit, rates))).alias("rate_pct")).withColumn("decay", F.col("rate_pct") / F.lit(100.0))
    stocks = [f"{c}_adstock" for c in channels]
    rows = regression.segment_design(timeseries.adstock(tried, by_rate, channels, "decay"),
                                     by_rate, target, stocks)

    def fit(m: SegmentMoments, used: list[int], row: dict) -> list[dict]:
        constant = m.c[0, 0] <= 1e-24 * m.n * m.means[0] ** 2
        accepted, _ = m.alias_scan(used)
        return [{"n": m.n, "r2": None if constant else m.fit(accepted).r2}]

    types = dict(rows.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in by_rate) + ", n bigint, r2 double"
    fits = regression.solve_segments(rows, by_rate, [target, *stocks], fit, schema)
    segment = Window.partitionBy(*keys)
    good = F.col("r2") >= F.max("r2").over(segment) - SAME_FIT
    best = F.min(F.when(good, F.col("rate_pct"))).over(segment)
    return fits.select(*by_rate, "n", "r2", F.coalesce(F.col("rate_pct") == best, F.lit(False)).alias("is_best"))


def price_volume_mix(lines: DataFrame, segment: str = "sub_category",
                     product: str = "fsn_id") -> DataFrame:
    """Each month's change in revenue against the calendar month before, split
    into volume, product mix, list prices and discounts.

    Lines are summed per product and month first. A product's month meets its
    own month before by an equality join on a running month number.
    """
    month = (F.col("year") * 12 + F.col("month")).alias("at")
    sold = lines.groupBy(segment, product, month).agg(
        F.sum("gmv").alias("gmv"), F.sum("units").cast("double").alias("units"),
        F.sum(F.col("product_mrp") * F.col("units")).alias("listed"))
    before = sold.select(segment, product, (F.col("at") + 1).alias("at"), F.col("gmv").alias("gmv0"),
                         F.col("units").alias("units0"), F.col("listed").alias("listed0"))
    per_unit = lambda c, n="": F.try_divide(F.col(c + n), F.col("units" + n))
    list_change = per_unit("listed") - per_unit("listed", "0")
    price_change = per_unit("gmv") - per_unit("gmv", "0")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    months = sold.join(before, [segment, product, "at"], "full").groupBy(segment, "at").agg(
        F.count("units").alias("now"), F.count("units0").alias("then"),
        *map(total, ("gmv", "gmv0", "units", "units0")),
        F.coalesce(F.sum(F.col("units") * list_change), F.lit(0.0)).alias("list_price_effect"),
        F.coalesce(F.sum(F.col("units") * (price_change - list_change)), F.lit(0.0)).alias("discount_effect"))
    change = F.col("gmv") - F.col("gmv0")
    volume = F.coalesce((F.col("units") - F.col("units0")) * per_unit("gmv", "0"), F.lit(0.0))
    last = F.col("at") - 1
    return months.filter("now > 0 AND then > 0").select(
        segment, F.floor(last / 12).cast("int").alias("year"), (last % 12 + 1).cast("int").alias("month"),
        change.alias("gmv_change"), volume.alias("volume_effect"),
        (change - volume - F.col("list_price_effect") - F.col("discount_effect")).alias("mix_effect"),
        "list_price_effect", "discount_effect")


def customer_cohorts(lines: DataFrame, media: DataFrame, end: tuple[int, int] = config.PERIOD_END,
                     channels: Sequence[str] = config.CHANNELS) -> DataFrame:
    """Customers by the month of their first purchase: how many buy again in each
    later month, what they spend, and the advertising of their first month.

    A customer is a whole-number id; other texts have lost digits and name nobody.
    ``media`` holds weekly rates; a month counts as 4.3 weeks.
    """
    month = (F.col("year") * 12 + F.col("month")).alias("at")
    bought = lines.filter(F.col("cust_id").rlike(r"^-?[0-9]+\z")).groupBy("cust_id", month).agg(
        F.sum("gmv").alias("gmv"))
    first = F.min("at").over(Window.partitionBy("cust_id"))
    active = bought.withColumn("cohort", first).groupBy("cohort", "at").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("gmv").cast("double").alias("gmv"))
    # A cohort has a row per later month, at most one for each month of the period.
    months = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(
        F.struct("at", F.struct("active_customers", "gmv")))).alias("in_month"))
    # Everybody is active in the first month, so that month's count is the cohort's size.
    cohorts = months.select(
        "cohort", "in_month", F.try_element_at("in_month", F.col("cohort")).active_customers.alias("cohort_size"),
        F.explode(F.sequence(F.col("cohort"), F.lit(end[0] * 12 + end[1]))).alias("at"))
    then = F.try_element_at("in_month", F.col("at"))
    spent = media.select(
        (F.col("year") * 12 + F.col("month")).alias("cohort"),
        (4.3 * sum((F.coalesce(F.col(c), F.lit(0.0)) for c in channels), F.lit(0.0))).alias("media_spend"))
    start = F.col("cohort") - 1
    return cohorts.join(spent, "cohort", "left").select(
        F.floor(start / 12).cast("int").alias("cohort_year"), (start % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("at") - F.col("cohort")).cast("int").alias("months_later"), "cohort_size",
        F.coalesce(then.active_customers, F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce(then.gmv, F.lit(0.0)).alias("gmv"), "media_spend")
