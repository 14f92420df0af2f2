"""Straight-line trend of revenue against each channel's spend."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config


def _channel_rows(panel: DataFrame, keys: Sequence[str], channels: Sequence[str],
                  target: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per panel row and channel with both the spend and the target
    present: keys, extra columns, channel, x (spend) and y (target)."""
    long = panel.select(*keys, *extra, F.col(target).cast("double").alias("y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("x"))
        for c in channels])))
    return long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def channel_trends(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                   channels: Sequence[str] = config.TREND_CHANNELS,
                   target: str = "gmv") -> DataFrame:
    """Per segment and channel: n, least-squares slope and intercept of the
    target on spend, r2 and the slope's standard error (n - 2 df).

    Built-in regression aggregates, one pass over the unpivoted panel. A
    channel constant within a segment gives null slope, intercept, r2 and
    standard error.
    """
    long = _channel_rows(panel, keys, channels, target)
    stats = long.groupBy(*keys, "channel").agg(
        F.regr_count("y", "x").alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    varies = F.col("sxx") > 0
    rss = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    r2 = F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    se = F.when(F.col("n") >= 3,
                F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx")))
    return stats.select(*keys, "channel", F.col("n").cast("bigint"),
                        F.when(varies, F.col("slope")).alias("slope"),
                        F.when(varies, F.col("intercept")).alias("intercept"),
                        F.when(varies, r2).alias("r2"), F.when(varies, se).alias("slope_se"))


def _t_quantile_udf(prob: float):
    """Arrow-batched t quantile per row's degrees of freedom; each batch
    solves once per distinct value (at most the number of weeks)."""
    from pyspark.sql.functions import pandas_udf

    from mixmodel.functions.distributions import t_quantile

    @pandas_udf("double")
    def quantile(df: pd.Series) -> pd.Series:
        cache = {d: t_quantile(prob, float(d)) for d in df.dropna().unique()}
        return df.map(lambda d: cache.get(d) if pd.notna(d) else None).astype("float64")

    return quantile


def channel_trend_band(panel: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                       channels: Sequence[str] = config.TREND_CHANNELS,
                       target: str = "gmv", level: float = 0.95,
                       order: str = "week") -> DataFrame:
    """The fitted trend line of each channel and its confidence band for the
    mean, at every observed spend level.

    Per (segment, channel), over the rows where spend and target are both
    present: fitted = intercept + slope * x and, with n - 2 degrees of
    freedom, fitted -/+ t * s * sqrt(1/n + (x - mean x)^2 / Sxx). The fit's
    sums are window aggregates over (segment, channel), so the panel rows are
    exchanged once and never joined back. A constant channel gives null
    fitted and band; fewer than three rows give a null band.
    """
    from mixmodel.operators.regression import ship_package

    ship_package(panel.sparkSession)
    long = _channel_rows(panel, keys, channels, target, extra=(order,))
    w = Window.partitionBy(*keys, "channel")
    fit = long.select(
        *keys, "channel", order, "x", "y",
        F.regr_count("y", "x").over(w).alias("n"), F.regr_avgx("y", "x").over(w).alias("xbar"),
        F.regr_slope("y", "x").over(w).alias("slope"),
        F.regr_intercept("y", "x").over(w).alias("intercept"),
        F.regr_sxx("y", "x").over(w).alias("sxx"), F.regr_syy("y", "x").over(w).alias("syy"),
        F.regr_sxy("y", "x").over(w).alias("sxy"))
    varies = F.col("sxx") > 0
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    dof = F.when(varies & (F.col("n") >= 3), (F.col("n") - 2).cast("double"))
    banded = fit.select(
        *keys, "channel", order, "x", "y", "n",
        F.when(varies, F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"),
        (F.sqrt(rss / dof * (1.0 / F.col("n")
                             + (F.col("x") - F.col("xbar")) ** 2 / F.col("sxx")))
         * _t_quantile_udf(0.5 + level / 2.0)(dof)).alias("half_width"))
    return banded.select(
        *keys, "channel", order, F.col("x").alias("spend"), F.col("y").alias(target),
        F.col("n").cast("bigint"), "fitted",
        (F.col("fitted") - F.col("half_width")).alias("lower"),
        (F.col("fitted") + F.col("half_width")).alias("upper"))
