"""Design matrices: scaling, constant features, logs, splits and folds.

Scaling statistics are window aggregates over ``partitionBy(keys)``; the
split and the folds rank rows by a seeded hash, so they are exact in size and
do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixmodel import config


def standardize(df: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                columns: Sequence[str] = config.PANEL_PREDICTORS,
                keep: Sequence[str] = ("week", "gmv")) -> DataFrame:
    """Z-score ``columns`` within each segment (n - 1 deviation, nulls
    ignored); a column constant in a segment or with fewer than two values is
    null there. ``keep`` columns are copied unchanged."""
    seg = "PARTITION BY " + ", ".join(f"`{k}`" for k in keys)
    z = [f"CAST(try_divide(`{c}` - avg(`{c}`) OVER ({seg}), stddev_samp(`{c}`) OVER ({seg}))"
         f" AS DOUBLE) AS `{c}`" for c in columns]
    return df.selectExpr(*[f"`{k}`" for k in keys], *[f"`{c}`" for c in keep], *z)


def _long(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys, feature, value) with every column as double."""
    typed = df.selectExpr(*[f"`{k}`" for k in keys],
                          *[f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in columns])
    return typed.unpivot(list(keys), list(columns), "feature", "value")


def scaling_stats(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(keys, feature, mean, sd) used by ``standardize``."""
    long = _long(df, keys, columns)
    return long.groupBy(*keys, "feature").agg(F.avg("value").alias("mean"),
                                              F.stddev_samp("value").alias("sd"))


def drop_constant_features(df: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                           columns: Sequence[str] = config.PANEL_PREDICTORS) -> DataFrame:
    """Per segment and predictor: whether it cannot be scaled (all non-null
    values equal, or fewer than two), and its distinct non-null count."""
    long = _long(df, keys, columns)
    stats = long.groupBy(*keys, "feature").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count_distinct("value").alias("distinct_values"))
    return stats.select(*keys, "feature",
                        ((F.col("n") < 2) | (F.col("lo") == F.col("hi"))).alias("is_constant"),
                        F.col("distinct_values").cast("bigint"))


def log_transform(df: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                  columns: Sequence[str] = ("gmv",) + config.PANEL_PREDICTORS,
                  zero: float = config.LOG_ZERO) -> DataFrame:
    """Natural log of each column after replacing exact zeros by ``zero``;
    negative values and nulls give null."""
    out = [F.log(F.when(F.col(c) == 0, F.lit(zero)).otherwise(F.col(c).cast("double")))
           .alias(c) for c in columns]
    return df.select(*keys, "week", *out)


def split_rank(keys: Sequence[str], seed: int, order: str = "week"):
    """Window ranking rows of a segment by a seeded hash of keys and week."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(order))
    return Window.partitionBy(*keys).orderBy(h, F.col(order))


def train_sample(df: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                 seed: int = config.TRAIN_SEED, fraction: float = config.TRAIN_FRACTION,
                 order: str = "week") -> DataFrame:
    """Add ``is_train``: exactly floor(fraction * n) rows per segment, drawn
    without replacement by a seeded hash."""
    seg = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(seg)
    rn = F.row_number().over(split_rank(keys, seed, order))
    return df.withColumn("is_train", rn <= F.floor(F.lit(fraction) * n))


def assign_folds(df: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS,
                 seed: int = config.CV_SEED, folds: int = config.CV_FOLDS,
                 order: str = "week") -> DataFrame:
    """Add ``fold`` 1..folds; sizes within a segment differ by at most one."""
    rn = F.row_number().over(split_rank(keys, seed, order))
    return df.withColumn("fold", ((rn - 1) % folds + 1).cast("int"))
