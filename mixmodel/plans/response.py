"""Jobs on how buyers respond to prices, sale events and advertising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mixmodel import config
from mixmodel.operators import response
from mixmodel.plans.study import Study
from mixmodel.sources import sheets

KEYS = list(config.SEGMENT_KEYS)


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every product's weekly units respond to its selling price."""
    return response.product_price_elasticity(Study(spark, data_dir).valid)


def sale_event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and discount of each sale event against ordinary days around it."""
    study = Study(spark, data_dir)
    return response.sale_event_lift(study.valid, sheets.sale_event_days(study.inputs.sale_days))


def carry_over_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly advertising carry-over that best explains each sub-category's revenue."""
    return response.carry_over_search(Study(spark, data_dir).panel, KEYS)


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved each sub-category's monthly revenue: volume, mix, list prices or discounts."""
    return response.price_volume_mix(Study(spark, data_dir).valid)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate and spend of the customers won in each month, over all sub-categories."""
    study = Study(spark, data_dir, segments=None)
    return response.customer_cohorts(study.valid, study.media)
