"""Price, discount and product-tag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixmodel import config


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def list_price(gmv: Column | str = "gmv", units: Column | str = "units") -> Column:
    """Realised unit price; null on a null input or zero units."""
    return F.try_divide(_c(gmv).cast("double"), _c(units).cast("double"))


def promotion_off(mrp: Column | str = "product_mrp", price: Column | str = "list_price") -> Column:
    """Discount off list price as a fraction; null on a zero list price."""
    return F.try_divide(_c(mrp) - _c(price), _c(mrp))


def is_cod(payment_type: Column | str = "payment_type") -> Column:
    """1 for exactly 'COD' (case and spaces count), else 0, null included."""
    return F.coalesce((_c(payment_type) == "COD").cast("int"), F.lit(0))


def clamp_negative(x: Column | str) -> Column:
    """Negative values become 0; nulls stay null; the type is kept."""
    x = _c(x)
    return F.when(x < 0, F.lit(0)).otherwise(x)


def product_tags(avg_mrp: Column | str = "avg_mrp", frequency: Column | str = "frequency",
                 price: float = config.TIER_PRICE,
                 freq: int = config.TIER_FREQUENCY) -> dict[str, Column]:
    """Eight 0/1 tags from a vertical's mean list price and listed frequency.

    Tiers: premium above ``price``; below it, mass above ``freq`` and
    aspiring below it. Bands: below 5000, [5000, 10000), [10000, 15000),
    [15000, 20000) and above 20000. Boundary values fall in no tier or band.
    """
    m, f = _c(avg_mrp), _c(frequency)

    def flag(cond: Column) -> Column:
        return cond.cast("int")

    return {
        "premium_product": flag(m > price),
        "mass_product": flag((m < price) & (f > freq)),
        "aspiring_product": flag((m < price) & (f < freq)),
        "product_under_5000": flag(m < 5000),
        "product_btwn_5000_10000": flag((m >= 5000) & (m < 10000)),
        "product_btwn_10000_15000": flag((m >= 10000) & (m < 15000)),
        "product_btwn_15000_20000": flag((m >= 15000) & (m < 20000)),
        "product_above_20000": flag(m > 20000),
    }
