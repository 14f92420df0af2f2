"""Declared schemas of the raw inputs, so no scan ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("fsn_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("gmv", T.DoubleType()),
    T.StructField("units", T.LongType()),
    T.StructField("deliverybdays", T.StringType()),
    T.StructField("deliverycdays", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("sla", T.IntegerType()),
    T.StructField("cust_id", T.StringType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("super_category", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("vertical", T.StringType()),
    T.StructField("product_mrp", T.DoubleType()),
    T.StructField("product_procurement_sla", T.IntegerType()),
])


def sheet(n_cells: int) -> T.StructType:
    """A worksheet exported as text cells: the sheet row, then c1..cN."""
    return T.StructType(
        [T.StructField("row_no", T.IntegerType())]
        + [T.StructField(f"c{i}", T.StringType()) for i in range(1, n_cells + 1)]
    )


NPS_SHEET = sheet(13)
MEDIA_SHEET = sheet(12)
PRODUCT_SHEET = sheet(3)

SALE_DAYS = T.StructType([
    T.StructField("sale_date", T.StringType()),
    T.StructField("event_name", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "nps_sheet": NPS_SHEET,
    "media_sheet": MEDIA_SHEET,
    "product_sheet": PRODUCT_SHEET,
    "sale_days": SALE_DAYS,
}
