"""Scans of the raw tables with declared schemas.

Order lines may arrive as Parquet or as CSV with a header. Parquet scans
keep filter and column pushdown: callers filter and project afterwards and
Catalyst moves both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mixmodel.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               null_value: str = "") -> DataFrame:
    """Read one raw table by name with its declared schema.

    CSV needs a header row; ``null_value`` is the export's text for a missing
    cell (with the default, an empty cell and a quoted empty cell both read
    as null).
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Cells are read as exported: spaces are kept (they matter, e.g. in
        # payment types) and a quoted empty cell is an empty string.
        # Columns are matched by their header, in whatever order the file has them.
        header = spark.read.option("header", True).csv(path).columns
        if missing := [f for f in schema.names if f not in header]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        found = StructType([schema[c] if c in schema.names else StructField(c, StringType())
                            for c in header])
        return (spark.read.schema(found).option("header", True).option("nullValue", null_value)
                .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path)
                .select(*schema.names))
    raise ValueError(f"unsupported format {fmt!r}")


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                     null_value: str = "") -> DataFrame:
    """Order lines as exported; text stays text and nothing is cleaned."""
    return read_table(spark, path, "order_lines", fmt, null_value)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return read_table(spark, table_path(data_dir, name), name)


class Inputs:
    """The five raw inputs of one data set, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def order_lines(self) -> DataFrame:
        return load(self.spark, self.data_dir, "order_lines")

    @property
    def nps_sheet(self) -> DataFrame:
        return load(self.spark, self.data_dir, "nps_sheet")

    @property
    def media_sheet(self) -> DataFrame:
        return load(self.spark, self.data_dir, "media_sheet")

    @property
    def product_sheet(self) -> DataFrame:
        return load(self.spark, self.data_dir, "product_sheet")

    @property
    def sale_days(self) -> DataFrame:
        return load(self.spark, self.data_dir, "sale_days")
