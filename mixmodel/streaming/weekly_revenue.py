"""Weekly revenue per segment, maintained while order lines arrive.

Order lines are read as a file stream with the declared schema, cleaned by
the same expressions as the batch job (the sale calendar is a static side
table), and aggregated per (segment, week) in Spark's state store. Each
micro-batch emits the weeks it changed (update mode); ``foreachBatch`` upserts
them into the result table.

The result table is versioned: batch ``k`` writes ``version=k`` from the
latest committed version before it plus the changed rows, then commits it.
A batch replayed after a failure rewrites the same version from the same
input, and the streaming checkpoint restores offsets and state, so a stop
and restart neither loses nor double-counts lines. The result is bounded by
segments x weeks, so rewriting it per batch stays cheap.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mixmodel import config
from mixmodel.operators import cleaning
from mixmodel.session import scratch_path
from mixmodel.sources import schemas, sheets
from mixmodel.sources.tables import load, table_path

RESULT_COLUMNS = ("gmv_sum", "units_sum", "line_count", "cod_lines", "first_order_ts",
                  "last_order_ts")
_VERSION = "version="
_COMMIT = "_COMMITTED"


def weekly_totals(clean: DataFrame, keys: Sequence[str] = config.SEGMENT_KEYS) -> DataFrame:
    """Revenue, units, lines, cash-on-delivery lines and first and last
    order time per (keys, week). Works on batch and streaming frames."""
    return clean.groupBy(*keys, "week").agg(
        F.sum("gmv").cast("double").alias("gmv_sum"),
        F.sum("units").cast("bigint").alias("units_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("is_cod").cast("bigint").alias("cod_lines"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(_VERSION) and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMIT)):
            out.append(int(name[len(_VERSION):]))
    return sorted(out)


def read_result(spark: SparkSession, table_dir: str, keys: Sequence[str] = config.SEGMENT_KEYS,
                before: int | None = None) -> DataFrame | None:
    """The latest committed version of the result table (or the latest one
    older than ``before``); None when nothing is committed yet."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"{_VERSION}{versions[-1]}"))


def upsert_batch(table_dir: str, keys: Sequence[str] = config.SEGMENT_KEYS):
    """``foreachBatch`` function merging changed weeks into the result."""
    key_cols = list(keys) + ["week"]

    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = read_result(spark, table_dir, keys, before=batch_id)
        merged = changed.select(*key_cols, *RESULT_COLUMNS)
        if previous is not None:
            kept = previous.join(merged.select(*key_cols), key_cols, "left_anti")
            merged = kept.unionByName(merged)
        target = os.path.join(table_dir, f"{_VERSION}{batch_id}")
        merged.repartition(*keys).write.mode("overwrite").parquet(target)
        fs, path = _fs(spark, target)
        fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, _COMMIT), True).close()

    return apply


def stream_path(spark: SparkSession, source: str) -> str:
    """A file stream reads folders; a single exported file is addressed by
    a one-name glob (``dir/{name}``) so that its folder is the base path."""
    fs, path = _fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{os.path.dirname(source)}/{{{os.path.basename(source)}}}"
    return source


def start_weekly_revenue_stream(spark: SparkSession, source: str, calendar: DataFrame,
                                table_dir: str, checkpoint_dir: str,
                                keys: Sequence[str] = config.SEGMENT_KEYS,
                                segments: Sequence[str] | None = config.SEGMENTS,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                calendar_rows: int | None = None) -> StreamingQuery:
    """Start the stream over order-line Parquet files under ``source``."""
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_path(spark, source))
    clean = cleaning.clean_order_lines(lines, calendar, segments, calendar_rows=calendar_rows)
    writer = (weekly_totals(clean, keys).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_batch(table_dir, keys)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weekly_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the folder's order lines to completion and return
    the maintained result table."""
    root = scratch_path(spark, "weekly_revenue_stream")
    table_dir, checkpoint_dir = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    days = load(spark, data_dir, "sale_days")
    query = start_weekly_revenue_stream(spark, table_path(data_dir, "order_lines"),
                                        sheets.sale_calendar(days), table_dir, checkpoint_dir,
                                        calendar_rows=days.count())
    query.awaitTermination()
    result = read_result(spark, table_dir)
    if result is None:
        return spark.createDataFrame([], weekly_totals_schema(spark))
    return result.select(*config.SEGMENT_KEYS, "week", *RESULT_COLUMNS)


def weekly_totals_schema(spark: SparkSession) -> str:
    return ("sub_category string, week int, gmv_sum double, units_sum bigint, line_count bigint, "
            "cod_lines bigint, first_order_ts timestamp_ntz, last_order_ts timestamp_ntz")
