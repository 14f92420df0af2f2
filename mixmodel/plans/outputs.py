"""Writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                key: Sequence[str] = (), order: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    ``partition_by`` lays out folders (for pruning by those columns);
    tasks are rebalanced so that small folders get one file and large ones
    several. ``key`` clusters rows by their key within files, sorted by key and
    ``order``, so readers filtering or joining on the key touch few row groups.
    """
    out = df
    if key:
        out = out.repartition(*key).sortWithinPartitions(*key, *order)
    if partition_by:
        out = out.hint("rebalance", *map(F.col, partition_by))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty table leaves no file to take the schema from.
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
