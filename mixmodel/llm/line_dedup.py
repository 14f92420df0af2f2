"""Removal of lines that many documents share, kept reversible.

The index has two tables: ``counts`` holds, exactly, how many documents have a
line; ``filters`` holds, per shard of line keys, a cuckoo filter over the lines
found in at least ``min_docs`` documents. Adding or removing documents changes
the counts, and the filters gain or lose the lines that cross the limit, so no
earlier document is read again. Lines are looked up in the filters first; only
possible hits are checked against the exact counts.

A line's key is the line without white space at both ends and with A-Z in lower
case. Defined results: a null or empty text is one empty line; lines without a
key are always kept; rows that repeat a document count as documents of their own
and are cleaned alike. An id stands for one text.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixmodel.llm.cuckoo import CuckooFilter
from mixmodel.session import cut_lineage, ship_package

#: Keys per filter shard and lines per lookup group, which bound a task's memory.
SHARD_KEYS, GROUP_LINES = 2**18, 2**18


@dataclass(frozen=True)
class LineIndex:
    counts: DataFrame  # key, n_docs
    filters: DataFrame  # shard, filter
    shards: int
    min_docs: int


def _shard(shards: int):
    return F.pmod(F.crc32("key"), F.lit(shards)).cast("int")


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row and distinct line key: the document's id, the 16-byte ``key`` and ``lines``,
    the numbers (from 0) of the lines that have it."""
    import xxhash

    ship_package(docs.sparkSession)

    def run(batches):
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            owner, keys, lines = [], [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                own: dict[bytes, list[int]] = {}
                for k, line in enumerate((text.as_py() or b"").split(b"\n")):
                    if line := line.strip().lower():
                        own.setdefault(digest(line), []).append(k)
                owner += [i] * len(own)
                keys += own
                lines += own.values()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(keys, pa.binary()),
                 pa.array(lines, pa.list_(pa.int32()))], names=["id", "key", "lines"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, key binary, lines array<int>")


def build_index(lines: DataFrame, min_docs: int) -> LineIndex:
    """Index of the ``document_lines`` of a first set of documents."""
    counts = cut_lineage(lines.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs")))
    shards = 1 + counts.count() // SHARD_KEYS
    return LineIndex(counts, _build_filters(counts, shards, min_docs), shards, min_docs)


def _filter_shard(table: pa.Table) -> pa.Table:
    made = CuckooFilter.of(table["key"].to_pylist()).to_bytes()
    return pa.table({"shard": table["shard"][:1], "filter": pa.array([made], pa.binary())})


def _build_filters(counts: DataFrame, shards: int, min_docs: int) -> DataFrame:
    common = counts.where(F.col("n_docs") >= min_docs).select(_shard(shards).alias("shard"), "key")
    return cut_lineage(common.groupBy("shard").applyInArrow(_filter_shard, "shard int, filter binary"))


def update_index(index: LineIndex, lines: DataFrame, remove: bool = False) -> LineIndex:
    """The index after the documents with these ``document_lines`` came or went."""
    delta = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    sign = -1 if remove else 1
    joined = index.counts.join(delta, "key", "full").select(
        "key", F.coalesce("n_docs", F.lit(0)).alias("old"),
        (F.coalesce("n_docs", F.lit(0)) + sign * F.coalesce("n", F.lit(0))).alias("n_docs"))
    joined = cut_lineage(joined)
    limit = index.min_docs
    crossed = joined.where((F.col("old") >= limit) != (F.col("n_docs") >= limit)).select(
        _shard(index.shards).alias("shard"), "key", (F.col("n_docs") >= limit).alias("enters"))
    counts = joined.where("n_docs > 0").select("key", "n_docs")
    common = counts.where(F.col("n_docs") >= limit).select(_shard(index.shards).alias("shard"), "key")
    touched = common.join(crossed.select("shard").distinct(), "shard", "left_semi")

    def change(changes: pa.Table, held: pa.Table) -> pa.Table:
        if not changes.num_rows:
            return held
        own = CuckooFilter.from_bytes(held["filter"][0].as_py()) if held.num_rows else CuckooFilter.of([])
        room = True
        for key, enters in zip(changes["key"].to_pylist(), changes["enters"].to_pylist()):
            if enters:
                room = room and own.insert(key)
            else:
                own.delete(key)
        # Without room the filter comes back empty (null) and its shard is built anew.
        made = own.to_bytes() if room else None
        return pa.table({"shard": changes["shard"][:1], "filter": pa.array([made], pa.binary())})

    changed = cut_lineage(crossed.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(
        change, "shard int, filter binary"))
    full = changed.where("filter IS NULL").select("shard")
    rebuilt = touched.join(full, "shard", "left_semi")

    filters = changed.where("filter IS NOT NULL").unionByName(
        rebuilt.groupBy("shard").applyInArrow(_filter_shard, "shard int, filter binary"))
    return LineIndex(counts, cut_lineage(filters), index.shards, limit)


def common_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """Per document id: ``dropped``, the numbers of its lines that are common by the index."""
    lines = lines.withColumn("shard", _shard(index.shards))
    # A shard with a very frequent line is looked up in several groups.
    sizes = lines.groupBy("shard").agg(
        F.ceil(F.count(F.lit(1)) / GROUP_LINES).cast("int").alias("groups"))
    filters = index.filters.join(sizes, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), "filter")
    spread = lines.join(sizes, "shard").select(
        "shard", F.pmod(F.xxhash64("id"), "groups").cast("int").alias("part"), "id", "key", "lines")

    def look_up(found: pa.Table, held: pa.Table) -> pa.Table:
        found = found.select(["id", "key", "lines"])
        if not held.num_rows or not found.num_rows:
            return found.slice(0, 0)
        own = CuckooFilter.from_bytes(held["filter"][0].as_py())
        return found.filter(pa.array(own.contains(found["key"].to_pylist())))

    kind = lines.schema["id"].dataType.simpleString()
    possible = spread.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(
        look_up, f"id {kind}, key binary, lines array<int>")
    exact = index.counts.where(F.col("n_docs") >= index.min_docs).select("key")
    return possible.join(exact, "key").groupBy("id").agg(
        F.flatten(F.collect_list("lines")).alias("dropped"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` with the common lines taken out of the text column, and the new columns
    ``n_lines`` (before) and ``n_dropped``. With ``keep_first`` a common line stays in the
    document with the smallest id that has it, so no line is lost altogether."""
    lines = cut_lineage(document_lines(docs, id_col, text_col))
    index = build_index(lines, min_docs)
    if keep_first:
        first = lines.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n_docs"))
        lines = lines.join(first.where(F.col("n_docs") >= min_docs), ["key", "id"], "left_anti")
    dropped = common_lines(lines, index)
    dropped = dropped.select(F.col("id").alias("_line_owner"), F.col("dropped").alias("_line_numbers"))
    split = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    kept = F.array_join(F.filter(split, lambda x, i: ~F.array_contains("_line_numbers", i)), "\n")
    text = F.when(F.col("_line_numbers").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(kept)
    joined = docs.join(dropped, F.col(id_col).eqNullSafe(F.col("_line_owner")), "left")
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in own],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("_line_numbers")), F.lit(0)).cast("long").alias("n_dropped"))
