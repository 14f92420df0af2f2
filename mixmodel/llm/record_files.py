"""Token ids in length-delimited binary record files with an offset index.

A record is framed as: length of the payload (8 bytes), masked CRC-32 of these
8 bytes (4), the payload, masked CRC-32 of the payload (4), all little-endian.
The payload starts with one byte that gives the width of an id (2 or 4 bytes);
the ids follow. Records lie in ascending order of document id over the files
``part-NNNNN-*.records``. The index is a Parquet table with each record's file
and position, so a reader can fetch records in any order.

A task that is run again writes a new file; the index names only the files of
tasks that succeeded, so left-over files are never read. Defined results: a
null text is an empty one; repeated rows give repeated records.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixmodel.llm.chunk_cache import bounded_slices
from mixmodel.llm.library_bpe import library_encoder
from mixmodel.session import ship_package

INDEX = "index"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data with checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join([head, struct.pack("<I", masked_crc(head)), payload,
                     struct.pack("<I", masked_crc(payload))])


def read_record(source) -> bytes | None:
    """The next payload of an open file, or None at its end. Raises on damage."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = source.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def pack_ids(ids: bytes, width: int) -> bytes:
    return bytes([width]) + (
        ids if width == 4 else np.frombuffer(ids, dtype="<u4").astype("<u2").tobytes())


def unpack_ids(payload: bytes) -> bytes:
    """Little-endian unsigned 32-bit ids of a payload."""
    return payload[1:] if payload[0] == 4 else (
        np.frombuffer(payload, dtype="<u2", offset=1).astype("<u4").tobytes())


def write_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write record files and index under ``path``,
    a folder that all executors share."""
    from pyarrow import fs

    ship_package(docs.sparkSession)
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1], recursive=True)

    def run(batches):
        encoder = library_encoder(tokenizer_file)
        width = 2 if max(len(encoder.symbols) - 1, end_id) < 2**16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        store, folder = fs.FileSystem.from_uri(path)
        position = first = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for a, b in bounded_slices(texts):
                    records = [frame(pack_ids(i + end, width)) for i in encoder.encode(texts[a:b])]
                    out.write(b"".join(records))
                    sizes = np.array([len(r) for r in records])
                    at = position + np.cumsum(sizes) - sizes
                    position += int(sizes.sum())
                    counts = (sizes - 17) // width
                    before = first + np.cumsum(counts) - counts
                    first += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(a, b - a), pa.array([part] * (b - a), pa.int32()),
                         pa.array([name] * (b - a)), pa.array(at, pa.int64()),
                         pa.array(before, pa.int64()), pa.array(counts, pa.int64())],
                        names=[id_col, "part", "file", "position", "ids_before", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, f"`{id_col}` {kind}, part int, file string, position long, "
                            "ids_before long, n_tokens long").write.parquet(f"{path}/{INDEX}")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{INDEX}")


def read_records(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per record, read and checked from the files: its document's id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids``."""
    from pyarrow import fs

    ship_package(spark)
    index = read_index(spark, path)
    # One row per file: how many ids the files before it hold.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(before, F.lit(0)).alias("file_start"))
    records = index.join(files, "file").select(
        id_col, (F.col("file_start") + F.col("ids_before")).alias("start"), "file", "position")

    def run(batches):
        store, folder = fs.FileSystem.from_uri(path)
        name = source = None
        for batch in batches:
            out, held, done = [], 0, 0
            places = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            for i, (file, position) in enumerate(places, start=1):
                if file != name:
                    name, source = file, store.open_input_file(f"{folder}/{file}")
                if source.tell() != position:
                    source.seek(position)
                out.append(unpack_ids(read_record(source)))
                held += len(out[-1])
                if held > 2**24 or i == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(done, i - done), batch.column(1).slice(done, i - done),
                         pa.array([len(x) // 4 for x in out], pa.int64()), pa.array(out, pa.binary())],
                        names=[id_col, "start", "n_tokens", "ids"])
                    out, held, done = [], 0, i

    kind = index.schema[id_col].dataType.simpleString()
    return records.mapInArrow(run, f"`{id_col}` {kind}, start long, n_tokens long, ids binary")
