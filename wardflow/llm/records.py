"""Token sequences as framed binary records, with a separate index of offsets.

A record is its payload's length (8 bytes), that length's checksum (4), the
payload and the payload's checksum (4), all little-endian.  Checksums are
CRC-32C, masked, as in the widespread record files of training data.  The
payload is the document id (8 bytes) and then the token ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import text_blocks
from wardflow.llm.tokens import encoder
from wardflow.session import work_dir

INDEX = "file string, part int, doc_id long, at long, bytes long, n_tokens long"
SLICE = 16 << 20  # bytes of records, about, that are read at a time
MOST_TASKS = 10_000
NO_ID = -(1 << 63)  # stands for a null document id

_CHUNK = 256


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What two more bytes do to a checksum, and what a chunk of zeros does to each of its bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ (np.uint32(0x82F63B78) * (one & np.uint32(1)))
    low = np.arange(65536, dtype=np.uint32)
    step = lambda x: one[x & np.uint32(255)] ^ (x >> np.uint32(8))
    two = step(step(low))
    zeros = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32)[:, None] * np.uint32(8))
    for _ in range(_CHUNK):
        zeros = step(zeros)
    return two, zeros


_TWO, _ZEROS = _tables()


def masked_crcs(payloads: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each payload (of 4 bytes or more), many at a time.

    Payloads are cut into chunks from their ends, all chunks are summed in step,
    and each payload's chunks are then joined.  Zeros in front don't count.
    """
    sizes = np.fromiter(map(len, payloads), np.int64, len(payloads))
    chunks = -(-sizes // _CHUNK)
    ends = np.cumsum(chunks)
    room = np.zeros(int(ends[-1]) * _CHUNK if len(ends) else 0, np.uint8)
    for payload, end, size in zip(payloads, (ends * _CHUNK).tolist(), sizes.tolist(), strict=True):
        room[end - size:end] = np.frombuffer(payload, np.uint8)
        room[end - size:end - size + 4] ^= 255  # the register starts with ones
    state = np.zeros(len(room) // _CHUNK, np.uint32)
    for pair in np.ascontiguousarray(room.view("<u2").reshape(-1, _CHUNK // 2).T):
        state = _TWO[(state ^ pair) & np.uint32(65535)] ^ (state >> np.uint32(16))
    order = np.argsort(-chunks, kind="stable")
    first, many = (ends - chunks)[order], chunks[order]
    crc = state[first] if len(first) else state
    for k in range(1, int(many[0]) if len(many) else 0):
        n = int(np.searchsorted(-many, -k, "left"))  # payloads with more than k chunks
        x = crc[:n]
        moved = _ZEROS[0][x & np.uint32(255)] ^ _ZEROS[1][(x >> np.uint32(8)) & np.uint32(255)] ^ _ZEROS[2][(x >> np.uint32(16)) & np.uint32(255)] ^ _ZEROS[3][x >> np.uint32(24)]
        crc[:n] = moved ^ state[first[:n] + k]
    crc = crc ^ np.uint32(0xFFFFFFFF)
    out = np.empty_like(crc)
    out[order] = ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
    return out


def shared_place(spark: SparkSession, folder: str) -> str:
    """``folder`` as every executor must name it: with the scheme and host that
    Spark's file system adds, in the form that Arrow knows."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    full = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(there).toString()
    scheme, rest = full.split(":", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def write_records(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end: int = 2) -> DataFrame:
    """Write each document's ids, with ``end`` after them, in ascending ``doc_id`` order.

    Every task writes one file under ``folder``, and its rows of the index name
    that file; files of failed attempts are in no index row.  Null and empty
    texts consist of the end id.  Null ids come first.  Repeated rows each get a
    record.  Returns the index, which is stored beside the files.  The folder
    may be local, or on HDFS, S3, Google or Azure storage.
    """
    place = shared_place(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, at, out = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0, None
        store, base = fs.FileSystem.from_uri(place)
        name = f"part-{part:06}-{uuid.uuid4().hex}.records"
        for batch in batches:
            if out is None:
                store.create_dir(base)
                out = store.open_output_stream(f"{base}/{name}")
            names = batch.column(0)
            for first, last, data, bounds in text_blocks(batch, "text"):
                ids, cuts = encode(data, bounds)
                raw = memoryview(ids).cast("B") if len(ids) else b""
                width, stop = ids.itemsize, np.array([end], ids.dtype).tobytes()
                keys = names.slice(first, last - first).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
                found = [b"".join((k, raw[a:b], stop)) for k, a, b in zip(keys.reshape(-1, 1).view("V8").ravel().tolist(), (cuts[:-1] * width).tolist(), (cuts[1:] * width).tolist(), strict=True)]
                sizes = np.fromiter(map(len, found), "<i8", len(found))
                heads = [struct.pack("<q", n) for n in sizes.tolist()]
                for head, a, payload, b in zip(heads, masked_crcs(heads).tolist(), found, masked_crcs(found).tolist(), strict=True):
                    out.write(b"".join((head, struct.pack("<I", a), payload, struct.pack("<I", b))))
                begin = at + np.cumsum(sizes + 16) - sizes - 16
                at = int(begin[-1] + sizes[-1] + 16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found)), pa.array(np.full(len(found), part, np.int32)), names.slice(first, last - first),
                     pa.array(begin), pa.array(sizes + 16), pa.array((sizes - 8) // width)], ["file", "part", "doc_id", "at", "bytes", "n_tokens"])
        if out is not None:
            out.close()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def records(path: str, at: int, size: int) -> list[bytes]:
    """The payloads of the whole records in ``size`` bytes of a file from ``at`` on; fails on a damaged one."""
    store, base = fs.FileSystem.from_uri(path)
    with store.open_input_file(base) as f:
        raw = f.read_at(size, at)
    heads, sums, found, begin = [], [], [], 0
    while begin < len(raw):
        end = begin + 12 + int.from_bytes(raw[begin:begin + 8], "little")
        if end + 4 > len(raw):
            break
        heads.append(raw[begin:begin + 8])
        found.append(raw[begin + 12:end])
        sums += [raw[begin + 8:begin + 12], raw[end:end + 4]]
        begin = end + 4
    if begin != size or np.stack([masked_crcs(heads), masked_crcs(found)], axis=1).astype("<u4").tobytes() != b"".join(sums):
        raise ValueError(f"{path} is damaged between bytes {at} and {at + size}")
    return found


def read_digests(spark: SparkSession, index: DataFrame, folder: str, width: int) -> DataFrame:
    """Read all records that the index names and describe each.

    ``start`` is the number of ids in all records before it, ``ids_crc32`` the
    CRC-32 of its ids as little-endian unsigned 32-bit numbers.  ``width`` is
    the number of bytes an id takes.  By their offsets, files are read in slices
    that are dealt evenly to tasks, whatever the number and size of files.
    """
    place = shared_place(spark, folder)
    slices = index.groupBy("part", "file", F.floor(F.col("at") / SLICE).alias("_slice")).agg(
        F.min("at").alias("at"), F.sum("bytes").alias("bytes"), F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("file", "at", "bytes", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("start"))
    tasks = min(max(slices.count(), 1), MOST_TASKS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, at, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = records(f"{place}/{name}", at, size)
                n = np.fromiter(((len(p) - 8) // width for p in found), np.int64, len(found))
                keys = [struct.unpack_from("<q", p)[0] for p in found]
                sums = [zlib.crc32(np.frombuffer(p, f"<u{width}", offset=8).astype("<u4")) for p in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None if k == NO_ID else k for k in keys], pa.int64()), pa.array(start + np.cumsum(n) - n), pa.array(n), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return slices.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_records(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str | None = None, end: int = 2) -> DataFrame:
    """Write the documents' records, read them back and describe them."""
    folder = folder or f"{work_dir(spark, 'records')}/data"
    index = write_records(spark, docs, tokenizer, folder, end)
    return read_digests(spark, index, folder, encoder(tokenizer).type.itemsize)
