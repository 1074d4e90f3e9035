"""Remove byte strings that occurred earlier in the corpus, keeping the first copy.

A byte goes when a string of ``least`` bytes over it also starts earlier: when
the longest previous factor at one of those starts is that long.  In suffix
order, earlier matches of a suffix stand right before or after it, next to the
nearest suffixes with smaller positions.  Only prefixes of ``least`` bytes
matter, so suffixes are ordered by a hash of theirs; in a run of equal ones
sorted by position, all but the first have a smaller position before them.

Sorting every suffix would move the corpus many times over.  So suffixes are
first gathered by anchors, of which there is one for about every forty bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import bucket_count, mixed, ragged, span_hashes, text_blocks, written

ANCHOR = 24  # bytes
BYTES_PER_ANCHOR = 40  # of text, on average
NO_ID = -(1 << 63)  # stands for a null document id

#: Starts ``first`` to ``last`` of a document, and what they are compared by.
RUN = np.dtype([("key", "<u8"), ("all", "<u8"), ("doc", "<i8"), ("first", "<i4"), ("last", "<i4")])

#: One start, compared by its string alone.
START = np.dtype([("key", "<u8"), ("doc", "<i8"), ("first", "<i4")])


def anchors(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): the runs of starts whose strings share an anchor.

    A string's anchor is its piece of ANCHOR bytes with the lowest hash, the
    leftmost of equal ones.  Equal strings have equal anchors in equal places.
    """
    starts = ragged(bounds[:-1], np.maximum(np.diff(bounds) - least + 1, 0))
    if not len(starts):
        return starts, starts, starts
    at = np.arange(len(data) - ANCHOR + 1)
    low = (span_hashes(data, at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, span = least - ANCHOR + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)))
    return anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _order(runs: np.ndarray) -> np.ndarray:
    return runs[np.lexsort([runs[k] for k in ("first", "doc", "all", "key") if k in runs.dtype.names])]


def later(runs: np.ndarray) -> np.ndarray:
    """Of ordered runs, which equal one at an earlier place."""
    same = np.append(False, runs["key"][1:] == runs["key"][:-1])
    if "all" in runs.dtype.names:
        same[1:] &= runs["all"][1:] == runs["all"][:-1]
    begin = np.maximum.accumulate(np.where(same, 0, np.arange(len(runs))))
    return (runs["doc"] != runs["doc"][begin]) | (runs["first"] != runs["first"][begin])


def dealt(runs: np.ndarray, buckets: int) -> Iterator[tuple[int, bool, bytes]]:
    """(bucket, settled, runs).  Of equal runs only the first is still to be compared;
    the others are settled as copies and go along with any bucket."""
    runs = _order(runs)
    copy = later(runs)
    if copy.any():
        yield int(runs["key"][0] % np.uint64(buckets)), True, runs[copy].tobytes()
    runs = runs[~copy]
    bucket = (mixed(runs["key"]) % np.uint64(buckets)).astype(np.int64)
    runs = runs[np.argsort(bucket, kind="stable")]
    cuts = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, False, runs[cuts[k]:cuts[k + 1]].tobytes()


def _rows(found: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    buckets, settled, runs = zip(*found, strict=True) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(settled, pa.bool_()), pa.array(runs, pa.binary())], ["bucket", "settled", "runs"])


def _spans(runs: np.ndarray, copy: np.ndarray) -> pa.RecordBatch:
    """Runs as rows, with whether they are later copies."""
    last = runs["last" if "last" in runs.dtype.names else "first"]
    return pa.RecordBatch.from_arrays(
        [pa.array(runs["doc"]), pa.array(runs["first"].astype(np.int64)), pa.array(last.astype(np.int64)), pa.array(copy)], ["doc", "first", "last", "copy"])


def anchored(docs: DataFrame, least: int, buckets: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            held = []
            for first, _, data, bounds in text_blocks(batch, "text"):
                anchor, start, last = anchors(data, bounds, least)
                row = np.searchsorted(bounds, start, "right") - 1
                runs = np.empty(len(start), RUN)
                runs["key"] = span_hashes(data, anchor, anchor + ANCHOR)
                runs["all"] = span_hashes(data, start, last + least) ^ mixed((anchor - start).astype(np.uint64))
                runs["doc"], runs["first"], runs["last"] = names[first + row], start - bounds[row], last - bounds[row]
                held.append(runs)
            if held:
                yield _rows(list(dealt(np.concatenate(held), buckets)))

    return docs.mapInArrow(find, "bucket int, settled boolean, runs binary")


def strings(docs: DataFrame, least: int, buckets: int) -> DataFrame:
    """Every start of the documents' open ``runs`` on its own."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            open_runs = batch.column(2)
            for first, last, data, bounds in text_blocks(batch, "text"):
                mine = open_runs.slice(first, last - first)
                counts = np.diff(mine.offsets.to_numpy())
                a, b = (mine.flatten().field(k).to_numpy() for k in (0, 1))
                row = np.repeat(np.repeat(np.arange(last - first), counts), b - a + 1)
                start = ragged(a, b - a + 1)
                inside = bounds[row] + start + least <= bounds[row + 1]
                row, start = row[inside], start[inside]
                runs = np.empty(len(start), START)
                runs["key"] = span_hashes(data, bounds[row] + start, bounds[row] + start + least)
                runs["doc"], runs["first"] = names[first + row], start
                yield _rows(list(dealt(runs, buckets)))

    return docs.mapInArrow(find, "bucket int, settled boolean, runs binary")


def decided(found: DataFrame, kind: np.dtype, buckets: int) -> DataFrame:
    """Compare the runs of each bucket, one task's work: (doc, first, last, copy).

    Of kind RUN, those that share an anchor but aren't equal come back as open.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for settled, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if settled:
                    runs = np.frombuffer(b, kind)
                    yield _spans(runs, np.ones(len(runs), bool))
                else:
                    held.append(b)
        runs = _order(np.frombuffer(b"".join(held), kind))
        if not len(runs):
            return
        copy = later(runs)
        if kind == RUN:
            group = np.cumsum(np.append(False, runs["key"][1:] != runs["key"][:-1]))
            kinds = np.bincount(group, ~copy)
            chosen = copy | (kinds[group] > 1)
        else:
            chosen = copy
        yield _spans(runs[chosen], copy[chosen])

    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(compare, "doc long, first long, last long, copy boolean")


def per_document(runs: DataFrame) -> DataFrame:
    """(doc, runs): joined where they touch or overlap, by tasks that hold a document's runs."""
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_repeats(spark: SparkSession, docs: DataFrame, least: int = 100) -> DataFrame:
    """Per row: doc_id, n_bytes, kept (the bytes that stay), n_removed, n_spans.

    Texts are compared as UTF-8 bytes; null texts are empty.  Earlier means a
    smaller doc_id (null first) or, within a document, a smaller offset.  What
    goes is judged on the input, so a copy of a copy goes too.  Rows that share a
    doc_id count as one document: a string removed from one goes from all.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = bucket_count(texts, F.octet_length("text") / BYTES_PER_ANCHOR)
    first = written(spark, decided(anchored(texts, least, buckets), RUN, buckets), "runs")
    # The texts are shuffled once: both joins below are part of one query and need them alike.
    open_runs = per_document(first.where("not copy"))
    buckets = bucket_count(first.where("not copy"), F.col("last") - F.col("first") + 1)
    second = decided(strings(texts.join(open_runs, "doc").select("doc", "text", "runs"), least, buckets), START, buckets)
    copies = first.where("copy").union(second.where("copy"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, runs in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), strict=True):
                raw = text.as_buffer()
                data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
                gone = np.zeros(len(data) + 2, np.int64)
                if runs.is_valid:
                    a, b = (runs.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(gone, np.minimum(a, len(data)) + 1, 1)
                    np.add.at(gone, np.minimum(b + least, len(data)) + 1, -1)
                covered = np.cumsum(gone)[:-1] > 0  # with one byte before the text
                kept.append(data[~covered[1:]].tobytes())
                removed.append(int(covered[1:].sum()))
                spans.append(int((covered[1:] & ~covered[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["doc", "n_bytes", "kept", "n_removed", "n_spans"])

    rows = texts.join(per_document(copies), "doc", "left").select("doc", "text", "runs")
    return (rows.mapInArrow(cut, "doc long, n_bytes long, kept binary, n_removed long, n_spans long")
            .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "n_bytes", "kept", "n_removed", "n_spans"))
