"""Exact de-duplication of documents with counting quotient filters.

Each partition builds a filter over the 64-bit fingerprints of its texts: a
fingerprint's high bits (the quotient) pick a run, its low bits (the remainder)
are kept sorted in the run with a count.  Filters merge without loss, as equal
remainders of equal quotients add their counts.  Only texts whose fingerprint
counts more than once are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.stored import (Scratch, lower_ascii, same_row, selective, text_hash, text_or_empty,
                                  without_rows)
from lakeshore.sources.tables import read_table

SLICE_BITS = 12  # slices are merged independently of each other
QUOTIENT_BITS = 12
REMAINDER_BITS = 64 - SLICE_BITS - QUOTIENT_BITS

FILTER_COLUMNS = "slice int, run_lengths binary, remainders binary, counts binary"


def quotient_filter(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Run length per quotient, then remainders and counts in quotient order, of
    one slice's keys (fingerprints without their slice bits, which may repeat)."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    counts = np.add.reduceat(counts, first)
    keys = keys[first]
    runs = np.bincount((keys >> np.uint64(REMAINDER_BITS)).astype(np.int64), minlength=1 << QUOTIENT_BITS)
    used = np.flatnonzero(runs)
    lengths = np.stack([used, runs[used]]).astype(np.uint32)
    remainders = keys & np.uint64((1 << REMAINDER_BITS) - 1)
    return lengths.tobytes(), remainders.tobytes(), counts.astype(np.uint64).tobytes()


def filter_keys(run_lengths: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys, ascending, and counts that ``quotient_filter`` stored."""
    used, lengths = np.frombuffer(run_lengths, np.uint32).reshape(2, -1)
    quotients = np.repeat(used.astype(np.uint64), lengths)
    keys = (quotients << np.uint64(REMAINDER_BITS)) | np.frombuffer(remainders, np.uint64)
    return keys, np.frombuffer(counts, np.uint64)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for b in batches]
    prints = np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
    slices = prints >> np.uint64(64 - SLICE_BITS)
    keys = prints & np.uint64((1 << (64 - SLICE_BITS)) - 1)
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]]) if len(prints) else []
    rows = [(int(slices[a]), *quotient_filter(keys[a:b], np.ones(b - a, np.uint64)))
            for a, b in zip(starts, [*starts[1:], len(prints)])]
    for at in range(0, len(rows), 1000):
        columns = list(zip(*rows[at:at + 1000]))
        yield pa.record_batch([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                              names=["slice", "run_lengths", "remainders", "counts"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges filters that arrive ordered by slice; gives fingerprints counted more than once."""
    held, current = [], None

    def repeated():
        keys, counts = (np.concatenate(x) for x in zip(*held))
        keys, counts = filter_keys(*quotient_filter(keys, counts))
        prints = keys[counts > 1] | (np.uint64(current) << np.uint64(64 - SLICE_BITS))
        return pa.record_batch([pa.array(prints.view(np.int64))], names=["fingerprint"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != current and held:
                yield repeated()
                held = []
            current = row[0]
            held.append(filter_keys(*row[1:]))
    if held:
        yield repeated()


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Values of the one LONG column of ``prints`` that occur more than once."""
    filters = prints.mapInArrow(_build, FILTER_COLUMNS)
    return (filters.repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(_merge, "fingerprint long"))


def find_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; a NULL text counts
    as empty.  The row with the largest ``doc_id`` stays (a NULL id is smaller
    than any other); of rows that repeat both id and text, one stays.  Columns:
    ``doc_id, text_hash, keep_id, group_size, kept, text_sha256``.
    """
    normalised = lower_ascii(text_or_empty())
    base = scratch.store("rows", docs.select(
        "doc_id", text_hash().alias("text_hash"), F.xxhash64(normalised).alias("fingerprint"),
        F.sha2(normalised, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row")))
    repeated = scratch.store("repeated", repeated_fingerprints(base.select("fingerprint")))
    suspects = scratch.store("suspects", base.join(repeated, "fingerprint"))

    # Equal bytes are grouped as they are; the digest only names the group.
    hashes = selective(suspects, "text_hash").select("text_hash")
    texts = docs.select("text").join(hashes, text_hash() == hashes["text_hash"], "left_semi")
    groups = (texts.groupBy(normalised.alias("normalised")).agg(F.count(F.lit(1)).alias("group_size"))
              .select(F.sha2("normalised", 256).alias("text_sha256"), "group_size"))
    stays = suspects.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", (-F.col("row")).alias("order"))).alias("stays"))
    groups = scratch.store("groups", groups.join(stays, "text_sha256").select(
        "text_sha256", "group_size", F.col("stays.doc_id").alias("group_id"),
        (-F.col("stays.order")).alias("group_row")))
    return base.join(groups, "text_sha256", "left").select(
        "doc_id", "text_hash",
        F.when(F.col("group_row").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("group_row", "row") == F.col("row")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with one row left of every group of equal texts."""
    found = scratch.store("copies", find_copies(docs, scratch))
    names = ["doc_id", "text_hash"]
    touched = found.groupBy(*names).agg(F.max("kept").alias("stays"), F.count(F.lit(1)).alias("n"))
    rest = without_rows(docs, touched.filter("NOT stays"))
    again = touched.filter("stays AND n > 1")
    if again.isEmpty():
        return rest
    # Rows that repeat id and text cannot be told apart by name: keep any one of them.
    once = rest.join(again, same_row(rest, again), "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(rest, again).unionByName(once)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    found = find_copies(read_table(spark, tables_dir, "documents"), Scratch(spark, "exact_copies"))
    return found.drop("text_hash").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
