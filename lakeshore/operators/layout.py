"""File layout jobs: compaction, sized writes, clustering, Z-order and
statistics-based file skipping.

Every job rewrites a Parquet dataset to a new path and keeps its rows exactly
(as a multiset); none changes data in place.  File sizes come from a listing of
the files (path, length), not from reading them; only such listings and small
statistics tables reach the driver.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.util import source_path
from lakeshore.session import literal_path, matching_paths, path_exists

TARGET_FILE_BYTES = 128 * 1024 * 1024
SORTED_FILE_ROWS = 500_000  # of a file whose rows one task sorts


def list_files(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Data files under ``path``: ``path``, ``modificationTime``, ``length``.

    Uses the binary-file source without its ``content`` column, so files are
    listed, not read.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path)
            .select("path", "modificationTime", "length"))


def dataset_footprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number of data files, total bytes)."""
    row = list_files(spark, path).agg(F.count(F.lit(1)), F.sum("length")).first()
    return int(row[0]), int(row[1] or 0)


def files_for(spark: SparkSession, source: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` hold the dataset at ``source``."""
    return max(1, math.ceil(dataset_footprint(spark, source)[1] / target_bytes))


def compact(spark: SparkSession, source: str, target: str,
            target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite ``source`` as about ceil(total bytes / target) files at ``target``.

    A round-robin repartition gives files of even size; the data is read and
    written once.
    """
    n = files_for(spark, source, target_bytes)
    spark.read.parquet(source).repartition(n).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def sized_write(df: DataFrame, target: str, max_records_per_file: int = 1_000_000,
                max_files: int = 50, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write with well-sized files: adaptive rebalancing before the write, a cap
    on rows per file, and a compaction pass when the folder ends up with more
    than ``max_files`` files."""
    spark = df.sparkSession
    (df.hint("rebalance").write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file).parquet(target))
    files, total = dataset_footprint(spark, target)
    if files > max_files:
        rows = spark.read.parquet(target)
        # Enough files to respect the row cap, few enough to respect the limit.
        n = max(1, math.ceil(total / target_bytes))
        compacted = target.rstrip("/") + "_compacted"
        (rows.repartition(n).write.mode("overwrite")
         .option("maxRecordsPerFile", max_records_per_file).parquet(compacted))
        return spark.read.parquet(compacted)
    return spark.read.parquet(target)


def _sorted_files(df: DataFrame, num_files: int | None) -> list[int]:
    """``num_files``, or more where one task would have to sort over ``SORTED_FILE_ROWS`` rows.

    Well-compressed rows take many times the size of their file in memory.
    """
    return [max(num_files, math.ceil(df.count() / SORTED_FILE_ROWS))] if num_files else []


def cluster(df: DataFrame, target: str, keys: Sequence[str] | None,
            num_files: int | None = None) -> DataFrame:
    """Rewrite so each file covers a narrow range of ``keys``.

    Range partitioning on the keys (boundaries from a sample) puts similar
    keys in the same file, and sorting within each file orders them there.
    ``keys=None`` rewrites without clustering.  No partition folders are made.
    Take ``num_files`` from ``files_for``; there are more files if each would have over
    ``SORTED_FILE_ROWS`` rows.  Without it, adaptive execution merges small ranges.
    """
    spark = df.sparkSession
    if keys:
        df = df.repartitionByRange(*_sorted_files(df, num_files), *keys).sortWithinPartitions(*keys)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def add_load(df: DataFrame, table: str) -> None:
    """Append ``df`` to a table that ``cluster_new_loads`` keeps in order."""
    df.write.parquet(f"{table}/loads/{len(matching_paths(df.sparkSession, f'{literal_path(table)}/loads/*')):08d}-{uuid.uuid4().hex}")


def _complete(spark: SparkSession, folder: str) -> dict[str, str]:
    return {p.split("/")[-2]: p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{literal_path(folder)}/*/_SUCCESS")}


def cluster_new_loads(spark: SparkSession, table: str, keys: Sequence[str], target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Cluster the loads that came since the last call; returns how many there were.

    Each is rewritten to a folder of its own, which takes the load's place once it is
    complete.  Files clustered earlier are neither read nor changed.
    """
    done = _complete(spark, f"{table}/clustered")
    new = {name: path for name, path in _complete(spark, f"{table}/loads").items() if name not in done}
    for name, path in new.items():
        cluster(spark.read.parquet(literal_path(path)), f"{table}/clustered/{name}", keys, files_for(spark, path, target_bytes))
    return len(new)


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the table, from the clustered files where there are some."""
    folders = _complete(spark, f"{table}/loads") | _complete(spark, f"{table}/clustered")
    return spark.read.parquet(*[literal_path(p) for p in folders.values()])


def range_boundaries(df: DataFrame, columns: Sequence[str], buckets: int,
                     sample_rows: int = 100_000) -> dict[str, list]:
    """Per column, up to ``buckets - 1`` boundary values from one bounded sample.

    Works for any orderable type, text included.  One pass counts the rows and
    one pass draws a sample of about ``sample_rows`` rows for all columns at
    once, so the boundary lists stay small whatever the table size.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = df.select(*columns).sample(fraction=fraction, seed=17).collect()
    out = {}
    for i, c in enumerate(columns):
        ordered = sorted(r[i] for r in sample if r[i] is not None)
        if not ordered:
            out[c] = []
            continue
        distinct = sorted(set(ordered))
        if len(distinct) <= buckets:
            # Few values: each gets its own bucket, so a rare value is not
            # mixed into the bucket of a frequent neighbour.
            out[c] = distinct[1:]
            continue
        cuts = {ordered[min(len(ordered) - 1, (j * len(ordered)) // buckets)] for j in range(1, buckets)}
        out[c] = sorted(cuts)
    return out


def bucket_of(column: str, boundaries: list, bits: int) -> Column:
    """The value's range bucket, spread over ``0 .. 2**bits - 1``.

    The bucket is the number of boundaries at or below the value (NULL goes to
    bucket 0).  A column with few distinct values has few buckets; scaling
    them to the full width makes its high bits count in the Z-value as much
    as any other column's.
    """
    if not boundaries:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in boundaries])
    raw = F.coalesce(F.size(F.filter(arr, lambda b: b <= F.col(column))), F.lit(0))
    width = len(boundaries) + 1
    return F.floor(raw * F.lit(2 ** bits) / F.lit(width)).cast("long")


def interleave(buckets: Sequence[Column], bits: int) -> Column:
    """Z-order value: the bits of each bucket number interleaved."""
    z = F.lit(0).cast("long")
    k = len(buckets)
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z + F.shiftleft(F.bit_get(b.cast("long"), F.lit(bit)).cast("long"), bit * k + j)
    return z


def zorder(df: DataFrame, target: str, columns: Sequence[str], num_files: int | None = None,
           bits: int = 6) -> DataFrame:
    """Rewrite for locality on several columns at once (numbers or text).

    Each column is mapped to one of 2**bits range buckets from sampled
    boundaries, the bucket numbers are bit-interleaved into one Z-value, and
    the rows are range-partitioned and sorted by it.  Rows of one Z-value can be split
    between files by their columns.  ``num_files`` as in ``cluster``.
    """
    spark = df.sparkSession
    if len(columns) > 3:
        raise ValueError("Z-order on more than three columns gives little locality")
    bounds = range_boundaries(df, columns, 2 ** bits)
    buckets = [bucket_of(c, bounds[c], bits) for c in columns]
    z = interleave(buckets, bits)
    ranges = df.withColumn("_z", z).repartitionByRange(*_sorted_files(df, num_files), "_z", *columns)
    laid = ranges.sortWithinPartitions("_z").drop("_z")
    laid.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def file_statistics(spark: SparkSession, path: str, column: str, files: list[str] | None = None) -> DataFrame:
    """Per data file at ``path`` (or of ``files``): its path, and min, max and null count of ``column``."""
    df = spark.read.parquet(*[literal_path(p) for p in files or [path]])
    return df.groupBy(source_path().alias("file_path")).agg(
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
        F.count_if(F.col(column).isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def kept_statistics(spark: SparkSession, path: str, column: str, stats_path: str) -> DataFrame:
    """``file_statistics`` of the files now at ``path``, stored at ``stats_path``.

    Only files that are new or have changed since the last call are read.  Where
    there are none, nothing is read or written but the list of files.
    """
    listing = list_files(spark, literal_path(path)).select(_plain("path").alias("file_path"), F.col("modificationTime").alias("stored_at"), "length")
    name = ["file_path", "stored_at", "length"]
    known = spark.read.parquet(stats_path) if path_exists(spark, stats_path) else None
    new = listing if known is None else listing.join(known, name, "left_anti")
    files = [r["file_path"] for r in new.collect()]
    if files:
        found = file_statistics(spark, path, column, files).withColumn("file_path", _plain("file_path"))
        # A file without rows has no statistics but counts as read.
        new.join(found, "file_path", "left").write.mode("append").parquet(stats_path)
    return listing.join(spark.read.parquet(stats_path), name)


def _plain(path: str) -> Column:
    return F.regexp_replace(path, "^file:/*", "/")


def read_range_skipping(spark: SparkSession, path: str, stats: DataFrame, column: str,
                        lo, hi) -> DataFrame:
    """Rows with ``lo <= column < hi``, reading only files whose range can match.

    The statistics table selects the candidate files (a file list is all that
    reaches the driver); the exact predicate is then applied to those files.
    """
    candidates = stats.filter((F.col("max_value") >= lo) & (F.col("min_value") < hi))
    files = [literal_path(r[0]) for r in candidates.select("file_path").collect()]
    schema = spark.read.parquet(literal_path(path)).schema
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*files)
    return rows.filter((F.col(column) >= lo) & (F.col(column) < hi))


# How much one use of a column in a past query counts towards clustering on it.
USAGE_WEIGHTS = {"filter": 1.0, "join": 2.0, "merge": 3.0}


def cluster_key_scores(query_log: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """How well each column of each table would do as a clustering key, from how past queries used it.

    ``query_log`` has one row per ``query_id, table_name, column_name, usage``.  A query
    counts once per column, by its weightiest usage, however often it repeats it; names
    are compared in lower case.  Uses without a column, such as expressions, and usages
    without a weight count for nothing.
    """
    weight = F.try_element_at(F.create_map(*[F.lit(x) for kv in (weights or USAGE_WEIGHTS).items() for x in kv]), F.col("usage"))
    per_query = query_log.filter("column_name IS NOT NULL").groupBy(
        F.lower("table_name").alias("table_name"), F.lower("column_name").alias("column_name"), "query_id").agg(F.max(weight).alias("weight"))
    return per_query.filter("weight > 0").groupBy("table_name", "column_name").agg(
        F.sum("weight").alias("score"), F.count(F.lit(1)).alias("queries"))


def advise_cluster_keys(query_log: DataFrame, max_keys: int = 3, weights: dict[str, float] | None = None) -> DataFrame:
    """The best ``max_keys`` clustering keys of every table with their ``rank`` from 1.

    Few keys keep clustering effective.  Equal scores go by name.
    """
    order = Window.partitionBy("table_name").orderBy(F.desc("score"), "column_name")
    return cluster_key_scores(query_log, weights).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= max_keys)
