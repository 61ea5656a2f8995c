"""Table maintenance jobs over the stored tables: sized writes, clustering,
Z-ordering, compaction and statistics-based file skipping.

Each job writes a new copy below the shared folder and returns it as read back;
the rows equal the input rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions.times import utc_timestamp_lit
from lakeshore.operators import layout
from lakeshore.session import shared_root, workspace
from lakeshore.sources.tables import read_table, table_path

DEFAULT_CLUSTER_KEYS = ("service_name", "event_time")
DEFAULT_ZORDER_COLUMNS = ("customer_id", "notifications", "order_id")


def optimized_write(spark: SparkSession, tables_dir: str, max_records_per_file: int = 1_000_000,
                    max_files: int = 50) -> DataFrame:
    """Order lines written with capped, well-sized files; compacted past ``max_files``."""
    target = f"{workspace(spark, 'optimized_write')}/orders"
    return layout.sized_write(read_table(spark, tables_dir, "order_drops"), target,
                              max_records_per_file=max_records_per_file, max_files=max_files)


def cluster_by(spark: SparkSession, tables_dir: str,
               keys: Sequence[str] | None = DEFAULT_CLUSTER_KEYS) -> DataFrame:
    """Audit events rewritten so similar service and time lie in the same files."""
    target = f"{workspace(spark, 'cluster_by')}/audit"
    return layout.cluster(read_table(spark, tables_dir, "audit_log"), target, list(keys) if keys else None,
                          num_files=layout.files_for(spark, table_path(tables_dir, "audit_log")))


def zorder_by(spark: SparkSession, tables_dir: str,
              columns: Sequence[str] = DEFAULT_ZORDER_COLUMNS) -> DataFrame:
    """Order lines rewritten for locality on customer, notification flag and order id."""
    target = f"{workspace(spark, 'zorder_by')}/orders"
    return layout.zorder(read_table(spark, tables_dir, "order_drops"), target, list(columns),
                         num_files=layout.files_for(spark, table_path(tables_dir, "order_drops")))


def compact_dataset(spark: SparkSession, source: str,
                    target_bytes: int = layout.TARGET_FILE_BYTES) -> DataFrame:
    """A dataset of many small files rewritten into files of about ``target_bytes``."""
    target = f"{workspace(spark, 'compact_files')}/compacted"
    return layout.compact(spark, source, target, target_bytes)


def skipping_read(spark: SparkSession, source: str, lo: dt.datetime = dt.datetime(2026, 3, 10),
                  hi: dt.datetime = dt.datetime(2026, 3, 11), stats_path: str | None = None) -> DataFrame:
    """Audit events with ``lo <= event_time < hi`` read through per-file statistics.

    The statistics are kept at ``stats_path``, by default a folder below the shared one
    that belongs to ``source``; later reads only add those of new files.
    """
    stats_path = stats_path or f"{shared_root(spark)}/lakeshore/file_stats/{hashlib.md5(source.encode()).hexdigest()}"
    stats = layout.kept_statistics(spark, source, "event_time", stats_path)
    rows = layout.read_range_skipping(spark, source, stats, "event_time",
                                      utc_timestamp_lit(lo), utc_timestamp_lit(hi))
    return rows.select("event_id", "event_time", "service_name", "action_name")


def cluster_key_advisor(spark: SparkSession, tables_dir: str, max_keys: int = 3) -> DataFrame:
    """For every table in the query log, the columns to cluster it by, best first."""
    return layout.advise_cluster_keys(read_table(spark, tables_dir, "query_log"), max_keys)
