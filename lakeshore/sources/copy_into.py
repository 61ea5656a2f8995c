"""Repeatable loads: append only the files not loaded before.

Every load writes its rows to a folder of its own below the target, each row with
its source file's path.  Before that, it lists its files in a table beside the
target.  The listing counts once the folder is complete, so a load that failed
commits nothing and is made again.  A rerun reads this list and never the target.
A file is identified by its full path and loads whole, once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.util import source_path
from lakeshore.operators.layout import list_files
from lakeshore.session import literal_path, matching_paths, path_exists

SOURCE_COLUMN = "_source_file"
METRICS_SCHEMA = ("num_affected_rows long, num_inserted_rows long, num_skipped_corrupt_files long, "
                  "num_loaded_files long")


def _normalized(path_col):
    return F.regexp_replace(path_col, r"^file:/*", "/")


def _file_list(target: str) -> str:
    return f"{target.rstrip('/')}_loaded_files"


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """``path`` of every file that a complete load has brought into ``target``."""
    complete = [p.split("load_id=")[1].split("/")[0] for p in matching_paths(spark, f"{literal_path(target)}/load_id=*/_SUCCESS")]
    if not complete or not path_exists(spark, _file_list(target)):
        return spark.createDataFrame([], "path string")
    loads = spark.createDataFrame([(c,) for c in complete], "load_id string")
    return spark.read.parquet(_file_list(target)).join(loads, "load_id", "left_semi").select("path").distinct()


def copy_into(spark: SparkSession, source_dir: str, target: str, fmt: str, schema: str,
              glob: str = "*", force: bool = False, options: dict | None = None) -> DataFrame:
    """Load the files of ``source_dir`` not yet in ``target``; returns one metrics row.

    With ``force`` every file is loaded again.  The listing is compared with
    the loaded paths by an anti join; only the list of new files reaches the
    driver, as readers take it from there.
    """
    nothing = spark.createDataFrame([(0, 0, 0, 0)], METRICS_SCHEMA)
    if not path_exists(spark, source_dir):  # the landing folder does not exist yet
        return nothing
    listing = list_files(spark, source_dir, glob).select(_normalized(F.col("path")).alias("path"))
    new = listing if force else listing.join(loaded_files(spark, target), "path", "left_anti")
    paths = sorted(r["path"] for r in new.collect())
    if not paths:
        return nothing
    load_id = uuid.uuid4().hex
    spark.createDataFrame([(p, load_id) for p in paths], "path string, load_id string").coalesce(1).write.mode("append").parquet(_file_list(target))
    reader = spark.read.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    rows = reader.load([literal_path(p) for p in paths]).withColumn(SOURCE_COLUMN, _normalized(source_path()))
    seen = Observation("copy_into")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/load_id={load_id}")
    inserted = int(seen.get["rows"])
    return spark.createDataFrame([(inserted, inserted, 0, len(paths))], METRICS_SCHEMA)
