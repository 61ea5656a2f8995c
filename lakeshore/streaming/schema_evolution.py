"""JSON file streams whose schema grows.

A running stream has a fixed schema.  Here the schema is stored beside the
checkpoint; each micro-batch first lists the field names it carries (one small
distinct aggregate), and a field not in the stored schema is added to it as a
nullable STRING before the batch fails with an error naming the field.  The
batch is not committed, so the restarted stream reads it again with the wider
schema.  Restarts are bounded.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeshore.functions.util import source_path
from lakeshore.functions.json import rescue_json
from lakeshore.streaming.files import relative_path
from lakeshore.streaming.runner import run_available

MARKER = "unknown JSON field"


class UnknownFieldError(RuntimeError):
    pass


def load_schema(spark: SparkSession, path: str) -> list[tuple[str, str]] | None:
    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return [tuple(f) for f in json.loads(row[0])] if row else None


def store_schema(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> None:
    spark.createDataFrame([(json.dumps(fields),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def json_file_lines(spark: SparkSession, source: str, root: str | None, max_files: int = 1) -> DataFrame:
    """Streamed lines of JSON files, oldest file first, with the start of the file's block they lie in."""
    lines = (spark.readStream.format("text").option("lineSep", "\n")
             .option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", "true").load(source))
    return lines.select(relative_path(source_path(), root).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def with_line_numbers(batch: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of a micro-batch, counting from 0 in every file.

    A large file is read in blocks by several tasks.  Each task reads a block's
    lines in order, so a line's number is its place there plus the number of lines in
    the blocks before: one count per block, and no file has to fit in one task.
    """
    placed = batch.withColumn("_at", F.monotonically_increasing_id())
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("file_path", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        "file_path", "block", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line")


MODES = ("add", "rescue", "fail", "ignore")


def stream_json_evolving(spark: SparkSession, source: str, tables: str, declared: list[tuple[str, str]],
                         root: str | None = None, max_restarts: int = 5, max_files: int = 64,
                         mode: str = "add") -> DataFrame:
    """Stream JSON files into ``tables``/rows with a stored schema.

    What a field outside the stored schema does depends on ``mode``:

    * ``add`` - the micro-batch fails naming the field, the field is added to
      the stored schema as STRING, and after the restart the batch is read
      again with the wider schema (``max_files`` bounds how much is re-read);
    * ``rescue`` - the schema stays; the value goes to ``_rescued_data``;
    * ``fail`` - the stream stops with an error naming the field;
    * ``ignore`` - the field is dropped.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
    sink = f"{tables}/rows"
    checkpoint = f"{tables}/_checkpoint"
    schema_path = f"{tables}/_checkpoint_schema"
    if load_schema(spark, schema_path) is None:
        store_schema(spark, schema_path, list(declared))

    for _ in range(max_restarts + 1):
        fields = load_schema(spark, schema_path)
        names = {n for n, _ in fields}

        def write(batch: DataFrame, batch_id: int, fields=fields, names=names) -> None:
            ignored: list[str] = []
            if mode != "rescue":
                keys = batch.select(F.explode(F.json_object_keys("line")).alias("k")).distinct().collect()
                new = sorted(r["k"] for r in keys if r["k"] not in names)
                if new and mode == "add":
                    store_schema(spark, schema_path, list(fields) + [(k, "string") for k in new])
                    raise UnknownFieldError(f"{MARKER}: {', '.join(new)}")
                if new and mode == "fail":
                    raise UnknownFieldError(f"fields not in the schema: {', '.join(new)}")
                ignored = new
            out = with_line_numbers(batch).select("file_path", "line_no", *rescue_json("line", fields, ignore=ignored))
            out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

        try:
            run_available(json_file_lines(spark, source, root, max_files=max_files), checkpoint,
                          foreach_batch=write)
            break
        except Exception as err:  # the stream wraps the batch error
            if MARKER not in str(err):
                raise
    else:
        raise UnknownFieldError(f"schema still changing after {max_restarts} restarts")
    fields = load_schema(spark, schema_path)
    rows = spark.read.option("mergeSchema", "true").parquet(sink)
    return rows.select("file_path", "line_no", *[n for n, _ in fields], "_rescued_data")
