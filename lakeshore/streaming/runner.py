"""Running streaming queries to completion over the input available now.

Every query here uses ``trigger(availableNow=True)``: it processes all input
present at start in one or more micro-batches, records progress in its
checkpoint and stops.  Running it again processes only what arrived since.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import on_local_disk

# For streams of very many small micro-batches.  Each batch has its own constants
# (time, batch id), so code generated for it is never used again; and the log of
# files read is copied as a whole every so many batches (10 unless set).
MANY_BATCHES_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.streaming.fileSource.log.compactInterval": "200",
}
# On local and mounted disks the default manager starts outside programs to look up
# links, several for each progress file.  This one writes the same files without them.
LOCAL_PROGRESS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def stream_table(spark: SparkSession, folder: str, name: str, schema, fmt: str = "parquet",
                 **options) -> DataFrame:
    """Stream the dataset ``name`` inside ``folder``, whether it is one file or a
    folder of part files.

    The path is given as a glob matching just that name, which the file source
    resolves either way (a plain path to a single file is refused).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]")


def run_available(stream: DataFrame, checkpoint: str, *, sink: str | None = None,
                  fmt: str = "parquet", mode: str = "append",
                  foreach_batch: Callable[[DataFrame, int], None] | None = None,
                  name: str | None = None):
    """Run ``stream`` until the input available now is consumed, then return.

    Either writes to the file sink ``sink`` (append mode; the sink's own log
    makes every micro-batch commit exactly once) or hands each micro-batch to
    ``foreach_batch``.  Errors in a micro-batch stop the query and re-raise
    here; the failed batch is not committed and is redone on the next run.
    Returns the finished query, whose progress holds per-batch metrics.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


@contextmanager
def many_small_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams run inside this block spend less on each micro-batch.

    Settings that the session already has are left as they are; the others are
    taken back at the end.
    """
    wanted = MANY_BATCHES_CONF | (LOCAL_PROGRESS_CONF if on_local_disk(spark, checkpoint) else {})
    added = {key: value for key, value in wanted.items() if spark.conf.get(key, None) is None}
    try:
        for key, value in added.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that replaces ``path`` with each batch.

    Used for complete-mode aggregates: every micro-batch carries the whole
    current result, and rewriting it is idempotent if a batch is replayed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def append_batch_folders(path: str, batch_column: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that writes each micro-batch to its own folder.

    The folder is keyed by batch id and overwritten, so a replayed batch
    replaces its earlier attempt instead of adding rows twice.
    """
    from pyspark.sql import functions as F

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(batch_column, F.lit(batch_id).cast("long")) if batch_column else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def observed_metrics(query, name: str) -> list[dict]:
    """The metrics a stream recorded with ``observe(name, ...)``, one dict per
    micro-batch that processed rows (with its batch id)."""
    out = []
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics is not None:
            out.append({"batch_id": progress.batchId, **metrics.asDict()})
    return out
