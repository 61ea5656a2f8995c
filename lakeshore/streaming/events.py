"""Running aggregates over the web event envelope stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.clickstream import ENVELOPES_TABLE, decoded_events
from lakeshore.session import workspace
from lakeshore.streaming.runner import overwrite_each_batch, run_available, stream_table

ENVELOPE_SCHEMA = "key STRING, offset BIGINT, partition BIGINT, timestamp BIGINT, topic STRING, value STRING"
TOPICS = ("clickstream", "clickstream_replay")


def envelope_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    opts = {"maxFilesPerTrigger": max_files} if max_files else {}
    return stream_table(spark, tables_dir, f"{ENVELOPES_TABLE}.parquet", ENVELOPE_SCHEMA, **opts)


def running_event_counts(events: DataFrame) -> DataFrame:
    """Events and mean purchase revenue per event name (NULL name included).

    The mean is taken in DECIMAL and rounded half up to two places.
    """
    return events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.round(F.avg(F.col("purchase_revenue_in_usd").cast("decimal(30,10)")), 2)
        .cast("double").alias("avg_revenue"),
    )


def clickstream_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed envelopes, decoded, with a running count and mean revenue per event name.

    The aggregate runs in complete mode; each micro-batch rewrites the result
    table, and the checkpoint keeps the running state between runs.
    """
    ws = workspace(spark, "clickstream_running_counts")
    counts = running_event_counts(decoded_events(envelope_stream(spark, tables_dir)))
    run_available(counts, f"{ws}/checkpoint", mode="complete",
                  foreach_batch=overwrite_each_batch(f"{ws}/result"))
    return spark.read.parquet(f"{ws}/result")


def clickstream_topic_counts(spark: SparkSession, tables_dir: str,
                             topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Running record counts per topic, one stream per topic, combined by union."""
    ws = workspace(spark, "clickstream_topic_counts")
    per_topic = [
        envelope_stream(spark, tables_dir).filter(F.col("topic") == t)
        .groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
        for t in topics
    ]
    combined = per_topic[0]
    for other in per_topic[1:]:
        combined = combined.unionByName(other)
    run_available(combined, f"{ws}/checkpoint", mode="complete",
                  foreach_batch=overwrite_each_batch(f"{ws}/result"))
    return spark.read.parquet(f"{ws}/result")
