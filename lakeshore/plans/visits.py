"""How users move through the shop: visits, and the steps from a product to a purchase.

One user can hold a large share of all events, so events are first summed up by
user and hour.  What is left per user is small and can be put in order in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.clickstream import clickstream_dedup
from lakeshore.session import workspace
from lakeshore.sources.tables import write_table

HOUR = 3_600_000_000  # microseconds
PURCHASE = "finalize"
FUNNEL = ("product_view", "add_item", "checkout", "finalize")


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus record once that names its user and time."""
    return clickstream_dedup(spark, tables_dir).filter("user_id IS NOT NULL AND event_timestamp IS NOT NULL")


def _joined_visits(parts: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Neighbouring ``parts`` at most ``gap`` microseconds apart as one, within groups of equal columns."""
    order = Window.partitionBy(*within).orderBy("start", "end")
    # Parts don't overlap, so the one before is also the last to end.
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) > gap, F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("long")).withColumn("visit", F.sum("opens").over(order))
    return numbered.groupBy(*within, "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("events", "purchases", "revenue")]).drop("visit")


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of ``events(user_id, event_timestamp, event_name, purchase_revenue_in_usd)``.

    A visit ends where the user's next event is more than ``gap_minutes`` away.
    Events are joined into visits within each hour, and these across hours.
    """
    time = F.col("event_timestamp")
    # Events of one instant belong together and are summed up before any shuffle.
    instants = events.groupBy("user_id", F.floor(time / HOUR).alias("hour"), time.alias("start")).agg(
        F.max(time).alias("end"), F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_name") == PURCHASE).alias("purchases"),
        F.coalesce(F.sum("purchase_revenue_in_usd"), F.lit(0.0)).alias("revenue"))
    gap = gap_minutes * 60_000_000
    visits = _joined_visits(_joined_visits(instants, ["user_id", "hour"], gap).drop("hour"), ["user_id"], gap)
    return visits.select("user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
                         "events", "purchases", "revenue")


def clickstream_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per visit with its length, events, purchases and revenue."""
    return sessions(user_events(spark, tables_dir), gap_minutes)


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """How many users of ``events(user_id, event_timestamp, event_name)`` reach each step.

    A user's earliest way through the first steps decides whether a later one is
    reached.  So one time per user is kept, joined to the events of the next step and
    aggregated again; no user's events are ever collected.
    """
    spark = events.sparkSession
    reached, counts = None, []
    for number, name in enumerate(steps, 1):
        step = events.filter(F.col("event_name") == name).select("user_id", F.col("event_timestamp").alias("time"))
        if reached is not None:
            step = step.join(reached, "user_id").filter("time >= since").select("user_id", "time")
        reached = step.groupBy("user_id").agg(F.min("time").alias("since"))
        reached = write_table(reached, f"{workspace(spark, 'funnel')}/step{number}")
        counts.append((number, name, reached.count()))
    first = counts[0][2]
    return spark.createDataFrame([(*c, c[2] / first if first else None) for c in counts], "step int, event_name string, users long, share double")


def clickstream_funnel(spark: SparkSession, tables_dir: str, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Users that get from viewing a product over the cart and checkout to a purchase."""
    events = user_events(spark, tables_dir).filter(F.col("event_name").isin(*steps)).select("user_id", "event_timestamp", "event_name")
    return funnel(write_table(events, f"{workspace(spark, 'funnel')}/events"), steps)
