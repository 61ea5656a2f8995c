"""Jobs that remember which files they have seen, in folders with awkward names."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.plans import maintenance


def stored(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names}


@pytest.fixture
def folder(tmp_path):
    made = tmp_path / "a b+c%20d"
    made.mkdir()
    return str(made)


def test_statistics_are_kept_and_extended(spark, folder, tmp_path):
    def events(day, n):
        at = F.timestamp_seconds(F.lit(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc).timestamp()) + F.col("id"))
        return spark.range(n).select(F.concat(F.lit(f"{day}-"), "id").alias("event_id"), F.when(F.col("id") > 0, at).alias("event_time"),
                                     F.lit("s").alias("service_name"), F.lit("a").alias("action_name")).coalesce(1)

    def read():
        return maintenance.skipping_read(spark, f"{folder}/events", stats_path=str(tmp_path / "stats")).count()

    for day in (8, 9, 10):
        events(day, 5).write.mode("append").parquet(f"{folder}/events")
    assert read() == 4
    before = stored(tmp_path)
    assert read() == 4 and stored(tmp_path) == before
    events(10, 3).write.mode("append").parquet(f"{folder}/events")
    assert read() == 6
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 4


def test_only_new_loads_are_clustered(spark, folder):
    table = f"{folder}/table"
    rows = spark.range(400).select((F.col("id") * 37 % 400).alias("key"), F.col("id").cast("string").alias("value")).repartition(4)
    layout.add_load(rows.filter("key < 100"), table)
    assert layout.read_loads(spark, table).count() == 100
    assert layout.cluster_new_loads(spark, table, ["key"], target_bytes=500) == 1
    before = stored(table)
    assert layout.cluster_new_loads(spark, table, ["key"]) == 0 and stored(table) == before
    layout.add_load(rows.filter("key >= 100"), table)
    layout.add_load(rows.limit(0), table)
    assert layout.cluster_new_loads(spark, table, ["key"], target_bytes=500) == 2
    assert before.items() <= stored(table).items()
    every = layout.read_loads(spark, table)
    assert sorted(map(tuple, every.collect())) == sorted(map(tuple, rows.collect()))
    ranges = sorted((r[1], r[2]) for r in every.groupBy("_metadata.file_path").agg(F.min("key"), F.max("key")).collect())
    assert len(ranges) > 4 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
