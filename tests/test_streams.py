"""Streams over small landing files written by the tests (contents made up for the tests)."""

from __future__ import annotations

import json

import pytest

from lakeshore.streaming.schema_evolution import stream_json_evolving

DECLARED = [("id", "bigint"), ("name", "string")]


def _land(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(files):
        (folder / f"part_{i}.json").write_text("".join(json.dumps(r) + "\n" for r in rows))


@pytest.fixture()
def landing(tmp_path):
    _land(tmp_path / "in", [[{"id": 1, "name": "a"}], [{"id": 2, "name": "b", "channel": "web"}]])
    return tmp_path


@pytest.mark.parametrize("mode", ["add", "rescue", "ignore"])
def test_new_field_modes(spark, landing, mode):
    out = stream_json_evolving(spark, str(landing / "in"), str(landing / f"t_{mode}"), DECLARED,
                               root=str(landing / "in"), mode=mode)
    rows = {r["id"]: r for r in out.collect()}
    assert set(rows) == {1, 2}
    if mode == "add":
        assert "channel" in out.columns and rows[2]["channel"] == "web" and rows[1]["channel"] is None
        assert rows[2]["_rescued_data"] is None
    elif mode == "rescue":
        assert "channel" not in out.columns and json.loads(rows[2]["_rescued_data"]) == {"channel": "web"}
    else:
        assert "channel" not in out.columns and rows[2]["_rescued_data"] is None


def test_fail_mode_stops(spark, landing):
    with pytest.raises(Exception, match="fields not in the schema: channel"):
        stream_json_evolving(spark, str(landing / "in"), str(landing / "t_fail"), DECLARED,
                             root=str(landing / "in"), mode="fail")


def test_rerun_reads_nothing_twice(spark, landing):
    table = str(landing / "t_rerun")
    first = stream_json_evolving(spark, str(landing / "in"), table, DECLARED, root=str(landing / "in"))
    assert first.count() == 2
    again = stream_json_evolving(spark, str(landing / "in"), table, DECLARED, root=str(landing / "in"))
    assert again.count() == 2
    (landing / "in" / "part_9.json").write_text(json.dumps({"id": 3, "name": "c"}) + "\n")
    more = stream_json_evolving(spark, str(landing / "in"), table, DECLARED, root=str(landing / "in"))
    assert sorted(r["id"] for r in more.collect()) == [1, 2, 3]


def test_lines_are_counted_across_the_blocks_of_a_large_file(spark, tmp_path):
    sizes = {0: 3000, 1: 1, 2: 700}
    _land(tmp_path / "in", [[{"id": 10_000 * f + n, "name": "é" * (n % 90)} for n in range(k)] for f, k in sizes.items()])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 10
        out = stream_json_evolving(spark, str(tmp_path / "in"), str(tmp_path / "t"), DECLARED, root=str(tmp_path / "in"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.file_path, r.line_no, r.id) for r in out.collect())
    assert got == [(f"/part_{f}.json", n, 10_000 * f + n) for f, k in sizes.items() for n in range(k)]
