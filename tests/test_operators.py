"""Operators on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from lakeshore.functions.numbers import scaled_decimal_text, whole_number_text
from lakeshore.functions.text import mask_email, mask_email_domain, split_delimited, title_case
from lakeshore.functions.times import parse_timestamp
from lakeshore.operators import history
from lakeshore.operators.identity import assign_identity
from lakeshore.operators.policies import ColumnMask, RowFilter, apply_policies
from lakeshore.operators.quality import Rule, enforce, quality_report
from lakeshore.session import workspace


DECLARED = [("id", "bigint"), ("name", "string"), ("score", "double")]


def test_split_delimited_handles_quotes_and_empty_fields(spark):
    df = spark.createDataFrame([('1,"a, b",c',), (",x,,",), ("",), ('"say ""hi""",2',)], "line string")
    got = [r[0] for r in df.select(split_delimited("line", ",")).collect()]
    assert got == [["1", "a, b", "c"], ["", "x", "", ""], [""], ['say "hi"', "2"]]
    pipe = spark.createDataFrame([('a|"b|c"|d',)], "line string").select(split_delimited("line", "|"))
    assert pipe.first()[0] == ["a", "b|c", "d"]


def test_text_and_number_functions(spark):
    df = spark.createDataFrame([("  jOHN o'neil ", "someone@example.org", "4.1", "12.0")],
                               "n string, e string, d string, w string")
    r = df.select(title_case("n"), mask_email("e"), mask_email_domain("e"),
                  scaled_decimal_text("d", 1000), whole_number_text("w")).first()
    assert tuple(r) == ("John O'neil", "s****.org", "****@example.org", 4100, 12)


def test_parse_timestamp_layouts(spark):
    df = spark.createDataFrame([("2021-12-11 19:35:33",), ("2021-12-11T19:35:33.789Z",), ("2021-12-11",),
                                ("unknown",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2021, 12, 11, 19, 35, 33), dt.datetime(2021, 12, 11, 19, 35, 33, 789000),
                   dt.datetime(2021, 12, 11), None, None]


def test_quality_rules_count_before_dropping_and_fail(spark):
    df = spark.createDataFrame([(1, "Y"), (2, None), (None, "N")], "id int, flag string")
    rules = [Rule("flag_ok", F.col("flag") == "Y", "warn"), Rule("id_ok", F.col("id").isNotNull(), "drop")]
    report = {r["rule"]: (r["failed_records"], r["failed_pct"]) for r in quality_report(df, rules).collect()}
    assert report == {"flag_ok": (2, 66.7), "id_ok": (1, 33.3)}
    assert enforce(df, rules).count() == 2
    with pytest.raises(Exception, match="expectation id_must failed"):
        enforce(df, [Rule("id_must", F.col("id").isNotNull(), "fail")]).collect()


def test_history_replay_restore_and_retention(spark):
    cols = ["id", "v"]
    # Made-up change rows of three versions.
    changes = spark.createDataFrame([
        (1, "a", "insert", 1), (2, "b", "insert", 1),
        (1, "a", "update_preimage", 2), (1, "A", "update_postimage", 2), (3, "c", "insert", 2),
        (2, "b", "delete", 3),
    ], "id int, v string, _change_type string, _commit_version long")
    snap = lambda n: sorted(tuple(r) for r in history.snapshot_as_of(changes, ["id"], cols, n).collect())
    assert snap(1) == [(1, "a"), (2, "b")]
    assert snap(3) == [(1, "A"), (3, "c")]
    with pytest.raises(history.VersionNotAvailable):
        history.snapshot_as_of(changes, ["id"], cols, 4)
    assert history.restore(changes, ["id"], cols, 3).count() == 0
    back = sorted((r["id"], r["_change_type"]) for r in history.restore(changes, ["id"], cols, 1).collect())
    assert back == [(1, "update_postimage"), (1, "update_preimage"), (2, "insert"), (3, "delete")]
    kept = history.retain(changes, ["id"], cols, 2)
    assert sorted(tuple(r) for r in history.snapshot_as_of(kept, ["id"], cols, 3).collect()) == snap(3)
    with pytest.raises(history.VersionNotAvailable):
        history.snapshot_as_of(kept, ["id"], cols, 1)


def test_identity_keys_are_unique_and_follow_the_pattern(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") % 3).alias("x"))
    keys = [r[0] for r in assign_identity(df, "k", start=5, step=3, last_issued=20).select("k").collect()]
    assert len(set(keys)) == 1000
    assert min(keys) > 20 and all((k - 5) % 3 == 0 for k in keys)


@pytest.mark.parametrize("groups,expected", [
    ((), ("North", -1)), (("admin",), ("all", -1)), (("hr_admins",), ("North", "real")),
    (("admin", "hr_admins"), ("all", "real")),
])
def test_row_filter_and_mask_combinations(spark, groups, expected):
    staff = spark.createDataFrame([(1, "North", 10), (2, "South", 20)], "id int, region string, salary int")
    out = apply_policies(staff, groups, masks=[ColumnMask("salary", "hr_admins", F.lit(-1))],
                         filters=[RowFilter("admin", F.col("region") == "North")]).collect()
    regions = {r["region"] for r in out}
    assert (regions == {"North"}) == (expected[0] == "North")
    salaries = {r["salary"] for r in out}
    assert (salaries == {-1}) == (expected[1] == -1)


def test_truncated_payload_gives_no_fields(spark):
    import base64

    from lakeshore.plans.clickstream import decoded_events, flatten_routes, decode_envelopes

    # Made-up bus records: one whole payload, one cut off inside its item list.
    whole = '{"user_id":"u1","event_name":"cart","event_timestamp":5,"items":[{"item_id":"a","quantity":2}]}'
    cut = '{"user_id":"u2","event_name":"cart","event_timestamp":6,"items":[{"item_id":"b","qua'
    def enc(s):
        return base64.b64encode(s.encode()).decode()

    env = spark.createDataFrame([(enc("u1"), 1, 0, 1000, "clickstream", enc(whole)),
                                 (None, 2, 0, 2000, "clickstream", enc(cut))],
                                "key string, offset long, partition long, timestamp long, topic string, value string")
    rows = {r["offset"]: r for r in decoded_events(env).collect()}
    assert (rows[1]["event_name"], rows[1]["item_count"], rows[1]["decoded_key"]) == ("cart", 1, "u1")
    assert rows[2]["event_name"] is None and rows[2]["user_id"] is None and rows[2]["item_count"] is None
    flat = {r["record_ts"].second: r for r in flatten_routes(decode_envelopes(env)).collect()}
    assert flat[1]["event_timestamp"] == "5" and flat[2]["items"] is None


def _signups(spark, rows, extra=""):
    # Made-up sign-up rows for the merge cases.
    ddl = "id int, first_name string, email string, sign_up_date date, status string" + extra
    return spark.createDataFrame(rows, ddl)


def test_cluster_key_advice(spark):
    from lakeshore.operators.layout import advise_cluster_keys

    # Made-up query log rows.
    log = spark.createDataFrame([
        (1, "orders", "customer_id", "filter"), (2, "ORDERS", "Customer_ID", "merge"), (2, "orders", "customer_id", "filter"),
        (3, "orders", "order_date", "filter"), (3, "orders", "order_date", "filter"), (4, "orders", "order_date", "filter"),
        (5, "orders", "status", "select"), (6, "orders", None, "merge"), (6, "users", "id", "merge"), (7, "orders", "amount", "join"),
    ], "query_id long, table_name string, column_name string, usage string")
    got = sorted((r.table_name, r["rank"], r.column_name, r.score, r.queries) for r in advise_cluster_keys(log, max_keys=2).collect())
    assert got == [("orders", 1, "customer_id", 4.0, 2), ("orders", 2, "amount", 2.0, 1), ("users", 1, "id", 3.0, 1)]


@pytest.mark.parametrize("write", ["cluster", "zorder"])
def test_sorted_files_have_bounded_rows(spark, monkeypatch, write):
    from lakeshore.operators import layout

    monkeypatch.setattr(layout, "SORTED_FILE_ROWS", 100)
    rows = spark.range(2000).selectExpr("id", "'same' AS name")
    stored = getattr(layout, write)(rows, f"{workspace(spark, 'test_sorted')}/rows", ["name", "id"], num_files=1)
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 300
