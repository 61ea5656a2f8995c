"""Laws of the jobs over the stored tables: brute-force checks and round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import history, layout
from lakeshore.plans import clickstream, employees, maintenance, users
from lakeshore.session import workspace


def multiset(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


def test_each_version_is_current_state_of_its_first_files(spark, tables):
    path = employees.build_change_table(spark, tables)
    changes = history.load_changes(spark, path)
    feed = employees.feed(spark, tables)
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    for k in range(1, len(files) + 1):
        brute = employees.current_state(employees.distinct_changes(
            feed.filter(F.col("source_file").isin(files[:k]))))
        snap = history.snapshot_as_of(changes, employees.KEY, employees.COLUMNS, k, check=False)
        assert multiset(snap) == multiset(brute.select(*employees.COLUMNS)), f"version {k}"


def test_propagated_copy_equals_current_state(spark, tables):
    assert multiset(employees.employee_cdc_propagate(spark, tables)) == multiset(
        employees.employee_scd1(spark, tables))


def test_scd2_open_rows_are_the_current_state(spark, tables):
    scd2 = employees.employee_scd2(spark, tables)
    current = scd2.filter(F.col("__END_AT").isNull()).drop("__END_AT").withColumnRenamed(
        "__START_AT", "ProcessDate").select(*employees.COLUMNS)
    assert multiset(current) == multiset(employees.employee_scd1(spark, tables))
    overlaps = scd2.filter(F.col("__END_AT").isNotNull() & (F.col("__END_AT") <= F.col("__START_AT")))
    assert overlaps.count() == 0


def test_merge_snapshot_equals_replaying_its_changes(spark, tables):
    result = employees.employee_merge(spark, tables)
    before = result.tagged.filter(F.col("_action") != "insert").select(
        *[F.col("__t_" + c).alias(c) for c in employees.COLUMNS]).filter(F.col("EmployeeID").isNotNull())
    replayed = history.apply_changes(before, result.changes(version=1), employees.KEY, employees.COLUMNS)
    assert multiset(replayed) == multiset(result.snapshot())


def test_items_outer_row_count_law(spark, tables):
    decoded = clickstream.clickstream_decode(spark, tables)
    expected = decoded.select(F.sum(F.greatest(F.coalesce("item_count", F.lit(0)), F.lit(1)))).first()[0]
    assert clickstream.clickstream_items_outer(spark, tables).count() == expected


def test_dedup_count_law(spark, tables):
    raw = spark.read.parquet(f"{tables}/click_envelopes.parquet")
    assert clickstream.clickstream_dedup(spark, tables).count() == raw.select(
        "topic", "partition", "offset").distinct().count()


def test_all_formats_count_law(spark, tables):
    lines = spark.read.parquet(f"{tables}/user_file_lines.parquet")
    data_lines = lines.filter((F.col("file_format") == "json") | (F.col("line_no") > 0))
    rescued = users.user_json_rescue(spark, tables)
    invalid = rescued.filter(F.col("_rescued_data").startswith('{"_corrupt_line"')).count()
    assert users.user_all_formats(spark, tables).count() == data_lines.count() - invalid


def test_json_rescue_loses_no_field(spark, tables):
    rescued = users.user_json_rescue(spark, tables)
    clean = rescued.filter(F.col("_rescued_data").isNull())
    assert clean.filter(F.col("id").isNull() & F.col("email").isNotNull()).count() == 0


def test_layout_rewrites_keep_rows(spark, tables):
    orders = spark.read.parquet(f"{tables}/order_drops.parquet")
    assert multiset(maintenance.zorder_by(spark, tables)) == multiset(orders)
    audit = spark.read.parquet(f"{tables}/audit_log.parquet").select("event_id", "event_time")
    assert multiset(maintenance.cluster_by(spark, tables).select("event_id", "event_time")) == multiset(audit)
    assert multiset(maintenance.cluster_by(spark, tables, keys=None).select("event_id", "event_time")) == \
        multiset(audit)


def test_file_skipping_equals_full_filter(spark, tables):
    path = f"{workspace(spark, 'test_skipping')}/audit"
    spark.read.parquet(f"{tables}/audit_log.parquet").repartitionByRange(12, "event_time").write.parquet(path)
    got = maintenance.skipping_read(spark, path)
    full = spark.read.parquet(path).filter(
        (F.col("event_time") >= F.lit("2026-03-10 00:00:00").cast("timestamp"))
        & (F.col("event_time") < F.lit("2026-03-11 00:00:00").cast("timestamp"))).select(*got.columns)
    assert multiset(got) == multiset(full)
    stats = layout.file_statistics(spark, path, "event_time")
    assert stats.count() == 12


def test_zorder_point_filters_touch_a_minority_of_files(spark, tables):
    orders = spark.read.parquet(f"{tables}/order_drops.parquet")
    path = f"{workspace(spark, 'test_zorder')}/orders"
    layout.zorder(orders, path, ["customer_id", "notifications", "order_id"], num_files=32)
    total = orders.count()
    for column in ("customer_id", "order_id", "notifications"):
        # A value held by most rows is in most files whatever the layout; probe
        # the median of the values that hold less than a tenth of the rows.
        counts = orders.where(F.col(column).isNotNull()).groupBy(column).count().collect()
        values = sorted(r[0] for r in counts if r["count"] * 10 < total)
        value = values[len(values) // 2]
        stats = layout.file_statistics(spark, path, column)
        files = stats.count()
        hit = stats.filter((F.col("min_value") <= value) & (F.col("max_value") >= value)).count()
        assert hit * 2 < files, (column, value, hit, files)


def _python_rescue(line, declared):
    """The rescue rules written plainly in Python, for comparison."""
    import json as js

    try:
        obj = js.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n, _ in declared}, {"_corrupt_line": line}
    kinds = {"bigint": lambda v: isinstance(v, int) and not isinstance(v, bool),
             "double": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
             "string": lambda v: isinstance(v, str)}
    typed, rescued = {}, {}
    types = dict(declared)
    for name, t in declared:
        v = obj.get(name)
        typed[name] = (float(v) if t == "double" else v) if v is not None and kinds[t](v) else None
    for key, v in obj.items():
        if key not in types or (v is not None and not kinds[types[key]](v)):
            rescued[key] = v
    return typed, (rescued or None)


def test_json_rescue_matches_python_rules(spark, tables):
    import json as js

    lines = spark.read.parquet(f"{tables}/user_file_lines.parquet").where("file_format = 'json'")
    source = {(r["file_path"], r["line_no"]): r["line"] for r in lines.collect()}
    for r in users.user_json_rescue(spark, tables).collect():
        typed, rescued = _python_rescue(source[(r["file_path"], r["line_no"])], users.USER_SCHEMA)
        assert {n: r[n] for n, _ in users.USER_SCHEMA} == typed
        got = js.loads(r["_rescued_data"]) if r["_rescued_data"] is not None else None
        assert got == rescued


def test_csv_rescue_matches_python_rules(spark, tables):
    import csv
    import json as js
    import re

    lines = spark.read.parquet(f"{tables}/user_file_lines.parquet").where("file_format in ('csv', 'psv')")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_path"], {})[r["line_no"]] = (r["file_format"], r["line"])
    valid = {"bigint": lambda v: re.fullmatch(r"[+-]?[0-9]+", v) is not None and -2**63 <= int(v) < 2**63,
             "double": lambda v: re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) is not None,
             "string": lambda v: True}
    convert = {"bigint": int, "double": float, "string": str}
    types = dict(users.USER_SCHEMA)
    got = {(r["file_path"], r["line_no"]): r for r in users.user_csv_rescue(spark, tables).collect()}
    for path, numbered in by_file.items():
        fmt = numbered[0][0]
        sep = "," if fmt == "csv" else "|"
        header = next(csv.reader([numbered[0][1]], delimiter=sep))
        for no, (_, line) in numbered.items():
            if no == 0:
                continue
            fields = next(csv.reader([line], delimiter=sep)) if line else [""]
            row = got[(path, no)]
            rescued = {}
            for i, value in enumerate(fields):
                name = header[i] if i < len(header) else f"_c{i}"
                if i >= len(header) or (name not in types and value != ""):
                    rescued[name] = value
                elif name in types and value != "" and not valid[types[name]](value):
                    rescued[name] = value
            for name, t in users.USER_SCHEMA:
                value = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
                want = convert[t](value) if value not in (None, "") and valid[t](value) else None
                assert row[name] == want, (path, no, name)
            have = js.loads(row["_rescued_data"]) if row["_rescued_data"] is not None else {}
            assert have == rescued, (path, no)


def test_decode_matches_python(spark, tables):
    import base64
    import json as js

    def text(b64):
        return None if b64 is None else base64.b64decode(b64).decode("utf-8", errors="replace")

    raw = spark.read.parquet(f"{tables}/click_envelopes.parquet").collect()
    got = sorted(tuple(r) for r in clickstream.clickstream_decode(spark, tables).collect())
    want = []
    for r in raw:
        try:
            p = js.loads(text(r["value"]))
        except ValueError:
            p = None
        p = p if isinstance(p, dict) else {}
        geo = p.get("geo") or {}
        eco = p.get("ecommerce") or {}
        items = p.get("items")
        rev = eco.get("purchase_revenue_in_usd")
        want.append((r["topic"], r["partition"], r["offset"], r["timestamp"], text(r["key"]),
                     p.get("user_id"), p.get("device"), p.get("event_name"), p.get("traffic_source"),
                     p.get("event_timestamp"), geo.get("city"), geo.get("state"),
                     None if rev is None else float(rev), eco.get("total_item_quantity"), eco.get("unique_items"),
                     None if items is None else len(items)))
    utc = dt.timezone.utc
    got = [(g[0], g[1], g[2], round(g[3].replace(tzinfo=utc).timestamp() * 1000)) + tuple(g[4:]) for g in got]

    def key(t):
        return tuple(repr(v) for v in t)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_compaction_hits_the_target_size(spark, tables):
    import math

    source = f"{workspace(spark, 'test_compact')}/small"
    spark.read.parquet(f"{tables}/click_envelopes.parquet").repartition(40).write.parquet(source)
    _, total = layout.dataset_footprint(spark, source)
    target = f"{workspace(spark, 'test_compact')}/big"
    out = layout.compact(spark, source, target, target_bytes=total // 3)
    files, _ = layout.dataset_footprint(spark, target)
    assert files == math.ceil(total / (total // 3))
    assert multiset(out) == multiset(spark.read.parquet(source))


def test_sized_write_caps_rows_and_compacts(spark, tables):
    orders = spark.read.parquet(f"{tables}/order_drops.parquet").repartition(12)
    target = f"{workspace(spark, 'test_sized')}/orders"
    out = layout.sized_write(orders, target, max_records_per_file=1000, max_files=3, target_bytes=1 << 30)
    per_file = out.groupBy(F.col("_metadata.file_path")).count().collect()
    assert max(r["count"] for r in per_file) <= 1000
    assert multiset(out) == multiset(orders)


# Made-up change files: the last one only repeats an old change, so its version changes nothing.
STAFF_FILES = [("/f1.csv", "1", "Ann", "us", "10.0", "2020-01-31", "NEW", "2024-01-01"),
               ("/f1.csv", "2", "Bob", "fr", "-5", "bad", "new", "2024-01-01"),
               ("/f1.csv", None, "Cid", "gr", "7", None, "new", "2024-01-01"),
               ("/f2.csv", "1", "Ann", "us", "12", "2020-01-31", "update", "2024-02-01"),
               ("/f2.csv", "2", "Bob", "fr", "-5", None, "delete", "2024-02-02"),
               ("/f3.csv", "1", "Ann", "us", "10.0", "2020-01-31", "NEW", "2024-01-01")]


@pytest.fixture()
def staff(spark, tmp_path):
    rows = spark.createDataFrame(STAFF_FILES, "source_file string, EmployeeID string, FirstName string, Country string, "
                                 "Salary string, HireDate string, Operation string, ProcessDate string")
    rows.withColumn("Department", F.lit("IT")).write.parquet(str(tmp_path / "staff_feed.parquet"))
    return str(tmp_path)


def test_versions_without_change_rows_can_be_restored_and_kept(spark, staff):
    def restored(version):
        got = employees.employee_restore_version(spark, staff, version).collect()
        return sorted((r["EmployeeID"], r["_change_type"], r["Salary"], r["_commit_version"]) for r in got)

    assert restored(3) == restored(2) == []
    assert restored(0) == [(1, "delete", 12, 4)]
    assert restored(1) == [(1, "update_postimage", 10, 4), (1, "update_preimage", 12, 4), (2, "insert", -5, 4)]
    for horizon, versions in ((0, [1, 1, 2, 2, 2]), (2, [2]), (3, [3])):
        kept = employees.employee_history_retention(spark, staff, horizon)
        assert sorted(r["_commit_version"] for r in kept.collect()) == versions
    for job in (employees.employee_restore_version, employees.employee_history_retention):
        with pytest.raises(history.VersionNotAvailable):
            job(spark, staff, 4)
    path = employees.build_change_table(spark, staff)
    employees.restore_version(spark, path, 1)
    assert employees.last_version(spark, path) == 4


def test_silver_load_counts_its_rules(spark, staff, tmp_path):
    out = str(tmp_path / "out")
    got = employees.append_silver(spark.read.parquet(f"{staff}/staff_feed.parquet"), out).collect()
    assert sorted((r["EmployeeID"], r["Country"], r["Salary"], r["HireMonthName"], r["HireYear"], r["Operation"]) for r in got
                  if r["HireDate"]) == [(1, "US", 10, "January", 2020, "new")] * 2 + [(1, "US", 12, "January", 2020, "update")]
    counts = spark.read.parquet(f"{out}/quality_metrics").first().asDict()
    assert counts == {"input_records": 6, "failed_check_country": 2, "failed_check_salary": 2, "failed_check_null_id": 1,
                      "output_records": 5}
    assert "ingestion_time" in spark.read.parquet(f"{out}/bronze").columns


def test_share_extract_counts_every_row(spark, tables):
    from lakeshore.plans import catalog

    report = {r["alias"]: r["rows"] for r in catalog.share_extract(spark, tables).collect()}
    for alias, name in catalog.DEFAULT_SHARE.items():
        assert report[alias] == spark.read.parquet(f"{tables}/{name}.parquet").count()


def test_catalog_search_and_batch_scores(spark, tables):
    from lakeshore.plans import catalog

    audit = spark.read.parquet(f"{tables}/audit_log.parquet").collect()
    names = {(e["request_params"] or {}).get("full_name_arg") for e in audit} - {None}
    want = {n for n in names if "staff" in n.split(".")[-1] or "staff" in n}
    found = catalog.catalog_search(spark, tables, name_like="%staff%").collect()
    assert want <= {r["full_name"] for r in found if r["column_name"] is None} and all("staff" in r["full_name"] for r in found)
    every = catalog.catalog_search(spark, tables).collect()
    assert names <= {r["full_name"] for r in every} and len({(r["full_name"], r["column_name"]) for r in every}) == len(every)
    columns = catalog.catalog_search(spark, tables, catalog="main_dev", schema="sales", name_like="order_date").collect()
    assert columns and {r["column_name"] for r in columns} == {"order_date"}
    scored = users.user_batch_scores(spark, tables)
    typed = users.user_all_formats(spark, tables)
    fields = ["id", "created_at", "firstname", "lastname", "email", "address", "gender", "age_group"]
    expect = {(r["file_path"], r["line_no"]): sum(r[f] is not None for f in fields) / len(fields)
              for r in typed.collect()}
    for r in scored.collect():
        assert abs(r["score"] - expect[(r["file_path"], r["line_no"])]) < 1e-9


def test_payload_schema_counts_invalid_payloads(spark, tables):
    import base64
    import json as js

    raw = spark.read.parquet(f"{tables}/click_envelopes.parquet").collect()
    invalid = 0
    for r in raw:
        try:
            invalid += not isinstance(js.loads(base64.b64decode(r["value"]).decode("utf-8")), dict)
        except ValueError:
            invalid += 1
    row = clickstream.clickstream_payload_schema(spark, tables).first()
    assert (row["payloads"], row["invalid_payloads"]) == (len(raw), invalid)
    assert row["payload_schema"].startswith("OBJECT<") and "event_name" in row["payload_schema"]
