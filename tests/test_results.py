"""Jobs whose results are worked out again in plain Python from the stored tables."""

from __future__ import annotations

import base64
import csv
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from lakeshore.plans import clickstream, governance, users


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def stored(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def fields(line, separator):
    return next(csv.reader([line], delimiter=separator), [])


def test_comma_files_with_default_options(spark, folder):
    want = Counter()
    for r in stored(spark, folder, "user_file_lines"):
        if r.file_format == "csv" and r.line is not None:
            found = [*fields(r.line, ","), None, None]
            want[r.file_path, r.line_no, found[0], found[1]] += 1
    assert Counter(map(tuple, users.user_csv_default_scan(spark, folder).filter("_c0 IS NOT NULL").collect())) == want


def test_pipe_files_without_header(spark, folder):
    def typed(text, kind):
        if kind == "string" or text is None:
            return text
        pattern = r"[+-]?\d+" if kind == "bigint" else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        return (int if kind == "bigint" else float)(text) if re.fullmatch(pattern, text) else None

    want = Counter()
    for r in stored(spark, folder, "user_file_lines"):
        if r.file_format == "psv" and r.line is not None:
            found = fields(r.line, "|") + [None] * 8
            want[(r.file_path, r.line_no, *(typed(t, k) for t, (_, k) in zip(found, users.USER_SCHEMA)))] += 1
    got = users.user_psv_headerless(spark, folder).filter("creation_date IS NOT NULL OR id IS NOT NULL").collect()
    assert not Counter(map(tuple, got)) - want and len(got) > 0.9 * want.total()


def test_users_per_month_folder(spark, folder):
    created = [r.created_at for r in users.user_all_formats(spark, folder).select("created_at").collect()]
    want = Counter((d.year, d.month) if d else (None, None) for d in created)
    assert {(r.year, r.month): r.users for r in users.user_partitioned_export(spark, folder).collect()} == want


def test_country_names_by_code(spark, folder):
    want = {r.country_abbreviation: r.country_name for r in stored(spark, folder, "country_lookup") if r.country_abbreviation}
    assert [r.country_map for r in governance.country_code_map(spark, folder).collect()] == [want]


def test_revenue_and_delay_of_web_events(spark, folder):
    events = {}
    for r in stored(spark, folder, "click_envelopes"):
        try:
            event = json.loads(base64.b64decode(r.value, validate=True))
        except (TypeError, ValueError):
            continue
        if event.get("event_timestamp") is not None:
            events[r.topic, r.partition, r.offset] = (event, r.timestamp)
    sales, delays = defaultdict(list), defaultdict(list)
    for event, arrived in events.values():
        day = dt.date(1970, 1, 1) + dt.timedelta(event["event_timestamp"] // 86_400_000_000)
        if arrived is not None:
            delays[day].append(int((arrived * 1000 - event["event_timestamp"]) / 1_000_000))
        if event.get("event_name") == "finalize":
            sales[(event.get("geo") or {}).get("state"), day].append(event)
    got = {(r.geo_state, r.event_date): r for r in clickstream.clickstream_revenue_by_state(spark, folder).collect()
           if r.event_date is not None}
    assert got.keys() == sales.keys()
    for key, rows in sales.items():
        revenue = [e["ecommerce"]["purchase_revenue_in_usd"] for e in rows
                   if (e.get("ecommerce") or {}).get("purchase_revenue_in_usd") is not None]
        assert (got[key].orders, got[key].buyers) == (len(rows), len({e["user_id"] for e in rows if e.get("user_id")}))
        assert (got[key].revenue or 0) == pytest.approx(sum(revenue), abs=0.011)
    late = {r.event_date: (r.late_events, r.max_lag_seconds) for r in clickstream.clickstream_arrival_lag(spark, folder).collect()}
    assert late == {day: (sum(d > 3600 for d in found), max(found)) for day, found in delays.items()}
