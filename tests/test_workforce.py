"""Monthly headcount and the quarantine of change rows, against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import Counter, defaultdict

from lakeshore.plans import employees, users, workforce

FEED = ["EmployeeID", "FirstName", "Country", "Department", "Salary", "HireDate", "Operation", "ProcessDate", "source_file"]


def headcount_by_loop(versions) -> dict:
    dates = [d for _, _, start, end in versions for d in (start, end) if d]
    first, last = min(d for _, _, d, _ in versions if d), max(dates)
    out = {}
    for month in range(first.year * 12 + first.month - 1, last.year * 12 + last.month):
        year, number = divmod(month, 12)
        day = dt.date(year, number + 1, calendar.monthrange(year, number + 1)[1])
        groups = defaultdict(list)
        for department, salary, start, end in versions:
            if start and start <= day and (end is None or end > day):
                groups[department].append(salary)
        for department, salaries in groups.items():
            known = [s for s in salaries if s is not None]
            out[day, department] = (len(salaries), sum(known) if known else None)
    return out


def test_headcount_of_made_up_versions(spark, tmp_path):
    rng = random.Random(2)
    versions = [("Solo", None, dt.date(2024, 1, 31), None), ("Gone", 5, dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                ("A", 7, None, dt.date(2026, 3, 1)), (None, 9, dt.date(2024, 12, 31), dt.date(2025, 1, 1))]
    for _ in range(200):
        start = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(600))
        end = start + dt.timedelta(rng.randrange(1, 300)) if rng.random() < 0.7 else None
        versions.append((rng.choice(["A", "a", "B", None]), rng.choice([None, 10, 25, 31]), start, end))
    frame = spark.createDataFrame(versions, "Department string, Salary long, __START_AT date, __END_AT date")
    rows = workforce.monthly_headcount(frame, str(tmp_path)).collect()
    assert {(r.month_end, r.Department): (r.headcount, r.payroll) for r in rows} == headcount_by_loop(versions)
    assert len(rows) == len({(r.month_end, r.Department) for r in rows})


def test_headcount_without_versions(spark, tmp_path):
    none = spark.createDataFrame([], "Department string, Salary long, __START_AT date, __END_AT date")
    assert workforce.monthly_headcount(none, str(tmp_path)).collect() == []


def test_last_month_holds_all_current_employees(spark, tables):
    rows = workforce.employee_monthly_headcount(spark, tables).collect()
    last = max(r.month_end for r in rows)
    assert sum(r.headcount for r in rows if r.month_end == last) == employees.employee_scd1(spark, tables).count()


def test_reasons_of_made_up_changes(spark, tmp_path):
    def row(key="1", name="Ann", operation="new", date="2024-01-01", file="f1", salary="10"):
        return (key, name, "us", "D", salary, "2020-01-01", operation, date, file)

    rows = {
        row(): None, row(file="f2", salary="10.0"): None,  # a repeat in another file
        row(key="x"): "missing_id", row(key=None, date=None): "missing_id", row(date="soon"): "missing_date",
        row(operation="drop"): "unknown_operation", row(operation=None): "unknown_operation",
        row(key="2"): "conflict", row(key="2.0", name=None, operation="NEW"): "conflict",
        row(key="3", operation="DELETE"): None, row(key="3", operation="drop"): "unknown_operation",
    }
    raw = spark.createDataFrame([*rows, row(key="2")], ", ".join(f"{c} string" for c in FEED))
    accepted, quarantined = workforce.split_feed(raw, str(tmp_path / "changes"))
    assert Counter(map(tuple, accepted.collect())) == Counter(r for r, why in rows.items() if why is None)
    want = Counter((*r, why) for r, why in rows.items() if why) + Counter([(*row(key="2"), "conflict")])
    assert Counter(map(tuple, quarantined.collect())) == want


def test_accepted_changes_of_odd_rows_can_be_applied(spark, odd_tables, tmp_path):
    raw = spark.read.parquet(f"{odd_tables}/{employees.FEED_TABLE}.parquet")
    accepted, quarantined = workforce.split_feed(raw, str(tmp_path / "changes"))
    assert accepted.unionByName(quarantined.drop("reason")).exceptAll(raw).isEmpty()
    assert accepted.count() + quarantined.count() == raw.count()
    assert quarantined.filter("reason = 'conflict'").count() > 1
    assert employees.current_state(employees.distinct_changes(employees.parse_changes(accepted))).count() > 0


def test_users_without_a_channel_count_zero(spark):
    rows = spark.createDataFrame([("web",), ("web",), ("Web",), (None,), (None,)], "signup_channel string")
    assert {tuple(r) for r in users.channel_totals(rows).collect()} == {("web", 2), ("Web", 1), (None, 0)}
