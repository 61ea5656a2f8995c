"""The employee change feed end to end on three small change files built here
(names, salaries and dates are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import employees

US = {1, 3, 5, 6}
SALARY = {1: 72, 2: 55, 3: 69, 4: 53, 5: 60, 6: 80, 7: 70, 8: 90}


def _new(i, dept, date, src):
    country = "us" if i in US else "Gr"
    return (f"{i}.0", f" Name{i}", country, dept, f"{SALARY[i] * 1000}.0", "2020-01-15", "new", date, src)


def _delete(i, date, src):
    return (f"{i}.0", None, None, None, None, None, "delete", date, src)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    f1, f2, f3 = (f"/landing/employees/employees_{k}.csv" for k in (1, 2, 3))
    rows = [(None, "Nobody", "US", "IT", "1000.0", "2020-01-01", "new", "2024-01-01", f1)]
    rows += [_new(i, "Sales" if i in (1, 3) else "IT", "2024-01-01", f1) for i in range(1, 6)]
    rows += [_new(6, "IT", "2024-02-01", f2), _new(7, "IT", "2024-02-01", f2),
             ("3", " Name3", "US", "Sales", "100000", "2020-01-15", "UPDATE", "2024-02-01", f2),
             _delete(1, "2024-02-01", f2)]
    rows += [_new(8, "IT", "2024-03-01", f3), _delete(2, "2024-03-01", f3), _delete(6, "2024-03-01", f3)]
    cols = "EmployeeID, FirstName, Country, Department, Salary, HireDate, Operation, ProcessDate, source_file"
    df = spark.createDataFrame(rows, ", ".join(f"{c.strip()} string" for c in cols.split(",")))
    folder = tmp_path_factory.mktemp("employee_feed")
    df.coalesce(1).write.parquet(str(folder / "staff_feed.parquet"))
    return str(folder)


def totals(df, key):
    return {r[key]: (r["TotalEmployees"], r["TotalSalary"]) for r in df.collect()}


def test_first_file_totals(spark, feed_dir):
    first = employees.feed(spark, feed_dir).filter(F.col("source_file").endswith("_1.csv"))
    silver = first.filter(F.col("EmployeeID").isNotNull())
    assert totals(employees.totals_by_country(silver), "Country") == {"GR": (2, 108000), "US": (3, 201000)}
    payroll = {r["Department"]: r["TotalSalary"] for r in
               silver.groupBy("Department").agg(F.sum("Salary").alias("TotalSalary")).collect()}
    assert payroll == {"Sales": 141000, "IT": 168000}


def test_append_mode_counts_every_operation(spark, feed_dir):
    got = totals(employees.employee_country_totals(spark, feed_dir), "Country")
    assert got[None] == (3, None)
    assert sum(n for n, _ in got.values()) == 12


def test_current_state_and_history(spark, feed_dir):
    current = employees.employee_scd1(spark, feed_dir).collect()
    assert sorted(r["EmployeeID"] for r in current) == [3, 4, 5, 7, 8]
    assert sum(r["Salary"] for r in current) == 373000
    scd2 = employees.employee_scd2(spark, feed_dir).collect()
    assert len(scd2) == 9 and sum(r["__END_AT"] is None for r in scd2) == 5
    history = {r["version"]: (r["num_inserted_rows"], r["num_updated_rows"], r["num_deleted_rows"])
               for r in employees.employee_table_history(spark, feed_dir).collect()}
    assert history == {1: (5, 0, 0), 2: (2, 1, 1), 3: (1, 0, 2)}
    v2 = employees.employee_snapshot_as_of_version(spark, feed_dir, version=2).collect()
    assert sorted(r["EmployeeID"] for r in v2) == [2, 3, 4, 5, 6, 7]
    assert sum(r["Salary"] for r in v2) == 418000
    with pytest.raises(Exception):
        employees.employee_snapshot_as_of_version(spark, feed_dir, version=4)


def test_restore_commits_the_old_state(spark, feed_dir):
    back = employees.employee_restore_version(spark, feed_dir, version=1).collect()
    kinds = sorted((r["EmployeeID"], r["_change_type"]) for r in back)
    assert kinds == [(1, "insert"), (2, "insert"), (3, "update_postimage"), (3, "update_preimage"),
                     (7, "delete"), (8, "delete")]
    assert {r["_commit_version"] for r in back} == {4}
