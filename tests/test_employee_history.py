"""The stored employee change table: what a new, a late and a changed file do to it.  The employees are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import history
from lakeshore.plans import employees

FIELDS = "EmployeeID string, FirstName string, Country string, Department string, Salary string, HireDate string, Operation string, ProcessDate string, source_file string"


def row(key, department, operation, date, file):
    return (str(key), "Ada", "us", department, "10", "2020-01-01", operation, date, file)


FILES = {
    "b": [row(1, "Legal", "new", "2024-01-01", "b"), row(2, "Sales", "new", "2024-01-02", "b"), row(3, None, "new", "2024-01-02", "b")],
    "c": [row(1, "Sales", "update", "2024-02-01", "c"), row(2, "Sales", "delete", "2024-02-02", "c")],
    "e": [row(2, "Legal", "new", "2024-01-15", "e"), row(4, "Legal", "new", "2024-03-01", "e")],  # id 2 is older than its deletion
}


def load(spark, folder, *rows):
    table = spark.createDataFrame([r for some in rows for r in some], FIELDS)
    table.coalesce(1).write.mode("append").parquet(f"{folder}/staff_feed.parquet")
    return employees.build_change_table(spark, str(folder), f"{folder}/store")


def contents(spark, folder, path, version):
    """Version ``version`` by the change table and by the feed's first files."""
    changes = history.load_changes(spark, path)
    found = history.snapshot_as_of(changes, employees.KEY, employees.COLUMNS, version, check=False)
    feed = employees.feed(spark, str(folder))
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())[:version]
    expected = employees.current_state(employees.distinct_changes(feed.filter(F.col("source_file").isin(files))))
    return sorted(map(str, found.collect())), sorted(map(str, expected.select(*employees.COLUMNS).collect()))


def stored_files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(f"{folder}/store") for f in files if f.endswith(".parquet")}


def test_files_are_added_one_at_a_time(spark, tmp_path):
    path = load(spark, tmp_path, FILES["b"], FILES["c"])
    before = stored_files(tmp_path)
    assert employees.build_change_table(spark, str(tmp_path), f"{tmp_path}/store") == path
    assert stored_files(tmp_path) == before, "a run without new files writes nothing"
    assert load(spark, tmp_path, FILES["e"]) == path
    assert before < stored_files(tmp_path)
    assert employees.last_version(spark, path) == 3
    added = history.read_changes(spark, path, start=3).collect()
    assert [(r.EmployeeID, r._change_type) for r in added] == [(4, "insert")]
    late = load(spark, tmp_path, [row(1, "Ops", "update", "2024-01-20", "d"), row(5, "Ops", "new", "2024-01-20", "d")])
    assert late != path and employees.last_version(spark, late) == 4
    for version in range(5):
        found, expected = contents(spark, tmp_path, late, version)
        assert found == expected, version
    again = load(spark, tmp_path, [row(6, "Ops", "new", "2024-02-20", "c")])  # a loaded file has another row
    assert again != late
    for version in range(5):
        found, expected = contents(spark, tmp_path, again, version)
        assert found == expected, version


def test_a_clone_and_its_source_change_apart(spark, tmp_path):
    path = load(spark, tmp_path, FILES["b"])
    clone = f"{tmp_path}/clone/changes"
    history.shallow_clone(spark, path, clone, 1)
    assert not [f for f in os.listdir(clone) if f.startswith("_commit_version")], "no rows are copied"

    def ids(of, version):
        snapshot = history.snapshot_as_of(history.load_changes(spark, of), employees.KEY, employees.COLUMNS, version, check=False)
        return sorted(r.EmployeeID for r in snapshot.collect())

    gone = history.delete_rows(history.load_changes(spark, clone), employees.KEY, employees.COLUMNS, 1, F.col("Department") == "Legal")
    history.write_changes(gone.withColumn("_commit_timestamp", F.current_timestamp()).select(*employees.CHANGE_COLUMNS), clone)
    load(spark, tmp_path, FILES["c"])
    assert (ids(clone, 1), ids(clone, 2), ids(path, 1), ids(path, 2)) == ([1, 2, 3], [2, 3], [1, 2, 3], [1, 3])


def test_clone_job_equals_the_snapshot_without_legal(spark, tables):
    expected = employees.employee_snapshot_as_of_version(spark, tables, 2).filter("NOT coalesce(Department = 'Legal', false)")
    assert sorted(map(str, employees.employee_shallow_clone(spark, tables).collect())) == sorted(map(str, expected.collect()))
    with pytest.raises(history.VersionNotAvailable):
        employees.employee_shallow_clone(spark, tables, 10_000)
