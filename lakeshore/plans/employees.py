"""Employee change feed: append-mode silver, quality report, SCD type 1 and 2,
merges, and a versioned change table with its history queries.

The feed arrives as CSV files of change records (``new``, ``update``,
``delete``).  The changes of one employee are ordered by ``ProcessDate``, never
by file or row order: a change that lands in a later file than a newer change
of the same employee does not override it.  Exact repeats count once; two
different changes of one employee on one date make the job raise.

Versions: the change files sorted by name make versions 1, 2, ...; version k is
the current state (SCD type 1) over the first k files, version 0 is empty.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numbers import whole_number_text
from lakeshore.functions.times import month_name, parse_date, utc_timestamp_lit
from lakeshore.functions.util import fail_if
from lakeshore.operators import history
from lakeshore.operators.mutations import Clause, merge, src, upsert
from lakeshore.operators.quality import Rule, enforce, quality_report
from lakeshore.session import path_exists, shared_root, workspace
from lakeshore.sources.tables import read_table, table_path, write_table

FEED_TABLE = "staff_feed"
KEY = ["EmployeeID"]
COLUMNS = ["EmployeeID", "FirstName", "Country", "Department", "Salary", "HireDate", "ProcessDate"]
CHANGE_COLUMNS = COLUMNS + ["_change_type", "_commit_version", "_commit_timestamp"]


def employee_rules() -> tuple[Rule, ...]:
    """Silver rules; they see the upper-cased country."""
    return (
        Rule("check_country", F.col("Country").isin("US", "GR"), "warn"),
        Rule("check_salary", F.col("Salary") > 0, "warn"),
        Rule("check_null_id", F.col("EmployeeID").isNotNull(), "drop"),
    )


def employees_bronze(raw: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Raw change rows, all text, with the file they came from and the load time."""
    clock = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return raw.withColumn("raw_file_name", F.col("source_file")).withColumn("ingestion_time", clock)


def parse_changes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed change rows: whole-number ids and salaries (``12.0`` allowed),
    upper-cased country, hire date with month name and year, lower-cased
    operation and the process date.  Columns named in ``keep`` stay as they are."""
    hire = parse_date("HireDate")
    return raw.select(
        whole_number_text("EmployeeID").alias("EmployeeID"),
        "FirstName",
        F.upper("Country").alias("Country"),
        "Department",
        whole_number_text("Salary").alias("Salary"),
        hire.alias("HireDate"),
        month_name(hire).alias("HireMonthName"),
        F.year(hire).alias("HireYear"),
        F.lower("Operation").alias("Operation"),
        parse_date("ProcessDate").alias("ProcessDate"),
        "source_file",
        *keep,
    )


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_changes(read_table(spark, tables_dir, FEED_TABLE))


def employee_silver_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with provenance, then typed silver in append mode (every operation
    kept as data), with the warn rules counted and rows without an id dropped."""
    return append_silver(read_table(spark, tables_dir, FEED_TABLE), workspace(spark, "employee_silver_append"))


def append_silver(raw: DataFrame, folder: str) -> DataFrame:
    """Adds raw change rows to ``folder``/bronze and typed ones to ``folder``/silver.

    One row with the count of every rule goes to ``folder``/quality_metrics; the
    counts are taken while silver is written.  Returns the whole silver table.
    """
    spark = raw.sparkSession
    stored = workspace(spark, "employee_load")
    landed = write_table(employees_bronze(raw), stored)
    landed.write.mode("append").parquet(f"{folder}/bronze")
    counts = Observation("employee_rules")
    silver = write_table(enforce(parse_changes(landed), employee_rules(), counts), f"{folder}/silver", mode="append")
    spark.createDataFrame([counts.get]).write.mode("append").parquet(f"{folder}/quality_metrics")
    return silver


def totals_by_country(rows: DataFrame) -> DataFrame:
    return rows.groupBy("Country").agg(
        F.count(F.lit(1)).alias("TotalEmployees"),
        F.sum("Salary").cast("long").alias("TotalSalary"),
    )


def employee_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll per country over the append-mode silver rows."""
    silver = enforce(feed(spark, tables_dir), employee_rules())
    return totals_by_country(silver)


def employee_department_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total salary per department over the append-mode silver rows."""
    silver = enforce(feed(spark, tables_dir), employee_rules())
    return silver.groupBy("Department").agg(F.sum("Salary").cast("long").alias("TotalSalary"))


def employee_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: action, violating input rows, their share, and rows written."""
    return quality_report(feed(spark, tables_dir), employee_rules(), with_output=True)


def distinct_changes(changes: DataFrame, version: Column | None = None) -> DataFrame:
    """One row per (employee, process date); exact repeats merged, conflicts raise.

    A pre-aggregating hash aggregate: each partition merges its own repeats
    before the shuffle.  With ``version`` the earliest version carrying the
    change is kept as ``_v``.
    """
    values = F.struct(*COLUMNS, "Operation")
    aggs = [
        F.min(values).alias("_row"),
        F.max(values).alias("_other"),
    ]
    if version is not None:
        aggs.append(F.min(version).alias("_v"))
    grouped = changes.filter(F.col("EmployeeID").isNotNull()).groupBy("EmployeeID", "ProcessDate").agg(*aggs)
    checked = grouped.filter(
        fail_if(F.col("_row") != F.col("_other"), "conflicting changes for one employee on one date"))
    keep = ["_row.*"] + (["_v"] if version is not None else [])
    return checked.select(*keep)


def current_state(changes: DataFrame) -> DataFrame:
    """SCD type 1: the latest change per employee decides; deletes remove."""
    latest = changes.groupBy("EmployeeID").agg(
        F.max_by(F.struct(*COLUMNS, "Operation"), "ProcessDate").alias("_last"))
    return latest.filter(F.col("_last.Operation") != "delete").select(
        *[F.col("_last." + c).alias(c) for c in COLUMNS])


def employee_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each employee from the whole change feed."""
    return current_state(distinct_changes(feed(spark, tables_dir)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """SCD type 2: one row per new or update change with ``[__START_AT, __END_AT)``.

    The end is the date of the employee's next change of any kind, delete
    included, so it is found before deletes are removed.  An employee has at
    most one change per date here, so the window's groups stay small.
    """
    by_date = Window.partitionBy("EmployeeID").orderBy("ProcessDate")
    with_end = changes.withColumn("__END_AT", F.lead("ProcessDate").over(by_date))
    return with_end.filter(F.col("Operation") != "delete").select(
        *[c for c in COLUMNS if c != "ProcessDate"],
        F.col("ProcessDate").alias("__START_AT"), "__END_AT",
    )


def employee_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history of each employee with half-open validity intervals."""
    return validity_intervals(distinct_changes(feed(spark, tables_dir)))


def salary_history(intervals: DataFrame) -> DataFrame:
    """Per employee version: its salary, the salary of the version before, and the change."""
    by_start = Window.partitionBy("EmployeeID").orderBy("__START_AT")
    prev = intervals.withColumn("previous_salary", F.lag("Salary").over(by_start))
    return prev.select(
        "EmployeeID", "__START_AT", "__END_AT", "Salary", "previous_salary",
        (F.col("Salary") - F.col("previous_salary")).alias("salary_change"),
    )


def employee_salary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary of every employee version with the change from the version before."""
    return salary_history(employee_scd2(spark, tables_dir))


def employee_current_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll per country over current employees only."""
    return totals_by_country(employee_scd1(spark, tables_dir))


DEFAULT_CUTOFF = dt.date(2024, 6, 1)


def _before_and_after(spark, tables_dir, cutoff):
    changes = feed(spark, tables_dir)
    before = distinct_changes(changes.filter(F.col("ProcessDate") < F.lit(cutoff)))
    after = changes.filter(F.col("ProcessDate") >= F.lit(cutoff))
    return current_state(before), after


def _latest_change(changes: DataFrame) -> DataFrame:
    """Per employee its latest change (ties as in SCD type 1), with Operation."""
    latest = distinct_changes(changes).groupBy("EmployeeID").agg(
        F.max_by(F.struct(*COLUMNS, "Operation"), "ProcessDate").alias("_last"))
    return latest.select("_last.*")


def employee_merge(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF):
    """Merge the latest later change per employee into the earlier state.

    Matched deletes remove, matched updates replace every column, unmatched
    new rows insert; other source rows do nothing.  The tagged join is written
    once and shared by the snapshot, the change rows and the metrics.
    """
    ws = workspace(spark, "employee_merge")
    target, after = _before_and_after(spark, tables_dir, cutoff)
    # Both sides are stored first: the merge reads the target twice (rows and
    # keys) and should not recompute the state behind it.
    target = write_table(target, f"{ws}/target")
    source = write_table(_latest_change(after), f"{ws}/source")
    result = merge(
        target, source, KEY,
        when_matched=[
            Clause("delete", src("Operation") == "delete"),
            Clause("update", src("Operation") == "update"),
        ],
        when_not_matched=[Clause("insert", src("Operation") == "new")],
        ignore_source_columns=("Operation",),
    )
    return result.persist_to(f"{ws}/tagged")


def employee_merge_into(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The employee table after the merge, written to a new path."""
    result = employee_merge(spark, tables_dir, cutoff)
    return write_table(result.snapshot(), f"{workspace(spark, 'employee_merge_into')}/snapshot")


def employee_merge_metrics(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Affected, updated, deleted and inserted row counts of the merge."""
    return employee_merge(spark, tables_dir, cutoff).metrics()


def employee_merge_change_feed(spark: SparkSession, tables_dir: str,
                               cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Change rows of the merge as version 1 (the earlier state is version 0)."""
    return employee_merge(spark, tables_dir, cutoff).changes(version=1)


def employee_upsert(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Replace matched employees by their latest later new/update row; insert the rest."""
    target, after = _before_and_after(spark, tables_dir, cutoff)
    source = _latest_change(after.filter(F.col("Operation") != "delete")).select(*COLUMNS)
    return upsert(target, source, KEY)


# ---------------------------------------------------------------- versions


def file_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change file: its rows, its last process date as a day number, and when its data was stored."""
    raw = read_table(spark, tables_dir, FEED_TABLE)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_date(parse_date("ProcessDate"))).cast("long").alias("last_day"),
        F.max("_metadata.file_modification_time").alias("stored_at"))


def next_versions(files: DataFrame, last_version: int = 0, last_day: int | None = None) -> DataFrame:
    """Versions of new change files, in order of their names after ``last_version``.

    The commit time is midnight of the latest process date in the file or any
    before it.  There is one row per file, so one window numbers them all.
    """
    order = Window.orderBy("source_file")
    day = F.greatest(F.max("last_day").over(order), F.lit(last_day).cast("long"))
    return files.select(
        "*", (F.row_number().over(order) + last_version).cast("long").alias("_commit_version"), day.alias("commit_day")).withColumn(
            "_commit_timestamp", F.timestamp_seconds(F.col("commit_day") * 86400))


def latest_per_version(changes: DataFrame, versions: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """``EmployeeID, _v, r``: each employee's latest change ``r`` in every version of ``versions``.

    ``state`` adds the latest changes before them.  A change that repeats counts in
    its first version only; two different ones of one date raise.
    """
    tagged = changes.join(versions.select("source_file", "_commit_version"), "source_file")
    per_version = distinct_changes(tagged, F.col("_commit_version")).groupBy("EmployeeID", "_v").agg(
        F.max_by(F.struct(*COLUMNS, "Operation"), "ProcessDate").alias("r"))
    return per_version if state is None else per_version.unionByName(state)


def version_changes(per_version: DataFrame, versions: DataFrame) -> DataFrame:
    """Change rows of ``versions``, from ``latest_per_version``.

    A version changes an employee only when it brings a change dated after all
    that employee's changes in earlier versions; the previous such change is
    the old state.  Computed with windows per employee, not a loop over
    versions.  Even the busiest employee has at most one row per change file.
    """
    w = Window.partitionBy("EmployeeID").orderBy("_v")
    before = F.max("r.ProcessDate").over(w.rowsBetween(Window.unboundedPreceding, -1))
    effective = per_version.withColumn("_prev_max", before).filter(
        F.col("_prev_max").isNull() | (F.col("r.ProcessDate") > F.col("_prev_max")))
    chained = effective.withColumn("p", F.lag("r").over(w))
    r, p = F.col("r"), F.col("p")
    r_img = F.struct(*[r[c].alias(c) for c in COLUMNS])
    p_img = F.struct(*[p[c].alias(c) for c in COLUMNS])

    def tag(img, kind):
        return F.struct(img.alias("row"), F.lit(kind).alias("_change_type"))

    p_present = p.isNotNull() & (p["Operation"] != "delete")
    images = (
        F.when(r["Operation"] == "delete",
               F.when(p_present, F.array(tag(p_img, "delete"))))
        .when(~p_present, F.array(tag(r_img, "insert")))
        .when(~p_img.eqNullSafe(r_img), F.array(tag(p_img, "update_preimage"), tag(r_img, "update_postimage")))
    )
    rows = chained.select(F.col("_v").alias("_commit_version"), F.explode(images).alias("c"))
    out = rows.select("c.row.*", "c._change_type", "_commit_version")
    commit = versions.select("_commit_version", "_commit_timestamp")
    return out.join(commit, "_commit_version").select(*CHANGE_COLUMNS)


def last_version(spark: SparkSession, changes_path: str) -> int:
    """The last version, from the version table written beside the changes.

    Versions that changed nothing have no change rows, so the change table
    alone cannot tell.
    """
    versions = spark.read.parquet(history.beside(changes_path, "versions"))
    return int(versions.agg(F.max("_commit_version")).first()[0] or 0)


def version_bounds(spark: SparkSession, changes_path: str) -> tuple[int, int]:
    """The first version, which is empty, and the last."""
    return 0, last_version(spark, changes_path)


def build_change_table(spark: SparkSession, tables_dir: str, store: str | None = None) -> str:
    """Brings the stored change table of the feed up to date; returns its path.

    Beside the change rows, one folder per version, lie the list of versions and the
    latest change of every employee.  New files are compared with the latter alone, and
    their versions are appended; without new files nothing is written.  If a file arrives
    whose name sorts before one already loaded, or a loaded file has changed, a new
    table keeps the versions before it and works out those from there on.  The list of
    versions is written last, so an interrupted load is made again the same way.

    The table is kept in ``store``, by default a folder below the shared one that
    belongs to the feed's location.
    """
    place = hashlib.md5(table_path(tables_dir, FEED_TABLE).encode()).hexdigest()
    store = store or f"{shared_root(spark)}/lakeshore/employee_history/{place}"
    files = file_facts(spark, tables_dir)
    current = spark.read.parquet(f"{store}/tables").agg(F.max_by("path", "number"), F.max("number")).first() if path_exists(
        spark, f"{store}/tables") else (None, 0)
    if current[0] is None:
        return _new_change_table(spark, tables_dir, files, store, 1)
    path = current[0]
    versions = spark.read.parquet(history.beside(path, "versions"))
    both = files.join(versions.select("source_file", F.struct("rows", "stored_at").alias("known"), "_commit_version"), "source_file", "full_outer")
    is_new = F.col("_commit_version").isNull()
    first_new = F.min(F.when(is_new, F.col("source_file")))
    changed = ~is_new & ~F.struct("rows", "stored_at").eqNullSafe(F.col("known"))
    seen = both.agg(first_new.alias("first_new"), F.min(F.when(changed, F.col("_commit_version"))).alias("changed")).first()
    late = versions.filter(F.col("source_file") > F.lit(seen["first_new"])).agg(F.min("_commit_version")).first()[0] if seen["first_new"] else None
    stale = min((v for v in (seen["changed"], late) if v is not None), default=None)
    last = last_version(spark, path)
    unfinished = history.load_changes(spark, path).filter(F.col("_commit_version") > last)
    if stale is None and seen["first_new"] is None:
        return path
    if stale is not None or not unfinished.isEmpty():
        return _new_change_table(spark, tables_dir, files, store, current[1] + 1, path, last if stale is None else stale - 1)
    state = spark.read.parquet(history.beside(path, f"state/version={last}"))
    _add_versions(spark, tables_dir, files.join(versions, "source_file", "left_anti"), path, versions, state)
    return path


def _new_change_table(spark: SparkSession, tables_dir: str, files: DataFrame, store: str, number: int,
                      earlier: str | None = None, keep: int = 0) -> str:
    """A table that starts with the versions up to ``keep`` of an earlier one."""
    path = f"{store}/{uuid.uuid4().hex}/changes"
    kept = state = None
    if earlier and keep:
        history.write_changes(history.read_changes(spark, earlier, end=keep), path)
        kept = write_table(spark.read.parquet(history.beside(earlier, "versions")).filter(F.col("_commit_version") <= keep),
                           history.beside(path, "versions"))
        state = _latest(latest_per_version(feed(spark, tables_dir), kept)).withColumn("_v", F.lit(keep).cast("long"))
        files = files.join(kept, "source_file", "left_anti")
    _add_versions(spark, tables_dir, files, path, kept, state)
    spark.createDataFrame([(number, path)], "number int, path string").coalesce(1).write.mode("append").parquet(f"{store}/tables")
    return path


def _latest(per_version: DataFrame) -> DataFrame:
    return per_version.groupBy("EmployeeID").agg(F.max_by("r", F.struct("r.ProcessDate", -F.col("_v"))).alias("r"), F.max("_v").alias("_v"))


def _add_versions(spark: SparkSession, tables_dir: str, files: DataFrame, path: str, versions: DataFrame | None, state: DataFrame | None) -> None:
    last, day = versions.agg(F.max("_commit_version"), F.max("commit_day")).first() if versions is not None else (0, None)
    added = write_table(next_versions(files, last or 0, day), f"{workspace(spark, 'employee_history')}/versions")
    latest = write_table(latest_per_version(feed(spark, tables_dir), added, state), f"{workspace(spark, 'employee_history')}/latest")
    history.write_changes(version_changes(latest, added), path)
    reached = int(added.agg(F.max("_commit_version")).first()[0] or 0)
    _latest(latest).write.mode("overwrite").parquet(history.beside(path, f"state/version={reached}"))
    added.write.mode("append").parquet(history.beside(path, "versions"))


def employee_table_changes(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Change rows of every version from ``start`` on."""
    path = build_change_table(spark, tables_dir)
    return history.read_changes(spark, path, start=start).select(*CHANGE_COLUMNS)


def employee_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version that changed something, with its row metrics."""
    path = build_change_table(spark, tables_dir)
    return history.history(history.load_changes(spark, path), operation="MERGE")


def employee_snapshot_as_of_version(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """The employee table as of ``version``; a version beyond the last raises."""
    path = build_change_table(spark, tables_dir)
    changes = history.load_changes(spark, path)
    if version > last_version(spark, path) or version < 0:
        raise history.VersionNotAvailable(f"version {version} does not exist")
    return history.snapshot_as_of(changes, KEY, COLUMNS, version, check=False)


def employee_snapshot_as_of_timestamp(spark: SparkSession, tables_dir: str,
                                      as_of: dt.datetime = dt.datetime(2024, 2, 1)) -> DataFrame:
    """The employee table as of the latest version committed at or before ``as_of``."""
    path = build_change_table(spark, tables_dir)
    changes = history.load_changes(spark, path)
    versions = spark.read.parquet(history.beside(path, "versions"))
    version = history.version_at(versions, utc_timestamp_lit(as_of))
    return history.snapshot_as_of(changes, KEY, COLUMNS, version, check=False)


def employee_restore_version(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Commit a new version equal to ``version``; returns that version's change rows.

    The version is added to a clone, in which every earlier version stays
    queryable, so the table goes on following the feed.
    """
    clone = f"{workspace(spark, 'employee_restore')}/changes"
    path = build_change_table(spark, tables_dir)
    history.shallow_clone(spark, path, clone, last_version(spark, path))
    return restore_version(spark, clone, version)


def restore_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Appends a version equal to ``version`` to the change table at ``path`` and
    to the version table beside it; returns its change rows."""
    changes = history.load_changes(spark, path)
    bounds = version_bounds(spark, path)
    restored = history.restore(changes, KEY, COLUMNS, version, bounds)
    restored = write_table(restored, f"{workspace(spark, 'employee_restore')}/changes")
    stamped = restored.withColumn("_commit_timestamp", F.current_timestamp())
    history.write_changes(stamped.select(*CHANGE_COLUMNS), path, mode="append")
    listed = spark.read.parquet(history.beside(path, "versions"))
    added = spark.range(1).select(F.lit(None).cast("string").alias("source_file"),
                                  F.lit(bounds[1] + 1).cast("long").alias("_commit_version"),
                                  F.current_timestamp().alias("_commit_timestamp"))
    added = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(t).alias(c) for c, t in listed.dtypes])
    added.write.mode("append").parquet(history.beside(path, "versions"))
    return restored.select(*COLUMNS, "_change_type", "_commit_version")


def employee_shallow_clone(spark: SparkSession, tables_dir: str, n: int = 2, department: str = "Legal") -> DataFrame:
    """A clone of the employee table at version ``n`` from which one department is deleted.

    The clone reads the source's stored rows; only its own deletions are written,
    beside it, so the source and all its versions stay as they are.
    """
    path = build_change_table(spark, tables_dir)
    if not 0 <= n <= last_version(spark, path):
        raise history.VersionNotAvailable(f"version {n} does not exist")
    clone = f"{workspace(spark, 'employee_clone')}/changes"
    history.shallow_clone(spark, path, clone, n)
    gone = history.delete_rows(history.load_changes(spark, clone), KEY, COLUMNS, n, F.col("Department") == department)
    history.write_changes(gone.withColumn("_commit_timestamp", F.current_timestamp()).select(*CHANGE_COLUMNS), clone)
    return history.snapshot_as_of(history.load_changes(spark, clone), KEY, COLUMNS, n + 1, check=False)


def employee_history_retention(spark: SparkSession, tables_dir: str, horizon: int = 2) -> DataFrame:
    """History from ``horizon`` on, written to a new path; older versions are gone."""
    path = build_change_table(spark, tables_dir)
    kept = history.retain(history.load_changes(spark, path), KEY, COLUMNS, horizon, version_bounds(spark, path))
    out = f"{workspace(spark, 'employee_retention')}/changes"
    history.write_changes(kept, out, mode="overwrite")
    return history.load_changes(spark, out).select(*COLUMNS, "_change_type", "_commit_version")


def employee_cdc_propagate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A downstream copy, empty at version 0, kept in step by the change rows."""
    path = build_change_table(spark, tables_dir)
    changes = history.read_changes(spark, path, start=1)
    empty = changes.select(*COLUMNS).limit(0)
    return history.apply_changes(empty, changes, KEY, COLUMNS)


def employee_change_stream(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """The employee change rows from ``start`` on, streamed into a checkpointed sink."""
    from lakeshore.streaming.changes import stream_changes_to

    path = build_change_table(spark, tables_dir)
    out = stream_changes_to(spark, path, workspace(spark, "employee_change_stream"), start=start,
                            columns=CHANGE_COLUMNS)
    return out.select(*CHANGE_COLUMNS)


def employee_stream_ignore_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New row images of the employee table, streamed although it is updated and deleted from."""
    from lakeshore.streaming.changes import stream_new_images_to

    path = build_change_table(spark, tables_dir)
    return stream_new_images_to(spark, path, workspace(spark, "employee_stream_ignore_changes"),
                                COLUMNS + ["_commit_version"], start=1)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
_WHOLE = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
          "AND TRY_CAST({c} AS DECIMAL(38,6)) = floor(TRY_CAST({c} AS DECIMAL(38,6))) "
          "THEN TRY_CAST(TRY_CAST({c} AS DECIMAL(38,6)) AS BIGINT) END")

_PARSED_FEED_SQL = f"""
    SELECT {_WHOLE.format(c='EmployeeID')} AS EmployeeID, FirstName, upper(Country) AS Country, Department,
           {_WHOLE.format(c='Salary')} AS Salary, try_strptime(HireDate, '%Y-%m-%d')::DATE AS HireDate,
           lower(Operation) AS Operation, try_strptime(ProcessDate, '%Y-%m-%d')::DATE AS ProcessDate
    FROM staff_feed
"""

COUNTRY_TOTALS_SQL = f"""
    SELECT Country, count(*) AS TotalEmployees, sum(Salary) AS TotalSalary
    FROM ({_PARSED_FEED_SQL}) WHERE EmployeeID IS NOT NULL GROUP BY Country
"""

DEPARTMENT_PAYROLL_SQL = f"""
    SELECT Department, sum(Salary) AS TotalSalary
    FROM ({_PARSED_FEED_SQL}) WHERE EmployeeID IS NOT NULL GROUP BY Department
"""

EMPLOYEE_QUALITY_SQL = f"""
    WITH t AS (
        SELECT count(*) AS n,
               count(*) FILTER (WHERE NOT coalesce(Country IN ('US', 'GR'), false)) AS f1,
               count(*) FILTER (WHERE NOT coalesce(Salary > 0, false)) AS f2,
               count(*) FILTER (WHERE EmployeeID IS NULL) AS f3
        FROM ({_PARSED_FEED_SQL}))
    SELECT 'check_country' AS rule, 'warn' AS action, n AS input_records, f1 AS failed_records,
           round(100.0 * f1 / n, 1) AS failed_pct, n - f3 AS output_records FROM t
    UNION ALL SELECT 'check_salary', 'warn', n, f2, round(100.0 * f2 / n, 1), n - f3 FROM t
    UNION ALL SELECT 'check_null_id', 'drop', n, f3, round(100.0 * f3 / n, 1), n - f3 FROM t
"""

SALARY_HISTORY_SQL = f"""
    WITH c AS (
        SELECT * FROM (SELECT DISTINCT * FROM ({_PARSED_FEED_SQL}) WHERE EmployeeID IS NOT NULL)),
    v AS (
        SELECT EmployeeID, ProcessDate AS __START_AT,
               lead(ProcessDate) OVER (PARTITION BY EmployeeID ORDER BY ProcessDate) AS __END_AT,
               Salary, Operation
        FROM c)
    SELECT EmployeeID, __START_AT, __END_AT, Salary,
           lag(Salary) OVER (PARTITION BY EmployeeID ORDER BY __START_AT) AS previous_salary,
           Salary - lag(Salary) OVER (PARTITION BY EmployeeID ORDER BY __START_AT) AS salary_change
    FROM v WHERE Operation <> 'delete'
"""

CURRENT_EMPLOYEES_SQL = f"""
    SELECT EmployeeID, FirstName, Country, Department, Salary, HireDate, ProcessDate
    FROM (SELECT DISTINCT * FROM ({_PARSED_FEED_SQL}) WHERE EmployeeID IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY ProcessDate DESC) = 1
        AND Operation <> 'delete'
"""
