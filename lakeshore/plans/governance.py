"""Governance: staff masking views and policies, audit-log reports, metered
usage reports, and table history for the staff directory.

Clocks and reader groups are parameters, so every report is repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import mask_email, mask_email_domain
from lakeshore.functions.times import trailing_window, utc_timestamp_lit
from lakeshore.operators import history
from lakeshore.operators.mutations import delete_where
from lakeshore.operators.policies import ColumnMask, RowFilter, apply_policies, is_member
from lakeshore.session import workspace
from lakeshore.sources.tables import read_table, write_table

STAFF_TABLE = "staff_directory"
STAFF_COLUMNS = ["id", "name", "email", "salary", "region"]


def staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF_TABLE)


def staff_mask_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with the email masked to its first and last four characters."""
    return staff(spark, tables_dir).select("id", "name", mask_email("email").alias("masked_email"))


def staff_mask_email_domain(spark: SparkSession, tables_dir: str, groups: Sequence[str] = ()) -> DataFrame:
    """Admins see the email; everyone else only its domain."""
    s = staff(spark, tables_dir)
    email = F.when(is_member(groups, "admin"), F.col("email")).otherwise(mask_email_domain("email"))
    return s.select("id", email.alias("email"))


def staff_column_view(spark: SparkSession, tables_dir: str, groups: Sequence[str] = ()) -> DataFrame:
    """Email redacted and salary hidden for readers outside 'hr_admins'."""
    masks = [ColumnMask("email", "hr_admins", F.lit("REDACTED")),
             ColumnMask("salary", "hr_admins", F.lit(None))]
    return apply_policies(staff(spark, tables_dir), groups, masks=masks)


def staff_row_view(spark: SparkSession, tables_dir: str, groups: Sequence[str] = (),
                   region: str = "North") -> DataFrame:
    """Admins see every row, other readers one region."""
    return apply_policies(staff(spark, tables_dir), groups,
                          filters=[RowFilter("admin", F.col("region") == region)])


def staff_table_policies(spark: SparkSession, tables_dir: str, groups: Sequence[str] = ()) -> DataFrame:
    """The staff table's row filter and salary mask, applied on every read."""
    return apply_policies(
        staff(spark, tables_dir), groups,
        masks=[ColumnMask("salary", "hr_admins", F.lit(-1))],
        filters=[RowFilter("admin", F.col("region") == "North")],
    )


def staff_history_bootstrap(spark: SparkSession, tables_dir: str,
                            committed_at: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Every staff row tagged as an insert of version 0."""
    return history.bootstrap(staff(spark, tables_dir), utc_timestamp_lit(committed_at))


def staff_clone_snapshot(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Deep clone of the staff table at ``version``, then changed on its own.

    Version 0 is the table as it is; version 1 deletes the 'Central' rows.  The
    clone is written to its own path and then loses its 'North' rows; the
    source history is untouched.
    """
    ws = workspace(spark, "staff_clone_snapshot")
    source = staff(spark, tables_dir)
    v0 = history.bootstrap(source, F.current_timestamp()).drop("_commit_timestamp")
    removed = source.filter(F.col("region") == "Central").select(
        *STAFF_COLUMNS, F.lit("delete").alias("_change_type"), F.lit(1).cast("long").alias("_commit_version"))
    history.write_changes(v0.unionByName(removed), f"{ws}/source_changes", mode="overwrite")
    changes = history.load_changes(spark, f"{ws}/source_changes")
    clone = write_table(history.snapshot_as_of(changes, ["id"], STAFF_COLUMNS, version), f"{ws}/clone")
    changed = delete_where(clone, F.col("region") == "North")
    return write_table(changed, f"{ws}/clone_v1")


# ------------------------------------------------------------------ audit log


def audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = read_table(spark, tables_dir, "audit_log")
    return a.withColumn("email", F.col("user_identity.email"))


def audit_recent_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The latest ``k`` events, newest first (ties by greater event id).

    A top-k: each partition keeps its own best ``k`` before one small merge.
    """
    a = audit_events(spark, tables_dir)
    return a.orderBy(F.col("event_time").desc(), F.col("event_id").desc()).limit(k).select(
        "event_time", "event_id", "email", "service_name", "action_name", "request_params")


def audit_table_access(spark: SparkSession, tables_dir: str, table_name: str = "main_prod.hr.staff",
                       as_of: dt.datetime = dt.datetime(2026, 3, 20)) -> DataFrame:
    """Who touched one table in the 24 hours up to ``as_of``, newest first."""
    a = audit_events(spark, tables_dir)
    touched = a.filter(F.try_element_at("request_params", F.lit("full_name_arg")) == table_name).filter(
        trailing_window("event_time", utc_timestamp_lit(as_of), "24 HOURS"))
    return touched.select("event_time", "event_id", "email", "action_name", "succeeded").orderBy(
        F.col("event_time").desc(), F.col("event_id").desc())


def audit_activity_summary(spark: SparkSession, tables_dir: str,
                           as_of: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    """Per user over the last week: events, tables touched, failures and drops."""
    a = audit_events(spark, tables_dir).filter(
        trailing_window("event_time", utc_timestamp_lit(as_of), "7 DAYS"))
    table = F.try_element_at("request_params", F.lit("full_name_arg"))
    return a.groupBy("email").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(table).alias("tables_touched"),
        F.count_if(F.col("succeeded") == F.lit(False)).alias("failed"),
        F.count_if(F.col("action_name") == "deleteTable").alias("drops"),
    )


# ------------------------------------------------------------------ usage


def usage_daily(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """Exact total usage per day over the 30 days up to ``as_of``."""
    u = read_table(spark, tables_dir, "billing_usage")
    day = F.col("usage_date")
    recent = u.filter((day > F.date_sub(F.lit(as_of), 30)) & (day <= F.lit(as_of)))
    return recent.groupBy("usage_date").agg(
        F.sum("usage_quantity").cast("decimal(28,2)").alias("total_usage"))


def usage_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total usage per day and product code over all time."""
    u = read_table(spark, tables_dir, "billing_usage")
    return u.groupBy("usage_date", "sku_name").agg(
        F.sum("usage_quantity").cast("decimal(28,2)").alias("total_usage"))


def usage_late_records(spark: SparkSession, tables_dir: str, late_after_days: int = 1) -> DataFrame:
    """Per usage day: records, records recorded ``late_after_days`` or more days
    later, the longest delay, and the usage those late records carry.

    Shows how far back the daily usage report must be restated when late
    records arrive.
    """
    u = read_table(spark, tables_dir, "billing_usage")
    delay = F.datediff(F.to_date("recorded_at"), F.col("usage_date"))
    late = delay >= late_after_days
    return u.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.max(delay).cast("long").alias("max_delay_days"),
        F.sum(F.when(late, F.col("usage_quantity"))).cast("decimal(28,2)").alias("late_usage"),
    )


def country_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country lookup folded into one code-to-name map."""
    c = read_table(spark, tables_dir, "country_lookup")
    return c.agg(F.map_from_entries(F.collect_list(F.struct("country_abbreviation", "country_name")))
                 .alias("country_map"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
MASKED_EMAIL_SQL = """
    SELECT id, name, CASE WHEN email IS NOT NULL THEN left(email, 1) || '****' || right(email, 4) END
           AS masked_email
    FROM staff_directory
"""

EMAIL_DOMAIN_SQL = """
    SELECT id, CASE WHEN email IS NOT NULL THEN '****@' || split_part(email, '@', -1) END AS email
    FROM staff_directory
"""

REDACTED_STAFF_SQL = """
    SELECT id, name, 'REDACTED' AS email, CAST(NULL AS INTEGER) AS salary, region FROM staff_directory
"""

NORTH_STAFF_SQL = "SELECT * FROM staff_directory WHERE region = 'North'"

POLICY_STAFF_SQL = "SELECT id, name, email, -1 AS salary, region FROM staff_directory WHERE region = 'North'"

RECENT_AUDIT_EVENTS_SQL = """
    SELECT event_time, event_id, user_identity.email AS email, service_name, action_name, request_params
    FROM audit_log ORDER BY event_time DESC, event_id DESC LIMIT 10
"""

TABLE_ACCESS_SQL = """
    SELECT event_time, event_id, user_identity.email AS email, action_name, succeeded
    FROM audit_log
    WHERE request_params['full_name_arg'] = 'main_prod.hr.staff'
      AND event_time > TIMESTAMPTZ '2026-03-20 00:00:00+00' - INTERVAL 24 HOURS
      AND event_time <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""

ACTIVITY_SUMMARY_SQL = """
    SELECT user_identity.email AS email, count(*) AS events,
           count(DISTINCT request_params['full_name_arg']) AS tables_touched,
           count(*) FILTER (WHERE succeeded = false) AS failed,
           count(*) FILTER (WHERE action_name = 'deleteTable') AS drops
    FROM audit_log
    WHERE event_time > TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 7 DAYS
      AND event_time <= TIMESTAMPTZ '2026-03-31 00:00:00+00'
    GROUP BY 1
"""

DAILY_USAGE_SQL = """
    SELECT usage_date, CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total_usage FROM billing_usage
    WHERE usage_date > DATE '2026-03-15' - INTERVAL 30 DAYS AND usage_date <= DATE '2026-03-15'
    GROUP BY 1
"""

LATE_USAGE_SQL = """
    SELECT usage_date, count(*) AS records,
           count(*) FILTER (WHERE CAST(recorded_at AS DATE) - usage_date >= 1) AS late_records,
           CAST(max(CAST(recorded_at AS DATE) - usage_date) AS BIGINT) AS max_delay_days,
           CAST(sum(usage_quantity) FILTER (WHERE CAST(recorded_at AS DATE) - usage_date >= 1) AS DECIMAL(28,2))
               AS late_usage
    FROM billing_usage GROUP BY usage_date
"""

USAGE_BY_SKU_SQL = """
    SELECT usage_date, sku_name, CAST(sum(usage_quantity) AS DECIMAL(28,2)) AS total_usage
    FROM billing_usage GROUP BY 1, 2
"""
