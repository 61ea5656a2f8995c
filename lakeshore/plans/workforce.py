"""Headcount over time, and a gate that keeps bad change rows out of the employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.plans.employees import FEED_TABLE, employee_scd2, parse_changes
from lakeshore.session import workspace
from lakeshore.sources.tables import read_table, write_table

OPERATIONS = ("new", "update", "delete")


def monthly_headcount(versions: DataFrame, folder: str) -> DataFrame:
    """``month_end, Department, headcount, payroll`` of employee versions in force on each month's last day.

    A version counts from the month it starts in up to the month before the one it
    ends in.  So each adds to its department in one month and takes away in another,
    and running totals of these changes give every month: no version is repeated
    for the months it lasts.  Months without changes are filled in per department.
    """
    salary = F.coalesce("Salary", F.lit(0))
    starts = F.col("__START_AT").isNotNull().cast("long")  # an unknown start never counts
    paid = starts * F.col("Salary").isNotNull().cast("long")

    def change(day: str, sign: int):
        return F.struct(F.trunc(day, "month").alias("month"), (sign * starts).alias("people"),
                        (sign * paid).alias("paid"), (sign * starts * salary).alias("payroll"))

    changes = versions.select("Department", F.explode(F.array(change("__START_AT", 1), change("__END_AT", -1))).alias("c"))
    sums = changes.select("Department", "c.*").filter("month IS NOT NULL").groupBy("Department", "month").agg(
        *[F.sum(c).alias(c) for c in ("people", "paid", "payroll")])
    # A row per department and month with changes.  It is stored, as its last month is needed first.
    sums = write_table(sums, f"{folder}/changes")
    last = F.lit(sums.agg(F.max("month")).first()[0]).cast("date")
    by_month = Window.partitionBy("Department").orderBy("month")
    so_far = sums.select("Department", "month", *[F.sum(c).over(by_month).alias(c) for c in ("people", "paid", "payroll")],
                         F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"))
    months = so_far.filter("people > 0").withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return months.select(F.last_day("month").alias("month_end"), "Department", F.col("people").alias("headcount"),
                         F.when(F.col("paid") > 0, F.col("payroll")).alias("payroll"))


def employee_monthly_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and payroll per department at the end of every month."""
    return monthly_headcount(employee_scd2(spark, tables_dir), workspace(spark, "employee_monthly_headcount"))


def checked_changes(raw: DataFrame) -> DataFrame:
    """Raw change rows with the ``reason`` why they can't be applied; NULL if they can.

    The first that holds: missing_id, missing_date, unknown_operation, or conflict,
    when sound rows of one employee and date differ in anything but their file.
    Conflicts are found by an aggregate per employee and date, so that even a
    change repeated very often is compared where its copies lie.
    """
    parsed = parse_changes(raw.withColumn("_raw", F.struct(*raw.columns)), keep=("_raw",))
    fault = (F.when(F.col("EmployeeID").isNull(), "missing_id").when(F.col("ProcessDate").isNull(), "missing_date")
             .when(~F.coalesce(F.col("Operation").isin(*OPERATIONS), F.lit(False)), "unknown_operation"))
    parsed = parsed.withColumn("_fault", fault)
    key = ["EmployeeID", "ProcessDate"]
    values = F.struct(*[c for c in parsed.columns if c not in (*key, "source_file", "_raw", "_fault")])
    conflicts = (parsed.filter("_fault IS NULL").groupBy(*key).agg(F.min(values).alias("_low"), F.max(values).alias("_high"))
                 .filter(~F.col("_low").eqNullSafe(F.col("_high"))).select(*key, F.lit("conflict").alias("_conflict")))
    return parsed.join(conflicts, key, "left").select("_raw.*", F.coalesce("_fault", "_conflict").alias("reason"))


def split_feed(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted change rows, and quarantined ones with their reason, each in a folder of its own.

    One write fills ``path``/outcome=accepted and ``path``/outcome=quarantined.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    rows = checked_changes(raw).withColumn("outcome", outcome)
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = raw.sparkSession.read.schema(rows.schema).parquet(path)
    return (stored.filter("outcome = 'accepted'").select(*raw.columns),
            stored.filter("outcome = 'quarantined'").select(*raw.columns, "reason"))


def employee_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change rows that can't be applied, each with its reason."""
    return split_feed(read_table(spark, tables_dir, FEED_TABLE), f"{workspace(spark, 'employee_feed')}/changes")[1]
