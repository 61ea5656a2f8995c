"""Access reviews: who can read what, and which privileges are in use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_table

MEMBERS_AT_ONCE = 10_000  # of one group that a single task takes
ALL_PRIVILEGES = ("SELECT", "MODIFY", "USE CATALOG", "USE SCHEMA")  # what ALL PRIVILEGES stands for


def grants_in_force(events: DataFrame) -> DataFrame:
    """``principal, privilege, object_name, granted_at`` of grants whose latest event did not take them back."""
    latest = events.groupBy("principal", "privilege", "object_name").agg(
        F.max_by(F.struct("action", "event_time"), F.struct("event_time", "grant_id")).alias("last"))
    return latest.filter("last.action = 'GRANT'").select("principal", "privilege", "object_name", F.col("last.event_time").alias("granted_at"))


def _levels(name: str) -> Column:
    """The object and everything above it: ``a.b.c`` gives ``a``, ``a.b`` and ``a.b.c``."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "."))


def _acting_as(members: DataFrame, people: DataFrame) -> DataFrame:
    """``person, principal``: everyone's groups, and each person as themselves."""
    groups = members.select(F.col("member").alias("person"), F.col("group_name").alias("principal"))
    return groups.union(people.select("person", F.col("person").alias("principal"))).distinct()


def grant_usage(grants: DataFrame, members: DataFrame, log: DataFrame) -> DataFrame:
    """``users`` and ``last_used`` of every grant in force.

    Whether someone used a grant shows in their last successful event on each object, so
    the log shrinks to one row per person and object before it is joined.
    """
    used = log.filter("succeeded").select(
        F.col("user_identity.email").alias("person"), F.try_element_at("request_params", F.lit("full_name_arg")).alias("name"), "event_time")
    used = used.filter("person IS NOT NULL AND name IS NOT NULL").groupBy("person", "name").agg(F.max("event_time").alias("last"))
    used = used.select("person", F.explode(_levels("name")).alias("object_name"), "last").groupBy("person", "object_name").agg(F.max("last").alias("last"))
    by_principal = used.join(_acting_as(members, used), "person")
    uses = grants.join(by_principal, ["principal", "object_name"]).filter("last >= granted_at")
    found = uses.groupBy("principal", "privilege", "object_name").agg(F.count(F.lit(1)).alias("users"), F.max("last").alias("last_used"))
    return grants.join(found, ["principal", "privilege", "object_name"], "left").select(
        "principal", "privilege", "object_name", "granted_at", F.coalesce("users", F.lit(0).cast("long")).alias("users"), "last_used")


def grant_usage_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every privilege in force with how many people used it since it was given, and when last."""
    return grant_usage(*[f(read_table(spark, tables_dir, t)) for f, t in (
        (grants_in_force, "grant_events"), (DataFrame.distinct, "group_members"), (lambda log: log, "audit_log"))])


def _in_parts(holders: DataFrame, given: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both with a ``part``, to be joined on it and ``principal``: large groups are split by
    person, and what they were given is repeated for each part.

    The list of large groups is short, since each takes ``MEMBERS_AT_ONCE`` rows of ``holders``.
    """
    parts = holders.groupBy("principal").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_AT_ONCE).cast("int").alias("parts"))
    large = F.broadcast(parts.filter("parts > 1"))
    count = F.coalesce("parts", F.lit(1))
    return (holders.join(large, "principal", "left").select("person", "principal", F.pmod(F.xxhash64("person"), count).cast("int").alias("part")),
            given.join(large, "principal", "left").withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).drop("parts"))


def readable_tables(grants: DataFrame, members: DataFrame, tables: DataFrame) -> DataFrame:
    """What each person, and each group by itself, holds on every table of ``tables(object)``.

    Privileges on a catalog or schema hold for all below it, and people hold what
    their groups do.  Reading a table takes SELECT, and the right to use its schema and catalog.
    """
    several = F.when(F.col("privilege") == "ALL PRIVILEGES", F.array(*map(F.lit, ALL_PRIVILEGES))).otherwise(F.array("privilege"))
    single = grants.select("principal", "object_name", F.explode(several).alias("privilege"))
    levels = tables.select("object", F.posexplode(_levels("object")).alias("level", "object_name"))

    def has(privilege: str, deepest: int) -> Column:
        return F.bool_or((F.col("privilege") == privilege) & (F.col("level") <= deepest))

    # Few tables have many holders, so rows are dealt anew by who holds them before they are aggregated.
    tasks = int(grants.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = levels.join(single, "object_name").repartition(tasks, "principal").groupBy("principal", "object").agg(
        has("SELECT", 2).alias("has_select"), has("USE SCHEMA", 1).alias("has_use_schema"), has("USE CATALOG", 0).alias("has_use_catalog"))
    holders, given = _in_parts(_acting_as(members, grants.select(F.col("principal").alias("person"))), given)
    held = holders.join(given.repartition(tasks, "principal", "part"), ["principal", "part"])
    found = held.repartition(tasks, "person").groupBy(F.col("person").alias("principal"), "object").agg(
        *[F.bool_or(c).alias(c) for c in ("has_select", "has_use_schema", "has_use_catalog")])
    return found.withColumn("can_read", F.expr("has_select AND has_use_schema AND has_use_catalog"))


def effective_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which person or group can read which table that a grant or the audit log names."""
    events = read_table(spark, tables_dir, "grant_events")
    log = read_table(spark, tables_dir, "audit_log").select(F.try_element_at("request_params", F.lit("full_name_arg")).alias("object"))
    tables = events.select(F.col("object_name").alias("object")).union(log).filter(F.size(F.split("object", r"\.")) == 3).distinct()
    return readable_tables(grants_in_force(events), read_table(spark, tables_dir, "group_members"), tables)
