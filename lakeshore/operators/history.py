"""Table history over an append-only change table.

A change table holds the business columns plus ``_change_type`` ('insert',
'update_preimage', 'update_postimage', 'delete'), ``_commit_version`` and
optionally ``_commit_timestamp``.  It is written partitioned by version, so a
version range prunes whole folders.  Every question about history - a snapshot
as of a version or time, the per-version metrics, a restore, a retention cut, a
downstream copy kept in step - is an aggregate or a join over that table, not a
replay loop on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import path_exists

CHANGE_TYPES = ("insert", "update_preimage", "update_postimage", "delete")


class VersionNotAvailable(ValueError):
    pass


def bootstrap(df: DataFrame, committed_at: Column) -> DataFrame:
    """Start history for an existing table: every row an insert of version 0."""
    return df.select(
        "*",
        F.lit("insert").alias("_change_type"),
        F.lit(0).cast("long").alias("_commit_version"),
        committed_at.cast("timestamp").alias("_commit_timestamp"),
    )


def write_changes(changes: DataFrame, path: str, mode: str = "append") -> None:
    """Append change rows, one folder per version; rows are first gathered by
    version, so that few tasks write to each folder."""
    changes.hint("rebalance", "_commit_version").write.mode(mode).partitionBy("_commit_version").parquet(path)


def beside(path: str, name: str) -> str:
    """The table ``name`` that is stored next to the change table at ``path``."""
    return f"{path.rstrip('/').rsplit('/', 1)[0]}/{name}"


def load_changes(spark, path: str) -> DataFrame:
    """The change table at ``path`` with the version as BIGINT.

    A clone's rows are those of its source up to the cloned version, read from
    where they are stored, and its own.
    """
    if not path_exists(spark, beside(path, "source")):
        df = spark.read.parquet(path)
        return df.withColumn("_commit_version", F.col("_commit_version").cast("long"))
    source = spark.read.parquet(beside(path, "source")).first()
    shared = load_changes(spark, source["path"])
    own = spark.read.schema(shared.schema).parquet(path)
    return shared.filter(F.col("_commit_version") <= source["version"]).unionByName(own)


def shallow_clone(spark, source: str, target: str, version: int) -> None:
    """Makes a change table at ``target`` that shows the one at ``source`` as of ``version``.

    Only the location and the list of versions are written, no rows.  What either
    table gains later doesn't show in the other.
    """
    shared = load_changes(spark, source)
    versions = spark.read.parquet(beside(source, "versions")).filter(F.col("_commit_version") <= version)
    versions.write.parquet(beside(target, "versions"))
    shared.limit(0).write.partitionBy("_commit_version").parquet(target)
    spark.createDataFrame([(source, version)], "path string, version long").coalesce(1).write.parquet(beside(target, "source"))


def delete_rows(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], version: int, condition: Column) -> DataFrame:
    """Change rows of version ``version + 1``, which deletes the rows of ``version`` that meet ``condition``."""
    gone = snapshot_as_of(changes, keys, columns, version, check=False).filter(condition)
    return gone.withColumns({"_change_type": F.lit("delete"), "_commit_version": F.lit(version + 1).cast("long")})


def read_changes(spark, path: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Change rows with ``start <= _commit_version <= end``; the bounds prune folders."""
    df = load_changes(spark, path)
    if start is not None:
        df = df.filter(F.col("_commit_version") >= start)
    if end is not None:
        df = df.filter(F.col("_commit_version") <= end)
    return df


def version_range(changes: DataFrame) -> tuple[int | None, int | None]:
    """Lowest and highest version present (one small aggregate)."""
    row = changes.agg(F.min("_commit_version"), F.max("_commit_version")).first()
    return row[0], row[1]


def last_of(changes: DataFrame, version: int, bounds: tuple[int, int] | None = None) -> int:
    """The last version; raises if ``version`` lies outside the history.

    ``bounds`` are the first and last version.  Without them the change rows
    tell, which know nothing of an empty first version or of versions that
    changed nothing at the end.
    """
    lo, hi = bounds or version_range(changes)
    if hi is None or not lo <= version <= hi:
        raise VersionNotAvailable(f"version {version} is outside the history [{lo}, {hi}]")
    return hi


def snapshot_as_of(changes: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   version: int, check: bool = True) -> DataFrame:
    """Table contents at ``version``: the latest insert or post-image per key,
    unless that latest change is a delete.

    With ``check``, a version beyond the last or below the first retained
    version raises.
    """
    if check:
        last_of(changes, version)
    upto = changes.filter((F.col("_commit_version") <= version)
                          & (F.col("_change_type") != "update_preimage"))
    latest = upto.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys], "_change_type"),
                 "_commit_version").alias("_last")
    )
    return latest.filter(F.col("_last._change_type") != "delete").select(
        *keys, *[F.col("_last." + c).alias(c) for c in columns if c not in keys]
    ).select(*columns)


def version_at(changes: DataFrame, as_of: Column) -> int:
    """The latest version committed at or before ``as_of``; raises if none."""
    row = changes.filter(F.col("_commit_timestamp") <= as_of).agg(F.max("_commit_version")).first()
    if row[0] is None:
        raise VersionNotAvailable("no version was committed at or before the given time")
    return int(row[0])


def history(changes: DataFrame, operation: str = "MERGE") -> DataFrame:
    """One row per version with change rows: inserted, updated and deleted counts."""
    ct = F.col("_change_type")
    group = ["_commit_version"] + (["_commit_timestamp"] if "_commit_timestamp" in changes.columns else [])
    out = changes.groupBy(*group).agg(
        F.count_if(ct == "insert").alias("num_inserted_rows"),
        F.count_if(ct == "update_postimage").alias("num_updated_rows"),
        F.count_if(ct == "delete").alias("num_deleted_rows"),
    )
    cols = [F.col("_commit_version").alias("version")]
    if "_commit_timestamp" in changes.columns:
        cols.append("_commit_timestamp")
    return out.select(*cols, F.lit(operation).alias("operation"),
                      "num_inserted_rows", "num_updated_rows", "num_deleted_rows")


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new`` (both unique on ``keys``).

    One full outer join on the keys: a key only in new is an insert, only in old
    a delete, in both with any differing column a pre- and a post-image.
    """
    o = old.select(*keys, F.struct(*columns).alias("_o"))
    n = new.select(*keys, F.struct(*columns).alias("_n"))
    j = o.join(n, list(keys), "full_outer")
    same = F.col("_o").eqNullSafe(F.col("_n"))

    def tag(img: str, kind: str) -> Column:
        return F.struct(F.col(img).alias("row"), F.lit(kind).alias("_change_type"))

    images = (
        F.when(F.col("_o").isNull(), F.array(tag("_n", "insert")))
        .when(F.col("_n").isNull(), F.array(tag("_o", "delete")))
        .when(~same, F.array(tag("_o", "update_preimage"), tag("_n", "update_postimage")))
    )
    return j.select(F.explode(images).alias("c")).select("c.row.*", "c._change_type")


def restore(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], version: int,
            bounds: tuple[int, int] | None = None) -> DataFrame:
    """Change rows of a new version whose contents equal ``version``.

    Compares the current (last) version with the requested one; restoring the
    current version gives no rows.  The rows carry version last + 1.
    ``bounds`` as in ``last_of``.
    """
    hi = last_of(changes, version, bounds)
    current = snapshot_as_of(changes, keys, columns, hi, check=False)
    wanted = snapshot_as_of(changes, keys, columns, version, check=False)
    return diff(current, wanted, keys, columns).withColumn(
        "_commit_version", F.lit(hi + 1).cast("long"))


def retain(changes: DataFrame, keys: Sequence[str], columns: Sequence[str], horizon: int,
           bounds: tuple[int, int] | None = None) -> DataFrame:
    """History from ``horizon`` on: the snapshot at the horizon as inserts of that
    version, followed by every later change.  Earlier versions are gone.
    ``bounds`` as in ``last_of``."""
    last_of(changes, horizon, bounds)
    base = snapshot_as_of(changes, keys, columns, horizon, check=False).select(
        *columns, F.lit("insert").alias("_change_type"), F.lit(horizon).cast("long").alias("_commit_version"))
    later = changes.filter(F.col("_commit_version") > horizon).select(
        *columns, "_change_type", "_commit_version")
    return base.unionByName(later)


def latest_changes(changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, its last non-preimage change: the row values and the change type."""
    rows = changes.filter(F.col("_change_type") != "update_preimage")
    last = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys], "_change_type"),
                 "_commit_version").alias("_last"))
    return last.select(*keys, "_last.*")


def apply_changes(copy: DataFrame, changes: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """A downstream copy brought in step with ``changes``, deletes included.

    The latest change per key decides: a delete removes the row, an insert or
    post-image sets it; keys without changes keep their copy row.
    """
    last = latest_changes(changes, keys, columns)
    untouched = copy.join(last.select(*keys), list(keys), "left_anti").select(*columns)
    upserts = last.filter(F.col("_change_type") != "delete").select(*columns)
    return untouched.unionByName(upserts)
