"""User export files landed as JSON lines, comma CSV and pipe CSV.

The landing table keeps each raw line with its file, format, modification time
and line number.  The jobs read it the way file readers would - with a declared
schema and a rescued-data column, by header or by position, with inferred types
and hints - and run the table operations (update, delete, merge with schema
evolution, partitioned export) over the typed result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import field_texts, parse_object, rescue_json, text_field
from lakeshore.functions.numbers import NUMBER_TEXT, number_text, whole_number_text
from lakeshore.functions.times import USER_CREATION_FORMAT, parse_timestamp
from lakeshore.operators.mutations import Clause, delete_where, merge, update_where
from lakeshore.operators.tables import refresh_materialized
from lakeshore.session import workspace
from lakeshore.sources.json_lines import apply_hints, infer_fields, read_json_lines
from lakeshore.sources.lines import (SEPARATORS, field_at, field_by_name, positional,
                                     rescue_delimited, typed_text, with_fields, with_header)
from lakeshore.sources.tables import read_table, write_table

LINES_TABLE = "user_file_lines"
KEY_COLUMNS = ["file_path", "line_no"]
# Declared user schema, in file order.
USER_SCHEMA = [
    ("id", "bigint"),
    ("creation_date", "string"),
    ("firstname", "string"),
    ("lastname", "string"),
    ("email", "string"),
    ("address", "string"),
    ("gender", "double"),
    ("age_group", "double"),
]
USER_COLUMNS = [n for n, _ in USER_SCHEMA]
NEW_FIELD = "signup_channel"


def user_lines(spark: SparkSession, tables_dir: str, *formats: str) -> DataFrame:
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return lines.filter(F.col("file_format").isin(*formats)) if formats else lines


def json_rescued(lines: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """JSON lines against the declared schema, misfits in ``_rescued_data``."""
    return lines.select(*KEY_COLUMNS, *rescue_json("line", USER_SCHEMA, ignore=ignore))


def user_json_rescue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON line typed by the declared schema; nothing that does not fit is lost."""
    return json_rescued(user_lines(spark, tables_dir, "json"))


def delimited_rescued(lines: DataFrame) -> DataFrame:
    """Comma and pipe files read by header names against the declared schema."""
    parts = []
    for fmt, sep in SEPARATORS.items():
        data = with_header(lines.filter(F.col("file_format") == fmt), sep)
        parts.append(data.select(*KEY_COLUMNS, *rescue_delimited(USER_SCHEMA)))
    return parts[0].unionByName(parts[1])


def user_csv_rescue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV and PSV data line typed by header name, misfits and surplus fields rescued."""
    return delimited_rescued(user_lines(spark, tables_dir, "csv", "psv"))


def user_psv_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe files read without a header: columns by position, typed by the schema."""
    lines = with_fields(user_lines(spark, tables_dir, "psv"), SEPARATORS["psv"])
    return lines.select(*KEY_COLUMNS, *positional(USER_SCHEMA))


def user_csv_default_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma files queried in place with default options: no header, all text."""
    lines = with_fields(user_lines(spark, tables_dir, "csv"), SEPARATORS["csv"])
    return lines.select(*KEY_COLUMNS, field_at(0).alias("_c0"), field_at(1).alias("_c1"))


def _json_users(lines: DataFrame) -> DataFrame:
    texts = field_texts("line")
    valid = lines.filter(F.col("file_format") == "json").filter(parse_object("line").isNotNull())
    return valid.select(
        F.col("file_format").alias("source_format"), *KEY_COLUMNS,
        whole_number_text(text_field(texts, "id")).alias("id"),
        text_field(texts, "creation_date").alias("creation_date"),
        *[text_field(texts, c).alias(c) for c in ("firstname", "lastname", "email", "address")],
        number_text(text_field(texts, "gender")).alias("gender"),
        number_text(text_field(texts, "age_group")).alias("age_group"),
        text_field(texts, NEW_FIELD).alias(NEW_FIELD),
    )


def _delimited_users(lines: DataFrame) -> DataFrame:
    parts = []
    for fmt, sep in SEPARATORS.items():
        data = with_header(lines.filter(F.col("file_format") == fmt), sep)
        parts.append(data.select(
            F.col("file_format").alias("source_format"), *KEY_COLUMNS,
            typed_text(field_by_name("id"), "bigint").alias("id"),
            field_by_name("creation_date").alias("creation_date"),
            *[field_by_name(c).alias(c) for c in ("firstname", "lastname", "email", "address")],
            typed_text(field_by_name("gender"), "double").alias("gender"),
            typed_text(field_by_name("age_group"), "double").alias("age_group"),
            field_by_name(NEW_FIELD).alias(NEW_FIELD),
        ))
    return parts[0].unionByName(parts[1])


def all_formats(lines: DataFrame) -> DataFrame:
    """JSON, comma and pipe users in one typed table tagged by format."""
    users = _json_users(lines).unionByName(_delimited_users(lines))
    return users.select(
        "source_format", *KEY_COLUMNS, "id",
        parse_timestamp("creation_date", (USER_CREATION_FORMAT,)).alias("created_at"),
        "firstname", "lastname", "email", "address", "gender", "age_group", NEW_FIELD,
    )


def user_all_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All user files in one table with one schema; invalid JSON lines are left out."""
    return all_formats(user_lines(spark, tables_dir))


# Read hints: keep these fields as text whatever their values look like.
USER_HINTS = {"id": "string", "age_group": "string"}


def user_schema_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON users with inferred column types, ``id`` and ``age_group`` kept as text."""
    lines = user_lines(spark, tables_dir, "json")
    fields = apply_hints(infer_fields(lines, order=("modified_at", "file_path", "line_no")), USER_HINTS)
    return read_json_lines(lines, fields, keep=KEY_COLUMNS)


def text_column_type(values: Column) -> Column:
    """Aggregate: the type a CSV reader would infer for a text column."""
    present = values.isNotNull() & (values != "")
    ints = F.bool_and(F.when(present, values.rlike(r"^[+-]?[0-9]+$")))
    nums = F.bool_and(F.when(present, values.rlike(NUMBER_TEXT)))
    return (F.when(F.count_if(present) == 0, F.lit("string"))
            .when(ints, F.lit("bigint")).when(nums, F.lit("double")).otherwise(F.lit("string")))


def user_infer_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user field: the type inferred from JSON, from comma CSV and from pipe CSV."""
    lines = user_lines(spark, tables_dir)
    json_types = infer_fields(lines.filter(F.col("file_format") == "json"),
                              order=("modified_at", "file_path", "line_no"))
    json_df = spark.createDataFrame(json_types, "column_name string, json_type string")
    per_format = []
    for fmt, sep in SEPARATORS.items():
        data = with_header(lines.filter(F.col("file_format") == fmt), sep)
        cells = data.select(F.posexplode("header").alias("_i", "column_name"),
                            "fields").select("column_name", F.try_element_at("fields", F.col("_i") + 1).alias("v"))
        per_format.append(cells.groupBy("column_name").agg(text_column_type(F.col("v")).alias(f"{fmt}_type")))
    report = json_df.join(per_format[0], "column_name", "full_outer").join(per_format[1], "column_name", "full_outer")
    return report.select("column_name", "json_type", "csv_type", "psv_type")


def user_rescued_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with rescued data, with the rescued id and age group promoted to columns."""
    lines = user_lines(spark, tables_dir)
    rescued = json_rescued(lines.filter(F.col("file_format") == "json")).unionByName(
        delimited_rescued(lines.filter(F.col("file_format").isin("csv", "psv"))))
    r = F.col("_rescued_data")
    return rescued.filter(r.isNotNull()).select(
        *KEY_COLUMNS,
        F.get_json_object(r, "$.id").alias("rescued_id"),
        F.get_json_object(r, "$.age_group").alias("rescued_age_group"),
        F.size(F.json_object_keys(r)).alias("rescued_keys"),
    )


def user_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users removed where gender = 1 and age_group > 8; false or NULL predicates stay."""
    users = all_formats(user_lines(spark, tables_dir))
    kept = delete_where(users, (F.col("gender") == 1) & (F.col("age_group") > 8))
    return kept.select(*KEY_COLUMNS, "id", "gender", "age_group")


def user_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where age_group < 5: age_group + 1 and gender flipped, both from old values."""
    users = all_formats(user_lines(spark, tables_dir))
    changed = update_where(users, F.col("age_group") < 5, {
        "age_group": F.col("age_group") + 1,
        "gender": F.lit(1) - F.col("gender"),
    })
    return changed.select(*KEY_COLUMNS, "id", "gender", "age_group")


def user_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users written to year=YYYY/month=MM folders, counted per partition as read back."""
    path = f"{workspace(spark, 'user_partitioned_export')}/users"
    users = all_formats(user_lines(spark, tables_dir)).select(
        "*", F.year("created_at").alias("year"), F.lpad(F.month("created_at").cast("string"), 2, "0").alias("month"))
    users.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("users"))


def channel_totals(users: DataFrame) -> DataFrame:
    """Users per signup channel.  Those without one have a row of their own, with 0."""
    return users.groupBy(NEW_FIELD).agg(F.count(NEW_FIELD).alias("total_count"))


def user_channel_totals(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Users per signup channel, stored at ``path`` and recomputed from all current users."""
    return refresh_materialized(channel_totals(user_all_formats(spark, tables_dir)),
                                path or f"{workspace(spark, 'user_channel_totals')}/totals")


def _latest_per_id(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c not in ("id", *KEY_COLUMNS)]
    latest = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct(*KEY_COLUMNS)).alias("_r"))
    return latest.select("id", "_r.*")


def user_merge(spark: SparkSession, tables_dir: str, schema_evolution: bool = True) -> DataFrame:
    """Users from lines without the new field merged with users from lines with it.

    Matched ids take every source column, the rest are inserted.  Without
    schema evolution the unknown column makes the merge raise before writing.
    """
    lines = user_lines(spark, tables_dir, "json")
    has_new = F.json_object_keys("line")
    rows = lines.select(
        *KEY_COLUMNS, *rescue_json("line", USER_SCHEMA, ignore=(NEW_FIELD,)),
        text_field(field_texts("line"), NEW_FIELD).alias(NEW_FIELD),
        F.coalesce(F.array_contains(has_new, NEW_FIELD), F.lit(False)).alias("_has_new"),
    ).drop("_rescued_data")
    target = _latest_per_id(rows.filter(~F.col("_has_new")).drop("_has_new", NEW_FIELD))
    source = _latest_per_id(rows.filter(F.col("_has_new")).drop("_has_new"))
    result = merge(target, source, ["id"], when_matched=[Clause("update")],
                   when_not_matched=[Clause("insert")], schema_evolution=schema_evolution)
    return result.snapshot()


def user_merge_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after a merge that adds the new column."""
    path = f"{workspace(spark, 'user_merge_schema_evolution')}/users"
    return write_table(user_merge(spark, tables_dir, schema_evolution=True), path)


def copy_json_evolving(lines: DataFrame, target: DataFrame, merge_schema: bool,
                       hints: dict[str, str]) -> DataFrame:
    """JSON lines loaded into ``target``: fields it lacks raise unless
    ``merge_schema``, which widens it with the inferred (and hinted) types in
    order of first appearance.  The target's own columns keep their types."""
    from lakeshore.operators.mutations import SchemaMismatch

    inferred = apply_hints(infer_fields(lines, order=("modified_at", "file_path", "line_no")), hints)
    existing = dict((f.name, f.dataType.simpleString()) for f in target.schema.fields)
    extra = [(n, t) for n, t in inferred if n not in existing]
    if extra and not merge_schema:
        raise SchemaMismatch("fields not in the target: " + ", ".join(n for n, _ in extra))
    fields = list(existing.items()) + extra
    loaded = read_json_lines(lines, fields)
    widened = target.select("*", *[F.lit(None).cast(t).alias(n) for n, t in extra])
    return widened.unionByName(loaded)


def user_copy_into_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON users loaded into a table of just (id, email), widened by schema merge."""
    lines = user_lines(spark, tables_dir, "json")
    target = spark.createDataFrame([], "id bigint, email string")
    loaded = copy_json_evolving(lines, target, merge_schema=True, hints={"age_group": "string"})
    return write_table(loaded, f"{workspace(spark, 'user_copy_into_evolve')}/users")


def user_file_metadata(spark: SparkSession, tables_dir: str, ingested_at=None) -> DataFrame:
    """Per file: format, modification time, data rows, bad rows and ingestion time.

    Every ingested row carries ``source_file``, ``file_modification_time`` and
    ``ingestion_time``; the per-file reconciliation aggregates them.
    """
    from lakeshore.functions.times import utc_timestamp_lit

    clock = utc_timestamp_lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    lines = user_lines(spark, tables_dir)
    json_rows = lines.filter(F.col("file_format") == "json").select(
        "file_path", "file_format", "modified_at", F.lit(True).alias("data"),
        parse_object("line").isNull().alias("bad"))
    delimited = []
    for fmt, sep in SEPARATORS.items():
        parsed = with_fields(lines.filter(F.col("file_format") == fmt), sep)
        headers = parsed.filter(F.col("line_no") == 0).select("file_path", F.size("fields").alias("_width"))
        rows = parsed.join(headers, "file_path", "left").select(
            "file_path", "file_format", "modified_at", (F.col("line_no") > 0).alias("data"),
            ((F.col("line_no") > 0) & (F.size("fields") > F.col("_width"))).alias("bad"))
        delimited.append(rows)
    ingested = json_rows.unionByName(delimited[0]).unionByName(delimited[1]).select(
        F.col("file_path").alias("source_file"), "file_format",
        F.col("modified_at").alias("file_modification_time"), clock.alias("ingestion_time"), "data", "bad")
    # The ingested rows, each with its provenance, are stored; the
    # reconciliation reads them back.
    ingested = write_table(ingested, f"{workspace(spark, 'user_file_metadata')}/ingested")
    return ingested.groupBy("source_file").agg(
        F.any_value("file_format").alias("file_format"),
        F.max("file_modification_time").alias("modified_at"),
        F.count_if("data").alias("data_rows"),
        F.count_if("bad").alias("bad_rows"),
        F.max("ingestion_time").alias("ingestion_time"),
    ).withColumnRenamed("source_file", "file_path")


def profile_completeness(batch):
    """Share of the eight user fields that are present, per row (a pandas function)."""
    import pandas as pd

    present = pd.concat([batch[c].notna() for c in batch.columns], axis=1)
    return present.mean(axis=1)


def user_batch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed users scored in Arrow batches by a pandas function."""
    from lakeshore.operators.scoring import score_batches

    users = all_formats(user_lines(spark, tables_dir))
    inputs = ["id", "created_at", "firstname", "lastname", "email", "address", "gender", "age_group"]
    return score_batches(users, profile_completeness, inputs, "double", "score").select(
        *KEY_COLUMNS, "source_format", "id", "score")
