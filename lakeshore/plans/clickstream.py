"""Web events delivered through a message bus.

Each envelope holds a base64 key (the user id) and a base64 JSON payload.  The
jobs decode and parse the payload once, flatten it, remove redeliveries (a record
is identified by topic, partition and offset), and aggregate purchases and
arrival delays.  One user holds a large share of the events, so no job groups or
partitions by user: aggregations are keyed by event name, state or date and run
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import decode_base64_text
from lakeshore.functions.times import epoch_micros_to_date
from lakeshore.functions.util import fail_if
from lakeshore.session import workspace
from lakeshore.sources.tables import read_table, write_table

ENVELOPES_TABLE = "click_envelopes"
RECORD_ID = ("topic", "partition", "offset")

# Declared layout of one web event payload.
PAYLOAD_SCHEMA = (
    "user_id STRING, device STRING, event_name STRING, traffic_source STRING, "
    "event_timestamp BIGINT, event_previous_timestamp BIGINT, user_first_touch_timestamp BIGINT, "
    "geo STRUCT<city: STRING, state: STRING>, "
    "ecommerce STRUCT<purchase_revenue_in_usd: DOUBLE, total_item_quantity: BIGINT, unique_items: BIGINT>, "
    "items ARRAY<STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, "
    "item_revenue_in_usd: DOUBLE, price_in_usd: DOUBLE, quantity: BIGINT>>"
)
FLAT_ITEM_TYPE = "ARRAY<STRUCT<item_id: STRING, price_in_usd: DOUBLE, quantity: BIGINT>>"


def parse_json_struct(text: Column, ddl: str) -> Column:
    """``text`` parsed into the struct ``ddl``; every field NULL unless the
    whole text is valid JSON.

    A truncated document would otherwise yield the fields read before the
    break.  The validity test gates the text, not the struct, so the parse
    runs once per row however many fields are read.
    """
    return F.from_json(F.when(F.try_parse_json(text).isNotNull(), text), ddl)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelope columns plus ``record_ts``, ``decoded_key`` and ``payload_json``."""
    return envelopes.select(
        *RECORD_ID,
        F.timestamp_millis("timestamp").alias("record_ts"),
        decode_base64_text("key").alias("decoded_key"),
        decode_base64_text("value").alias("payload_json"),
    )


def parse_payload(decoded: DataFrame) -> DataFrame:
    """Adds ``payload``: the JSON text parsed into the declared struct.

    Invalid JSON (such as a truncated payload) leaves every field NULL;
    missing fields and JSON null give NULL; field names are case-sensitive.  Only the fields a query uses are
    parsed, because the optimizer prunes the schema of ``from_json``.
    """
    return decoded.withColumn("payload", parse_json_struct(F.col("payload_json"), PAYLOAD_SCHEMA))


def payload_columns() -> list[Column]:
    p = F.col("payload")
    return [
        p["user_id"].alias("user_id"),
        p["device"].alias("device"),
        p["event_name"].alias("event_name"),
        p["traffic_source"].alias("traffic_source"),
        p["event_timestamp"].alias("event_timestamp"),
        p["geo"]["city"].alias("geo_city"),
        p["geo"]["state"].alias("geo_state"),
        p["ecommerce"]["purchase_revenue_in_usd"].alias("purchase_revenue_in_usd"),
        p["ecommerce"]["total_item_quantity"].alias("total_item_quantity"),
        p["ecommerce"]["unique_items"].alias("unique_items"),
        F.array_size(p["items"]).alias("item_count"),
    ]


def decoded_events(envelopes: DataFrame) -> DataFrame:
    """One row per envelope with the typed payload columns."""
    parsed = parse_payload(decode_envelopes(envelopes))
    return parsed.select(*RECORD_ID, "record_ts", "decoded_key", *payload_columns())


def clickstream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded envelopes and parsed payloads, redeliveries kept.

    The decoded envelope table is written first and the payload is parsed from
    it, so the base64 decoding is done once.
    """
    ws = workspace(spark, "clickstream_decode")
    decoded = write_table(decode_envelopes(read_table(spark, tables_dir, ENVELOPES_TABLE)),
                          f"{ws}/decoded")
    parsed = parse_payload(decoded).select(*RECORD_ID, "record_ts", "decoded_key", *payload_columns())
    return write_table(parsed, f"{ws}/parsed")


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """One row per bus record, identified by (topic, partition, offset).

    Redeliveries are exact copies of the whole envelope, so after decoding
    they are equal in every projected column too, and a hash ``distinct`` over
    the columns a job needs removes them.  Jobs filter and project first, so
    the shuffle carries only those few columns, never the base64 payload; each
    partition drops its own copies before the shuffle.
    """
    return records.distinct()


def clickstream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bus record once, with its decoded columns."""
    events = decoded_events(read_table(spark, tables_dir, ENVELOPES_TABLE))
    return drop_redeliveries(events.select(
        *RECORD_ID, "record_ts", "user_id", "event_name", "event_timestamp", "purchase_revenue_in_usd"
    ))


def _items(envelopes: DataFrame, outer: bool) -> DataFrame:
    parsed = parse_payload(decode_envelopes(envelopes))
    p = F.col("payload")
    explode = F.explode_outer if outer else F.explode
    rows = parsed.select(
        *RECORD_ID,
        p["user_id"].alias("user_id"),
        p["event_name"].alias("event_name"),
        p["event_timestamp"].alias("event_timestamp"),
        explode(p["items"]).alias("item"),
    )
    it = F.col("item")
    return rows.select(
        *RECORD_ID, "user_id", "event_name", "event_timestamp",
        it["item_id"].alias("item_id"),
        it["item_name"].alias("item_name"),
        it["coupon"].alias("coupon"),
        it["price_in_usd"].alias("price_in_usd"),
        it["quantity"].alias("quantity"),
        it["item_revenue_in_usd"].alias("item_revenue_in_usd"),
    )


def clickstream_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item element; events without items give no row."""
    return _items(read_table(spark, tables_dir, ENVELOPES_TABLE), outer=False)


def clickstream_items_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item element; an event without items keeps one row of NULL items."""
    out = _items(read_table(spark, tables_dir, ENVELOPES_TABLE), outer=True)
    return out.select(*RECORD_ID, "event_name", "item_id", "item_name", "quantity")


def flatten_routes(decoded: DataFrame) -> DataFrame:
    """The same fields extracted three ways: JSON path on text, VARIANT, and struct.

    Returns the struct route plus a check that the three agree on every row;
    a disagreement raises inside the task.
    """
    text = F.col("payload_json")
    # Path route: the top-level fields read from the text in one pass.
    with_paths = decoded.select(
        "decoded_key", "record_ts", "payload_json",
        F.json_tuple(text, "user_id", "event_name", "event_timestamp", "items").alias(
            "_p_user", "_p_event", "_p_time", "_p_items"),
    )

    def path_route():
        return F.struct(
            F.col("_p_user").alias("user_id"),
            F.col("_p_event").alias("event_name"),
            F.col("_p_time").alias("event_timestamp"),
            F.from_json(F.col("_p_items"), FLAT_ITEM_TYPE).alias("items"),
        )

    v = F.try_parse_json(text)

    def variant_route():
        return F.struct(
            F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
            F.try_variant_get(v, "$.event_name", "string").alias("event_name"),
            F.try_variant_get(v, "$.event_timestamp", "string").alias("event_timestamp"),
            F.try_variant_get(v, "$.items", FLAT_ITEM_TYPE).alias("items"),
        )

    s = parse_json_struct(text, "user_id STRING, event_name STRING, event_timestamp STRING, items " + FLAT_ITEM_TYPE)

    def struct_route():
        return F.struct(
            s["user_id"].alias("user_id"),
            s["event_name"].alias("event_name"),
            s["event_timestamp"].alias("event_timestamp"),
            s["items"].alias("items"),
        )

    routes = with_paths.select(
        "decoded_key", "record_ts",
        path_route().alias("by_path"),
        variant_route().alias("by_variant"),
        struct_route().alias("by_struct"),
    )
    agree = F.col("by_path").eqNullSafe(F.col("by_variant")) & F.col("by_path").eqNullSafe(F.col("by_struct"))
    checked = routes.filter(fail_if(~agree, "flattening routes disagree"))
    return checked.select("decoded_key", "record_ts", "by_struct.*")


def clickstream_event_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, record time, user, event type, event time text and items, checked three ways."""
    return flatten_routes(decode_envelopes(read_table(spark, tables_dir, ENVELOPES_TABLE)))


def revenue_by_state(events: DataFrame) -> DataFrame:
    """Daily orders, distinct buyers and revenue per state from finalized events,
    each bus record counted once.

    Revenue is summed as DECIMAL and rounded half up, so the result does not
    depend on the order rows are added in.
    """
    finals = drop_redeliveries(events.filter(F.col("event_name") == "finalize").select(
        *RECORD_ID, "geo_state", "event_timestamp", "user_id", "purchase_revenue_in_usd"))
    return finals.groupBy(
        "geo_state", epoch_micros_to_date("event_timestamp").alias("event_date")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.round(F.sum(F.col("purchase_revenue_in_usd").cast("decimal(30,10)")), 2)
        .cast("double").alias("revenue"),
    )


def clickstream_revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase revenue and buyers per state and day, each bus record counted once."""
    return revenue_by_state(decoded_events(read_table(spark, tables_dir, ENVELOPES_TABLE)))


def arrival_lag(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date: events, events that reached the bus late, and the longest
    delay, each bus record counted once.

    The delay is record time minus event time in whole seconds, truncated.
    """
    lag = F.expr("(unix_micros(record_ts) - event_timestamp) div 1000000")
    unique = drop_redeliveries(events.filter(F.col("event_timestamp").isNotNull()).select(
        *RECORD_ID, "record_ts", "event_timestamp"))
    timed = unique.select(
        epoch_micros_to_date("event_timestamp").alias("event_date"), lag.alias("lag_seconds")
    )
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_seconds") > late_after_seconds).alias("late_events"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def clickstream_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, late arrivals (over an hour) and the longest delay, each record once."""
    return arrival_lag(decoded_events(read_table(spark, tables_dir, ENVELOPES_TABLE)))


def write_by_event_date(events: DataFrame, path: str) -> None:
    """Write events partitioned by the UTC date of their event time.

    Rows are clustered by date before the write so each task writes few
    folders; the rebalance lets adaptive execution split a very busy date over
    several writers.
    """
    dated = events.withColumn("event_date", epoch_micros_to_date("event_timestamp"))
    dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_events_between(spark: SparkSession, path: str, lo_micros: int | None = None,
                        hi_micros: int | None = None) -> DataFrame:
    """Events with ``lo <= event_timestamp < hi``, reading only matching date folders.

    The date predicate derived from the time bounds prunes partitions; the exact
    time predicate then keeps the precise rows.
    """
    df = spark.read.parquet(path).withColumn("event_date", F.col("event_date").cast("date"))
    if lo_micros is not None:
        df = df.filter(F.col("event_date") >= epoch_micros_to_date(F.lit(lo_micros)))
        df = df.filter(F.col("event_timestamp") >= lo_micros)
    if hi_micros is not None:
        df = df.filter(F.col("event_date") <= epoch_micros_to_date(F.lit(hi_micros)))
        df = df.filter(F.col("event_timestamp") < hi_micros)
    return df


def clickstream_daily_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events written in one folder per event date, then counted per date as read back."""
    path = f"{workspace(spark, 'clickstream_daily_partitioned')}/events"
    write_by_event_date(decoded_events(read_table(spark, tables_dir, ENVELOPES_TABLE)), path)
    back = spark.read.parquet(path).withColumn("event_date", F.col("event_date").cast("date"))
    return back.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))


def clickstream_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One schema that fits every valid payload, with payload counts.

    ``schema_of_variant_agg`` merges the per-row schemas with partial
    aggregation, so no payload text reaches the driver.
    """
    decoded = decode_envelopes(read_table(spark, tables_dir, ENVELOPES_TABLE))
    v = F.try_parse_json("payload_json")
    return decoded.select(v.alias("v")).agg(
        F.schema_of_variant_agg("v").alias("payload_schema"),
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("v").isNull()).alias("invalid_payloads"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
_DECODED_SQL = """
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(decode(from_base64(value)))
                THEN decode(from_base64(value)) END AS payload
    FROM click_envelopes
"""

TOPIC_COUNTS_SQL = "SELECT topic, count(*) AS records FROM click_envelopes GROUP BY topic"

EVENT_NAME_COUNTS_SQL = f"""
    SELECT payload ->> '$.event_name' AS event_name, count(*) AS events,
           round(avg(TRY_CAST(payload ->> '$.ecommerce.purchase_revenue_in_usd' AS DECIMAL(30,10))), 2)
               AS avg_revenue
    FROM ({_DECODED_SQL}) GROUP BY 1
"""

DISTINCT_RECORDS_SQL = f"""
    SELECT DISTINCT topic, "partition", "offset", make_timestamp("timestamp" * 1000) AS record_ts,
           payload ->> '$.user_id' AS user_id, payload ->> '$.event_name' AS event_name,
           TRY_CAST(payload ->> '$.event_timestamp' AS BIGINT) AS event_timestamp,
           TRY_CAST(payload ->> '$.ecommerce.purchase_revenue_in_usd' AS DOUBLE) AS purchase_revenue_in_usd
    FROM ({_DECODED_SQL})
"""
