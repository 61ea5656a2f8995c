"""Retail customers as a whole: one profile per customer, and erasure on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.numbers import integer_text, number_text
from lakeshore.functions.text import title_case
from lakeshore.functions.times import epoch_seconds_to_date
from lakeshore.operators.mutations import delete_where
from lakeshore.session import workspace
from lakeshore.sources.tables import read_table, write_table

RETAIL_TABLES = ("shop_customers", "shop_orders", "shop_purchases")


def customer_number(customer_id: Column | str) -> Column:
    """Customer id text as the number that orders carry; NULL unless it is digits only."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.when(c.rlike("^[0-9]+$"), integer_text(c))


def customer_profiles(customers: DataFrame, orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per customer id: name, state, orders, last order date, purchases and total spent.

    Orders and purchases are summed up per customer before they are joined, so
    neither multiplies the other and a customer with very many of them is summed
    up on all tasks first.  Repeated input rows count once.
    """
    people = customers.groupBy("customer_id").agg(F.min(F.struct("customer_name", "state")).alias("who")).select(
        "customer_id", "who.*", customer_number("customer_id").alias("_number"))
    ordered = orders.groupBy(F.col("customer_id").alias("_number")).agg(
        F.count_distinct("order_number").alias("orders"), F.max("order_datetime").alias("_last"))
    bought = purchases.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(number_text("total_price")).alias("total_spent"))
    return people.join(ordered, "_number", "left").join(bought, "customer_id", "left").select(
        "customer_id", title_case("customer_name").alias("customer_name"), "state",
        F.coalesce("orders", F.lit(0)).alias("orders"), epoch_seconds_to_date("_last").alias("last_order_date"),
        F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"))


def retail_customer_profile(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The gold table of customers, overwritten at ``path``."""
    profiles = customer_profiles(*(read_table(spark, tables_dir, t) for t in RETAIL_TABLES))
    return write_table(profiles, path or f"{workspace(spark, 'retail_customer_profile')}/gold")


def erase_customers(tables: dict[str, DataFrame], customer_ids: Sequence[int], folder: str) -> dict[str, DataFrame]:
    """Every table written anew below ``folder`` without the rows of the listed customers.

    A ``customer_id`` that is text belongs to a listed customer if it is digits
    only and reads as that number.  The new files hold no erased row; the old
    ones are left for the caller to retire.
    """
    kept = {}
    for name, rows in tables.items():
        number = customer_number("customer_id") if dict(rows.dtypes)["customer_id"] == "string" else F.col("customer_id")
        kept[name] = write_table(delete_where(rows, number.isin(*customer_ids)), f"{folder}/{name}.parquet")
    return kept


def retail_customer_erasure(spark: SparkSession, tables_dir: str, customer_ids: Sequence[int] = (1, 2, 3),
                            folder: str | None = None) -> DataFrame:
    """Erases customers from all retail tables; per table, the rows deleted and kept."""
    before = {t: read_table(spark, tables_dir, t) for t in RETAIL_TABLES}
    after = erase_customers(before, customer_ids, folder or workspace(spark, "retail_customer_erasure"))
    counts = [(t, before[t].count(), after[t].count()) for t in RETAIL_TABLES]
    return spark.createDataFrame([(t, all_rows - kept, kept) for t, all_rows, kept in counts],
                                 "table_name string, rows_deleted long, rows_kept long")


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.
CUSTOMER_PROFILE_SQL = """
    WITH people AS (SELECT DISTINCT customer_id, customer_name, state FROM shop_customers),
    bought AS (SELECT DISTINCT * FROM shop_purchases)
    SELECT customer_id,
           (SELECT string_agg(upper(w[1]) || lower(w[2:]), ' ' ORDER BY i)
            FROM (SELECT unnest(string_split(trim(customer_name), ' ')) AS w,
                         generate_subscripts(string_split(trim(customer_name), ' '), 1) AS i)) AS customer_name,
           state,
           (SELECT count(DISTINCT order_number) FROM shop_orders o
            WHERE regexp_full_match(p.customer_id, '[0-9]+') AND o.customer_id = TRY_CAST(p.customer_id AS BIGINT)) AS orders,
           (SELECT CAST(make_timestamp(max(order_datetime) * 1000000) AS DATE) FROM shop_orders o
            WHERE regexp_full_match(p.customer_id, '[0-9]+') AND o.customer_id = TRY_CAST(p.customer_id AS BIGINT)) AS last_order_date,
           (SELECT count(*) FROM bought b WHERE b.customer_id = p.customer_id) AS purchases,
           (SELECT coalesce(sum(TRY_CAST(total_price AS DOUBLE)), 0) FROM bought b WHERE b.customer_id = p.customer_id) AS total_spent
    FROM people p
"""

CUSTOMER_ERASURE_SQL = """
    WITH rows AS (
        SELECT 'shop_customers' AS table_name, customer_id FROM shop_customers
        UNION ALL SELECT 'shop_orders', CAST(customer_id AS VARCHAR) FROM shop_orders
        UNION ALL SELECT 'shop_purchases', customer_id FROM shop_purchases),
    marked AS (SELECT table_name, coalesce(regexp_full_match(customer_id, '0*[123]'), false) AS listed FROM rows)
    SELECT table_name, count(*) FILTER (WHERE listed) AS rows_deleted, count(*) FILTER (WHERE NOT listed) AS rows_kept
    FROM marked GROUP BY table_name
"""
