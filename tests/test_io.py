"""File readers and writers, tables and SQL helpers on small rows (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.operators.tables import normalize_column_names, run_sql, sql_function, union_tagged
from lakeshore.plans.generate import generate_users


def test_sql_function_and_parameters(spark):
    sql_function(spark, "masked", "s STRING", "concat(left(s, 1), '****', right(s, 4))")
    assert spark.sql("SELECT masked('someone@x.org')").first()[0] == "s****.org"
    assert run_sql(spark, "SELECT :a + 1 AS v", a=41).first()["v"] == 42


def test_names_union_and_generator(spark):
    df = spark.createDataFrame([(1,)], "` id ` int")
    assert normalize_column_names(df).columns == ["id"]
    u = union_tagged({"a": spark.range(2), "b": spark.range(1).withColumn("x", F.lit(1))})
    assert u.count() == 3 and set(u.columns) == {"id", "source", "x"}
    one, two = generate_users(spark, 50).collect(), generate_users(spark, 50, partitions=3).collect()
    assert sorted(one) == sorted(two) and len({r["id"] for r in one}) == 50
