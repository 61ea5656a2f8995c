"""Erasing customers, and profiles that repeated rows don't change."""

from __future__ import annotations

from lakeshore.plans import customers


def read(spark, tables_dir):
    return {t: spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in customers.RETAIL_TABLES}


def test_erased_customers_are_gone_and_all_others_stay(spark, odd_tables, tmp_path):
    before = read(spark, odd_tables)
    ids = [r[0] for r in before["shop_orders"].select("customer_id").dropna().distinct().orderBy("customer_id").limit(3).collect()]
    report = customers.retail_customer_erasure(spark, odd_tables, ids, str(tmp_path / "once")).collect()
    assert sum(r.rows_deleted for r in report) > 0
    after = read(spark, tmp_path / "once")
    for name, rows in after.items():
        listed = {str(i) for i in ids}
        want = [r for r in before[name].collect() if str(r.customer_id) not in listed]
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, want))
    again = customers.retail_customer_erasure(spark, str(tmp_path / "once"), ids, str(tmp_path / "twice")).collect()
    assert [(r.rows_deleted, r.rows_kept) for r in again] == [(0, r.rows_kept) for r in report]


def test_repeated_rows_change_no_profile(spark, tables):
    parts = [t.limit(500) for t in read(spark, tables).values()]
    once = customers.customer_profiles(*parts).collect()
    twice = customers.customer_profiles(*(p.unionByName(p) for p in parts)).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
