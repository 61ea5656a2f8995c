"""End-to-end jobs over the domain tables.

Every public job is a function ``(spark, tables_dir, **params) -> DataFrame``
that reads the stored tables from ``tables_dir`` and writes any intermediate
tables below the shared folder named by ``spark.checkpoint.dir``.
"""
