"""Lakehouse data work on stock Apache Spark.

The package loads landing files incrementally, rescues values that do not fit a
declared schema, flattens nested events, merges changes and answers questions
about their history, checks data quality, refines raw data through bronze,
silver and gold tables, masks sensitive rows and columns, and rewrites files for
faster reads.  Everything is expressed with the public DataFrame, SQL and
Structured Streaming APIs so that Catalyst plans the work and it scales out with
the cluster.

Layout:

* ``functions`` - column expressions (parsing, masking, scaling, JSON rescue).
* ``sources`` - readers over landing files and landing-line tables.
* ``operators`` - table operators: merge, history, quality rules, layout jobs,
  access policies and surrogate keys.
* ``streaming`` - incremental file ingestion and running aggregates.
* ``plans`` - end-to-end jobs over the domain tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
"""

from lakeshore.session import configure, workspace

__all__ = ["configure", "workspace"]
