"""Column expressions shared by the jobs.  Each returns a ``Column`` and runs
inside Spark's generated code; none of them calls back into Python."""
