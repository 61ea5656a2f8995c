"""Each job against reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from lakeshore.plans import  employees


def test_conflicting_changes_raise(spark, odd_tables):
    with pytest.raises(Exception, match="conflicting changes"):
        employees.employee_scd1(spark, odd_tables).collect()
