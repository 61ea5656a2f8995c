"""Data quality rules ("expectations") and constraint checks.

A rule is a named row predicate with an action:

* ``warn`` - keep the row, count the violation;
* ``drop`` - remove the row, count the violation;
* ``fail`` - abort the whole write when any row violates it.

A NULL predicate is a violation.  Every rule is counted against all input rows,
before any row is dropped.  Counting is one aggregate over the input (partial
aggregation on each partition, one tiny final stage), so a report never
re-reads the data per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeshore.functions.util import fail_if, violated

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column | str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; use one of {ACTIONS}")

    @property
    def condition(self) -> Column:
        return F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate


class ExpectationFailed(RuntimeError):
    pass


def passes_drops(rules: Sequence[Rule]) -> Column:
    """True for rows that no drop rule removes."""
    kept = F.lit(True)
    for r in rules:
        if r.action == "drop":
            kept = kept & ~violated(r.condition)
    return kept


def enforce(df: DataFrame, rules: Sequence[Rule], observation: Observation | None = None) -> DataFrame:
    """Apply the rules to ``df``: fail rules raise, drop rules filter.

    The fail check sits in the same filter as the drop rules, ahead of them, so
    the optimizer cannot prune it away or let a dropped row hide a failure.
    When ``observation`` is given it collects ``input_records``, per-rule
    ``failed_<name>`` and ``output_records`` during the write that consumes the
    result, without a second pass.
    """
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("input_records")]
        metrics += [F.count_if(violated(r.condition)).alias(f"failed_{r.name}") for r in rules]
        metrics.append(F.count_if(passes_drops(rules)).alias("output_records"))
        df = df.observe(observation, *metrics)
    keep = F.lit(True)
    for r in rules:
        if r.action == "fail":
            keep = keep & fail_if(violated(r.condition), f"expectation {r.name} failed")
    return df.filter(keep & passes_drops(rules))


def quality_report(df: DataFrame, rules: Sequence[Rule], with_output: bool = False) -> DataFrame:
    """One row per rule: ``rule, action, input_records, failed_records, failed_pct``.

    ``failed_pct`` is 100 * failed / input rounded half up to one decimal.
    With ``with_output`` an ``output_records`` column gives the rows that pass
    every drop rule (the rows written).
    """
    aggs = [F.count(F.lit(1)).alias("input_records")]
    aggs += [F.count_if(violated(r.condition)).alias(f"f{i}") for i, r in enumerate(rules)]
    aggs.append(F.count_if(passes_drops(rules)).alias("output_records"))
    totals = df.agg(*aggs)
    per_rule = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"f{i}").alias("failed_records"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    out = totals.select("input_records", "output_records", per_rule)
    pct = F.round(
        F.try_divide(F.col("failed_records").cast("decimal(38,6)") * 100, F.col("input_records")), 1
    ).cast("double")
    cols = [
        "rule",
        "action",
        F.col("input_records").cast("long").alias("input_records"),
        F.col("failed_records").cast("long").alias("failed_records"),
        pct.alias("failed_pct"),
    ]
    if with_output:
        cols.append(F.col("output_records").cast("long").alias("output_records"))
    return out.select(*cols)


def check_constraints(df: DataFrame, constraints: Sequence[Rule]) -> DataFrame:
    """One row per constraint: ``constraint_name, violations, write_allowed``.

    ``write_allowed`` is true only when no constraint has a violation.
    """
    totals = df.agg(*[F.count_if(violated(c.condition)).alias(f"v{i}") for i, c in enumerate(constraints)])
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c.name).alias("constraint_name"), F.col(f"v{i}").cast("long").alias("violations"))
                for i, c in enumerate(constraints)
            ]
        )
    )
    allowed = F.lit(True)
    for i in range(len(constraints)):
        allowed = allowed & (F.col(f"v{i}") == 0)
    return totals.select(rows, allowed.alias("write_allowed"))


def write_checked(df: DataFrame, constraints: Sequence[Rule], path: str, mode: str = "append") -> None:
    """Write ``df`` only if no row violates a constraint.

    The check aborts the write job itself: the first violating row raises inside
    the task, the job fails and the commit protocol publishes nothing.
    """
    guard = F.lit(True)
    for c in constraints:
        guard = guard & fail_if(violated(c.condition), f"CHECK constraint {c.name} violated")
    df.filter(guard).write.mode(mode).parquet(path)
