"""Lineage against searches written plainly in Python."""

from __future__ import annotations

import random
from itertools import product

import pytest

from lakeshore.operators import lineage as graph
from lakeshore.plans import lineage


def steps_from(links, starts):
    """Breadth-first: the fewest steps to every node that ``starts`` lead to."""
    seen, frontier, steps = dict.fromkeys(starts, 0), set(starts), 0
    while frontier:
        steps += 1
        frontier = {t for s, t in links if s in frontier and t not in seen}
        seen.update(dict.fromkeys(frontier, steps))
    return {n: k for n, k in seen.items() if k}


def refresh_steps(links):
    """Groups by mutual reach, then the longest way to each."""
    nodes = {n for link in links for n in link}
    reach = {n: set(steps_from(links, [n])) | {n} for n in nodes}
    group = {n: min(m for m in nodes if m in reach[n] and n in reach[m]) for n in nodes}
    size = {g: list(group.values()).count(g) for g in group.values()}

    def step(g):
        return 1 + max((step(group[s]) for s, t in links if group[t] == g != group[s]), default=0)

    return {(n, step(g), g if size[g] > 1 else None) for n, g in group.items()}


def random_links(seed):
    rng = random.Random(seed)
    nodes = [f"t{i}" for i in range(12)]
    return [(a, b) for a, b in product(nodes, nodes) if rng.random() < (0.05 + 0.07 * (a < b))]


@pytest.mark.parametrize("links", [
    random_links(1), [("b", "b"), ("b", "a")], [(f"n{i}", f"n{i + 1}") for i in range(7)] + [("n7", "n5")],
    [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "d"), ("d", "c"), ("x", "c")]])
def test_steps_circles_and_reach(spark, links):
    table = spark.createDataFrame(links + links[:3], "source string, target string")
    starts = [("first", links[0][0]), ("both", links[0][0]), ("both", links[-1][1])]
    found = graph.reachable(table, spark.createDataFrame(starts, "start string, node string")).collect()
    expected = {(s, n, k) for s in ("first", "both") for n, k in steps_from(links, [n for t, n in starts if t == s]).items()}
    assert sorted(map(tuple, found)) == sorted(expected)
    assert sorted(map(tuple, graph.build_steps(table).collect()), key=str) == sorted(refresh_steps(links), key=str)


def test_most_steps_ends_a_search(spark):
    table = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "source string, target string")
    start = spark.createDataFrame([("a", "a")], "start string, node string")
    assert sorted(r.node for r in graph.reachable(table, start, most_steps=2).collect()) == ["b", "c"]


def column_links(spark, folder):
    rows = {tuple(r) for r in spark.read.parquet(f"{folder}/lineage_edges.parquet").collect()}
    return [((a, b), (c, d)) for a, b, c, d in rows if b is not None and d is not None and (a, b) != (c, d)], rows


def test_column_origins(spark, odd_tables):
    links, rows = column_links(spark, odd_tables)
    every = {((a, b)) for a, b, c, d in rows if b is not None and d is not None}
    raw = every - {t for _, t in links}
    expected = {(*n, *r) for r in raw for n in steps_from(links, [r])}
    found = [tuple(r) for r in lineage.column_origins(spark, odd_tables).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_impact_of_a_table_and_of_all_raw_tables(spark, tables):
    links, rows = column_links(spark, tables)
    links += [((a, None), (c, None)) for a, _, c, _ in rows if a != c]
    nodes = {n for link in links for n in link}
    made = {t for s, t in links if s[1] is None}
    expected = {(r, None, *n, k) for r, none in {s for s, _ in links if s[1] is None} - made
                for n, k in steps_from(links, [n for n in nodes if n[0] == r]).items()}
    assert {tuple(r) for r in lineage.lineage_impact(spark, tables).collect()} == expected
    table, column = max((s for s, _ in links if s[1]), key=lambda s: len(steps_from(links, [s])))
    assert {tuple(r) for r in lineage.lineage_impact(spark, tables, table, column).collect()} == {
        (table, column, *n, k) for n, k in steps_from(links, [(table, column)]).items()}


def test_refresh_plan(spark, tables):
    rows = {tuple(r) for r in spark.read.parquet(f"{tables}/lineage_edges.parquet").select("source_table", "target_table").collect()}
    assert sorted(map(tuple, lineage.table_refresh_plan(spark, tables).collect())) == sorted(refresh_steps(rows), key=lambda r: r[0])
