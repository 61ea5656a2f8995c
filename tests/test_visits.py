"""Visits and the purchase funnel against plain Python.  The events are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lakeshore.plans import visits

MINUTE = 60_000_000


def made_up_events(seed):
    rng = random.Random(seed)
    names = [*visits.FUNNEL, "other", None]
    busy = [("busy", rng.randint(0, 3000) * MINUTE // 2, rng.choice(names), rng.choice([None, 2.5])) for _ in range(900)]
    rest = [(f"u{rng.randint(0, 40)}", rng.randint(0, 500) * MINUTE, rng.choice(names), rng.choice([None, 1.0])) for _ in range(300)]
    edges = [("edge", t, "other", None) for t in (-30 * MINUTE - 1, 0, 30 * MINUTE, 60 * MINUTE, 90 * MINUTE + 1)]
    return busy + rest + edges


def by_user(rows):
    users = defaultdict(list)
    for row in rows:
        users[row[0]].append(row[1:])
    return {u: sorted(r, key=lambda x: x[0]) for u, r in users.items()}


def plain_sessions(rows, gap):
    for user, events in by_user(rows).items():
        visit = []
        for event in [*events, None]:
            if visit and (event is None or event[0] - visit[-1][0] > gap * MINUTE):
                yield (user, visit[0][0], visit[-1][0], len(visit), sum(e[1] == "finalize" for e in visit), sum(e[2] or 0 for e in visit))
                visit = []
            visit.append(event)


def plain_funnel(rows, steps):
    reached = [0] * len(steps)
    for events in by_user(rows).values():
        since = float("-inf")
        for k, step in enumerate(steps):
            since = min((t for t, name, _ in events if name == step and t >= since), default=None)
            if since is None:
                break
            reached[k] += 1
    return [(k + 1, s, n, n / reached[0] if reached[0] else None) for k, (s, n) in enumerate(zip(steps, reached))]


SCHEMA = "user_id string, event_timestamp long, event_name string, purchase_revenue_in_usd double"


@pytest.mark.parametrize("gap", [0, 1, 30, 90])
def test_sessions(spark, gap):
    rows = made_up_events(gap)
    found = visits.sessions(spark.createDataFrame(rows, SCHEMA).repartition(5), gap).selectExpr(
        "user_id", "unix_micros(session_start)", "unix_micros(session_end)", "events", "purchases", "revenue")
    assert sorted(map(tuple, found.collect())) == sorted(plain_sessions(rows, gap))


@pytest.mark.parametrize("steps", [visits.FUNNEL, ("nothing", "other"), ("other",)])
def test_funnel(spark, steps):
    rows = made_up_events(1)[850:]
    assert sorted(map(tuple, visits.funnel(spark.createDataFrame(rows, SCHEMA), steps).collect())) == plain_funnel(rows, steps)


def test_every_event_belongs_to_a_visit(spark, tables):
    events = visits.user_events(spark, tables)
    assert visits.clickstream_sessions(spark, tables).groupBy().sum("events").first()[0] == events.count()
    users = [r.users for r in visits.clickstream_funnel(spark, tables).orderBy("step").collect()]
    assert users[0] > 0 and users == sorted(users, reverse=True)
