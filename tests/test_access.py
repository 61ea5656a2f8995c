"""Access reviews against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans import access


def plain_grants(events):
    latest = {}
    for e in sorted(events, key=lambda e: (e.event_time, e.grant_id)):
        latest[e.principal, e.privilege, e.object_name] = e
    return {k: e.event_time for k, e in latest.items() if e.action == "GRANT"}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_usage_of_grants(spark, request, folder):
    folder = request.getfixturevalue(folder)
    events, members, log = (spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("grant_events", "group_members", "audit_log"))
    groups = {(m.group_name, m.member) for m in members}
    log = [(e.user_identity.email, (e.request_params or {}).get("full_name_arg"), e.event_time) for e in log if e.succeeded and e.user_identity]
    expected = set()
    for (principal, privilege, name), since in plain_grants(events).items():
        uses = [(who, t) for who, on, t in log if on and who and t >= since and (on == name or on.startswith(name + "."))
                and (who == principal or (principal, who) in groups)]
        expected.add((principal, privilege, name, since, len({w for w, _ in uses}), max((t for _, t in uses), default=None)))
    found = access.grant_usage_review(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(r.users for r in found)


def test_reading_takes_three_privileges(spark):
    # Made-up grants: (action, principal, privilege, object); "staff" has Ann twice and Bob.
    steps = [("GRANT", "staff", "USE CATALOG", "c"), ("GRANT", "staff", "USE SCHEMA", "c.s"), ("GRANT", "ann", "SELECT", "c.s.t"),
             ("GRANT", "bob", "SELECT", "c.s"), ("REVOKE", "bob", "SELECT", "c.s"), ("GRANT", "cat", "SELECT", "c"),
             ("GRANT", "dan", "ALL PRIVILEGES", "c"), ("GRANT", "eve", "ALL PRIVILEGES", "c.s.t"),
             ("GRANT", "fay", "SELECT", "c.s"), ("REVOKE", "fay", "SELECT", "c.s"), ("GRANT", "fay", "SELECT", "c.s")]
    day = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(i, day, *s) for i, s in enumerate(steps)],
                                   "grant_id long, event_time timestamp, action string, principal string, privilege string, object_name string")
    members = spark.createDataFrame([("staff", "ann"), ("staff", "ann"), ("staff", "bob"), ("staff", "fay")], "group_name string, member string")
    tables = spark.createDataFrame([("c.s.t",), ("c.s.u",), ("c.r.t",)], "object string")
    found = access.readable_tables(access.grants_in_force(events), members, tables).collect()
    assert {(r.principal, r.object) for r in found if r.can_read} == {
        ("ann", "c.s.t"), ("dan", "c.s.t"), ("dan", "c.s.u"), ("dan", "c.r.t"), ("fay", "c.s.t"), ("fay", "c.s.u")}
    assert {r.object for r in found if r.principal == "cat" and r.has_select} == {"c.s.t", "c.s.u", "c.r.t"}
    assert len({(r.principal, r.object) for r in found}) == len(found)


def test_effective_privileges_name_everyone_with_a_grant(spark, tables):
    found = access.effective_privileges(spark, tables)
    grants = plain_grants(spark.read.parquet(f"{tables}/grant_events.parquet").collect())
    direct = {(p, o) for p, privilege, o in grants if privilege in ("SELECT", "ALL PRIVILEGES") and o.count(".") == 2}
    assert direct <= {(r.principal, r.object) for r in found.filter("has_select").collect()}


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(access, "MEMBERS_AT_ONCE", 10)
    # Made-up grants and people.
    grants = spark.createDataFrame([("staff", "ALL PRIVILEGES", "c"), ("few", "SELECT", "c.s")], "principal string, privilege string, object_name string")
    people = [("staff", f"p{i}") for i in range(200)] + [("few", "p1"), ("few", "q")]
    members = spark.createDataFrame(people, "group_name string, member string")
    holders, given = access._in_parts(members.toDF("principal", "person"), grants)
    pairs = holders.join(given, ["principal", "part"])
    assert sorted((r.principal, r.person) for r in pairs.collect()) == sorted(people)
    assert max(r["count"] for r in holders.groupBy("principal", "part").count().collect()) <= 30
    found = access.readable_tables(grants, members, spark.createDataFrame([("c.s.t",), ("c.r.t",)], "object string")).collect()
    assert {(r.principal, r.object) for r in found if r.can_read} == {(p, o) for g, p in [*people, ("", "staff")] if g != "few" for o in ("c.s.t", "c.r.t")}
    assert {(r.principal, r.has_select) for r in found if r.principal in ("q", "few")} == {("q", True), ("few", True)}
    assert len(found) == 2 * 201 + 2
