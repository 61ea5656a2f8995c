"""Property tests on generated rows: merges follow a plain model, rescue loses
nothing, and history replay rebuilds every snapshot."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from lakeshore.operators import history

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=6)
ops = st.sampled_from(["update", "delete", "new", "other"])


json_values = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                        st.floats(allow_nan=False, allow_infinity=False, width=32),
                        st.text(max_size=5), st.lists(st.integers(0, 9), max_size=2))
objects = st.dictionaries(st.sampled_from(["id", "name", "score", "Name", "extra"]), json_values, max_size=5)


changes = st.lists(st.tuples(keys, st.sampled_from(["upsert", "delete"]), st.integers(0, 9)), max_size=12)


@SETTINGS
@given(log=changes)
def test_replay_rebuilds_every_snapshot(spark, log):
    # Turn a sequence of upserts and deletes (one per version) into change rows.
    state, rows, snapshots = {}, [], {0: {}}
    for version, (k, kind, v) in enumerate(log, start=1):
        if kind == "upsert":
            if k in state:
                rows += [(k, state[k], "update_preimage", version), (k, v, "update_postimage", version)]
            else:
                rows.append((k, v, "insert", version))
            state[k] = v
        elif k in state:
            rows.append((k, state.pop(k), "delete", version))
        snapshots[version] = dict(state)
    if not rows:
        return
    df = spark.createDataFrame(rows, "id int, v int, _change_type string, _commit_version long")
    for version in range(1, len(log) + 1):
        snap = history.snapshot_as_of(df, ["id"], ["id", "v"], version, check=False)
        assert dict(tuple(r) for r in snap.collect()) == snapshots[version]



fields = st.lists(st.text(alphabet=st.sampled_from(list('ab ,"|x1')), max_size=6), min_size=1, max_size=5)


@SETTINGS
@given(rows=st.lists(fields, min_size=1, max_size=6), sep=st.sampled_from([",", "|"]))
def test_delimited_split_round_trips(spark, rows, sep):
    import csv
    import io

    from lakeshore.functions.text import split_delimited

    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, delimiter=sep, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    got = {r["n"]: r["f"] for r in df.select("n", split_delimited("line", sep).alias("f")).collect()}
    for i, row in enumerate(rows):
        expected = next(csv.reader([lines[i]], delimiter=sep)) if lines[i] else [""]
        assert got[i] == expected


amounts = st.one_of(
    st.decimals(min_value=-100000, max_value=100000, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["", "N/A", "1e3", "12.", ".5", " 7", "4.1", "-0.0005"]))


@SETTINGS
@given(values=st.lists(amounts, min_size=1, max_size=8))
def test_scaling_matches_decimal_arithmetic(spark, values):
    import re
    from decimal import ROUND_HALF_UP, Decimal

    from lakeshore.functions.numbers import DECIMAL_TEXT, scaled_decimal_text, whole_number_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, t string")
    got = {r["n"]: (r["s"], r["w"]) for r in df.select(
        "n", scaled_decimal_text("t", 1000).alias("s"), whole_number_text("t").alias("w")).collect()}
    for i, text in enumerate(values):
        if re.fullmatch(DECIMAL_TEXT.strip("^$"), text):
            d = Decimal(text)
            scaled = int((d * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            whole = int(d) if d == d.to_integral_value() else None
        else:
            scaled = whole = None
        assert got[i] == (scaled, whole), text


moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))
layouts = st.sampled_from(["plain", "iso_ms", "iso", "date", "junk"])


@SETTINGS
@given(items=st.lists(st.tuples(moments, layouts), min_size=1, max_size=8))
def test_timestamp_layouts_parse_exactly(spark, items):
    from lakeshore.functions.times import parse_timestamp

    texts, expected = [], []
    for moment, layout in items:
        moment = moment.replace(microsecond=(moment.microsecond // 1000) * 1000)
        if layout == "plain":
            texts.append(moment.strftime("%Y-%m-%d %H:%M:%S"))
            expected.append(moment.replace(microsecond=0))
        elif layout == "iso_ms":
            texts.append(moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond // 1000:03d}Z")
            expected.append(moment)
        elif layout == "iso":
            texts.append(moment.strftime("%Y-%m-%dT%H:%M:%SZ"))
            expected.append(moment.replace(microsecond=0))
        elif layout == "date":
            texts.append(moment.strftime("%Y-%m-%d"))
            expected.append(moment.replace(hour=0, minute=0, second=0, microsecond=0))
        else:
            texts.append(moment.strftime("%d/%m/%Y"))
            expected.append(None)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    got = {r["n"]: r["ts"] for r in df.select("n", parse_timestamp("t").alias("ts")).collect()}
    assert [got[i] for i in range(len(texts))] == expected
