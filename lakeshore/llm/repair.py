"""Repair of conversations whose turns are missing, doubled, cut off or in the wrong role.

A sound conversation is empty or alternates user and assistant, from a user to an
assistant, after at most one system turn.  The cheapest edits that make one are a
shortest path through a lattice: a node is a turn together with the role that may
follow, an arc an edit with a whole-number cost.  An auction finds it: each node
has a price, and a path is extended along an arc that costs no more than the
prices differ, or shortened where there is none and the price goes up.  When all
prices stand still, exactly the arcs of cheapest paths are tight, so the first
in alphabetical order is read off by following tight arcs.

Only a few bytes of every turn are brought together per conversation; texts are
joined to the planned turns and read in order, one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # keeping a turn costs nothing; a kept or re-roled turn that is cut off costs extra
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States: nothing yet, after a system, a user and an assistant turn.  What may follow each, by initial.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
PAIRS = {"su", "ua", "au"}
UNUSABLE = "x"  # blank or repeated: has to go


def _arcs(turn: tuple[str, bool] | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """``(edit, cost, turns passed, next state)`` at a turn ``(initial, cut off)``, or after the last one (None)."""
    (reply, after), = ((r, s) for r, s in NEXT[state].items() if r != "s")
    if turn is not None:
        initial, cut_off = turn
        yield "D", DELETE, 1, state
        if initial != UNUSABLE:
            extra = CUT_OFF * cut_off
            if initial in NEXT[state] or not initial:
                yield "K", extra, 1, NEXT[state].get(initial, state)
            yield "R", REROLE + extra, 1, after
    yield "I", INSERT, 0, after


def cheapest_edits(turns: tuple[tuple[str, bool], ...]) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest edits, the least in ASCII order."""
    last = len(turns)
    arcs = [[list(_arcs(turn, state)) for state in range(len(NEXT))] for turn in (*turns, None)]
    prices: list[list[int]] = [[] for _ in range(last + 1)]
    settled = {(last, state) for state in ENDS}
    for at in range(last, -1, -1):
        # No arc gains more than it costs from here, as costs are not negative.
        prices[at] = [min(prices[at + 1]) if at < last else 0] * len(NEXT)
        for state in range(len(NEXT)):
            path = [(at, state)]
            while path[-1] not in settled:
                i, s = path[-1]
                best, step = min((cost + prices[i + passed][after], (i + passed, after)) for _, cost, passed, after in arcs[i][s])
                if prices[i][s] < best:
                    prices[i][s] = best
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(step)
            settled.update(path)
    edits, i, s = [], 0, 0
    while i < last or s not in ENDS:
        edit, _, passed, after = min(a for a in arcs[i][s] if prices[i][s] == a[1] + prices[i + a[2]][a[3]])
        edits.append(edit)
        i, s = i + passed, after
    return prices[0][0], "".join(edits)


_edits_of_short = lru_cache(maxsize=100_000)(cheapest_edits)
SHORT = 32

_PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<place: int, role: string, key: binary>>")


_PLAN_TYPES = pa.schema([*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
                         ("repaired", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string()), ("key", pa.binary())])))])


def _plan(turns: list[dict]) -> dict:
    """Faults and edits of one conversation, its turns in order."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    seen: set[bytes] = set()
    codes = []
    for turn in turns:
        fault = "blank" if turn["blank"] else "duplicate" if turn["key"] in seen else "truncated" if turn["cut_off"] else None
        seen.add(turn["key"])
        if fault:
            faults[fault] += 1
        initial = UNUSABLE if fault in ("blank", "duplicate") else turn["role"][:1]
        codes.append((initial if initial in ("s", "u", "a", "", UNUSABLE) else "?", fault == "truncated"))
    cost, audit = (_edits_of_short if len(codes) <= SHORT else cheapest_edits)(tuple(codes))
    repaired, state, at = [], 0, 0
    for edit in audit:
        role, key = None, None
        if edit != "I":
            turn, (initial, _) = turns[at], codes[at]
            at += 1
        if edit == "K":
            role, key, state = turn["role"], turn["key"], NEXT[state].get(initial, state)
        elif edit in "RI":
            role = "assistant" if state == 2 else "user"
            key, state = turn["key"] if edit == "R" else None, 3 if state == 2 else 2
        if role is not None:
            repaired.append({"place": len(repaired), "role": role, "key": key})
    numbers = {t["turn"] for t in turns} - {None}
    initials = [t["role"][:1] for t in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
            "illegal": sum(a + b not in PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": repaired}


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _keyed(conversations: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, _text())))
    return conversations.select("conv_id", "turn", role.alias("role"), _text().alias("text"), key.alias("key"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conv_id, turn, role, text``.

    Turns are read by ``turn`` (NULLs first), then role and text; a NULL role or text
    counts as empty.  ``gaps`` counts missing turn numbers, ``blank``, ``duplicate``
    and ``truncated`` the turns by their first fault, and ``illegal`` the neighbours whose
    roles may not follow each other.  ``repaired`` lists the turns of the repaired
    conversation; ``key`` is NULL for an inserted one.
    """
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    turn = F.struct("turn", "role", F.left("text", F.lit(32)).alias("start"), "key", (said == "").alias("blank"),
                    (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("cut_off"))
    narrow = _keyed(conversations).select("conv_id", turn.alias("turn"))
    together = narrow.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def plan(batches):
        for batch in batches:
            rows = [_plan(turns) for turns in batch.column("turns").to_pylist()]
            made = pa.Table.from_pylist(rows, _PLAN_TYPES)
            yield from made.add_column(0, "conv_id", pa.array(batch.column("conv_id"))).combine_chunks().to_batches()

    return together.mapInArrow(plan, _PLANS)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, turns numbered from 0."""
    planned = plans.select("conv_id", F.inline("repaired"))
    texts = _keyed(conversations).select("conv_id", "key", "text").dropDuplicates(["conv_id", "key"])
    return planned.join(texts, ["conv_id", "key"], "left").select("conv_id", F.col("place").alias("turn"), "role", _text().alias("text"))


def conversation_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of every conversation in order, joined by line breaks.

    A conversation passes through one task turn by turn and is never held there whole.
    """
    def digest(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame, every: DataFrame, scratch: Scratch) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns, for each ``conv_id`` of ``every``.

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    plans = scratch.store("plans", plan_repairs(conversations))
    hashes = conversation_hashes(repaired_turns(conversations, plans)).withColumnRenamed("sha256", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = every.select("conv_id").distinct().join(plans.drop("repaired"), "conv_id", "left").join(hashes, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
