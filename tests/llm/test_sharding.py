from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from lakeshore.llm import sharding
from lakeshore.llm.stored import Scratch


def test_slots_are_gapless_and_growth_only_moves_rows_to_the_new_shard(spark, odd_documents):
    got = sharding.place_in_shards(odd_documents, [1.0] * 4, Scratch(spark, "test")).collect()
    slots, shard_of = defaultdict(list), {}
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 4)
        assert shard_of.setdefault(r["doc_id"], r["shard"]) == r["shard"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    want = sorted(((r["doc_id"] is None, r["doc_id"] or 0, len((r["text"] or "").encode()) + 1,
                    zlib.crc32((r["text"] or "").encode())) for r in odd_documents.collect()))
    assert want == sorted((r["doc_id"] is None, r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in got)


def test_shares_follow_the_weights(spark):
    counts = dict(spark.range(40_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1, 2, 0, 5]).alias("s"))
                  .count().collect())
    assert set(counts) == {0, 1, 3}
    for shard, share in {0: 1 / 8, 1: 2 / 8, 3: 5 / 8}.items():
        assert abs(counts[shard] / 40_000 - share) < 0.015


def test_no_documents(spark, no_documents):
    assert sharding.place_in_shards(no_documents, [1.0], Scratch(spark, "test")).count() == 0
