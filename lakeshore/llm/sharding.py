"""Weighted rendezvous hashing of documents into shards.

Each shard draws a number from the document's key and its own number; the
smallest draw, divided by the shard's weight, takes the document.  A new shard
changes no other draw, so it only takes documents into itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.numbering import number_within
from lakeshore.llm.stored import Scratch, text_or_empty
from lakeshore.sources.tables import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that takes ``key``; shares follow the weights.

    A shard of weight 0 takes nothing.  NULL is a key like any other.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def place_in_shards(docs: DataFrame, weights: Sequence[float], scratch: Scratch) -> DataFrame:
    """Every document with its shard and its slot there (0, 1, ... without gaps).

    ``size`` is the text's length in UTF-8 bytes plus 1, ``text_crc32`` its
    checksum; a NULL text has no bytes.  ``grown_shard`` is the shard after one
    more of the first shard's weight joins.  Rows that repeat an id share its shard.
    """
    key = F.col("doc_id")
    placed = scratch.store("placed", docs.select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, weights[0]]).alias("grown_shard")))
    return number_within(placed, ["shard"], ["doc_id", "size", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents spread over 16 equal shards by ``doc_id``."""
    return place_in_shards(read_table(spark, tables_dir, "documents"), [1.0] * 16, Scratch(spark, "document_shards"))
