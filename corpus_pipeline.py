"""Turns raw documents into packed training sequences.

``STAGES`` are applied in order.  Each takes the session, the documents that the
stage before kept and the folder of tables; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import exact_dedup, ngram_join, packing, quality
from lakeshore.llm.stored import Scratch
from lakeshore.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that read unlike trusted text of their language."""
    return quality.drop_poor(docs, read_table(spark, tables_dir, "labels"), Scratch(spark, "keep_good_quality"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs, Scratch(spark, "keep_one_copy"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return ngram_join.drop_similar(docs, Scratch(spark, "keep_one_of_similar"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of at most 2048."""
    return packing.pack_documents(docs, Scratch(spark, "pack_into_sequences"), packing.packing_ranks())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, storing what each one returns."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage{number}", stage(spark, docs, tables_dir))
    return docs
