from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import quality
from lakeshore.llm.stored import Scratch


def packed(text: str) -> np.ndarray:
    return np.concatenate(list(quality._grams(text)))[-1:]


def test_probabilities_of_all_characters_add_up_to_one(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcde é", [9, 5, 4, 2, 1, 6, 1], k=80)) for _ in range(60)]
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string"), Scratch(spark, "test"))
    (_, _, shard), = quality.shards(model)
    every = np.arange(quality.CHARACTERS, dtype=np.uint64)
    for context in ("abc", "a é", "zza", "zzz", "eee"):
        grams = (packed(context + "\0") & ~np.uint64(0xFFFF)) | every
        assert math.isclose(np.exp(shard.log_probability(grams)).sum(), 1, rel_tol=1e-9)


def test_shards_score_like_one_table(spark, odd_documents, monkeypatch):
    model = quality.train(odd_documents, Scratch(spark, "test"))

    def scores():
        rows = quality.document_scores(odd_documents, model).collect()
        assert len(rows) == odd_documents.count()
        return {(r["doc_id"], r["text_hash"]): (r["chars"], r["entropy"], r["fresh"]) for r in rows}

    whole = scores()
    monkeypatch.setattr(quality, "SHARD_ROWS", 200)
    parts = scores()
    assert whole.keys() == parts.keys()
    for key, (chars, entropy, fresh) in whole.items():
        assert parts[key][0] == chars and parts[key][2] == fresh
        assert (entropy is None) == (parts[key][1] is None) == (chars == 0)
        assert entropy is None or math.isclose(parts[key][1], entropy, rel_tol=1e-9)


def test_held_out_documents_are_told_apart(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    judged = quality.judge_quality(docs, labels.filter(~held_out), Scratch(spark, "test"))
    counts = {(r["quality"], r["good"]): r["count"] for r in
              judged.join(labels.filter(held_out), "doc_id").groupBy("quality", "good").count().collect()}
    good, poor = counts.get((1, False), 0) / (counts[1, True] + 1), counts.get((0, True), 0) / (counts[0, False] + 1)
    assert good <= 0.02 and poor <= 0.2


@pytest.mark.parametrize("trusted", [1, 2, 3])
def test_clean_documents_stay_in_a_language_with_few_labels(spark, tables, trusted):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    german = labels.join(docs.filter("lang = 'de'"), "doc_id", "left_semi")
    few = german.filter("quality = 1").orderBy("doc_id").limit(trusted)
    judged = quality.judge_quality(docs, labels.join(german, "doc_id", "left_anti").unionByName(few), Scratch(spark, "test"))
    counts = {(r["quality"], r["good"]): r["count"] for r in judged.join(german, "doc_id").groupBy("quality", "good").count().collect()}
    assert counts[1, True] > 30 and (1, False) not in counts
    assert counts.get((0, True), 0) <= 0.2 * counts[0, False]


def test_odd_rows_and_no_trusted_text(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(i, 1, None) for i in range(20, 40)] + [(None, 1, 0), (21, 1, 1), (22, None, 1)], none.schema)
    assert quality.judge_quality(odd_documents, none, Scratch(spark, "test")).filter("NOT good").count() == 0
    judged = quality.judge_quality(odd_documents, some, Scratch(spark, "test"))
    assert judged.count() == odd_documents.count()
    left = quality.drop_poor(odd_documents, some, Scratch(spark, "test"))
    assert left.columns == odd_documents.columns and left.count() == judged.filter("good").count()
    assert quality.judge_quality(no_documents, some, Scratch(spark, "test")).count() == 0
