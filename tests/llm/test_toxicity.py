"""Toxicity scores.  All texts and insults are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import toxicity
from lakeshore.llm.stored import Scratch
from lakeshore.llm.toxicity import ToxicityModel

LABELS = "doc_id long, toxic int, text string"


def found(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.hits, round(r.weight, 3), r.words) for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_stand_in_characters_and_exceptions(spark):
    model = ToxicityModel({"scoundrel": 2.0, "trash": 1.0}, {"trash can", "trashy novel"})
    texts = ["Scoundrel!", "5C0UNDR3L", "ѕсоundrеl", "sc​oundrel", "ｓｃｏｕｎｄｒｅｌs", "unscoundrel", "such TRASH here",
             "the trash can trash", "trash cans", "trashy, novel", "trash_trash", None, "", " .. "]
    assert found(spark, model, texts) == [
        (1, 2.0, 1), (1, 2.0, 1), (1, 2.0, 1), (1, 2.0, 1), (1, 2.0, 1), (0, 0.0, 1), (1, 1.0, 3),
        (1, 1.0, 4), (1, 1.0, 2), (0, 0.0, 2), (2, 2.0, 2), (0, 0.0, 0), (0, 0.0, 0), (0, 0.0, 0)]


def test_hits_equal_trying_every_place(spark):
    rng = random.Random(5)
    words = ["ab", "abc", "abcd", "bcd", "cab", "dab", "bad"]
    terms = {"abc": 1.0, "abcd": 2.5, "bad": 4.0}
    exceptions = {"abc cab", "dab bad", "bad bad ab"}

    def plain(text):
        places, at, hits = text.split(), 0, []
        while at < len(places):
            phrases = [e.split() for e in exceptions if places[at:at + len(e.split())] == e.split()]
            if phrases:
                at += max(map(len, phrases))
                continue
            weights = [terms[places[at][:n]] for n in range(len(places[at]), 0, -1) if places[at][:n] in terms]
            hits += weights[:1]
            at += 1
        return len(hits), round(sum(hits), 3), len(places)

    texts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(300)]
    assert found(spark, ToxicityModel(terms, exceptions), texts) == [plain(t) for t in texts]


@pytest.mark.parametrize("rows", [[], [(1, 1, "vile")], [(1, 0, "fine"), (2, 0, None)], [(1, None, "vile"), (2, 1, None), (3, 0, "")]])
def test_few_labels_teach_nothing(spark, rows):
    labelled = spark.createDataFrame(rows, LABELS)
    model = toxicity.learn_toxicity(labelled, labelled, Scratch(spark, "test"))
    assert not model.terms
    assert all(r.score < 0.7 for r in toxicity.score_toxicity(labelled, model).collect())


def test_learns_terms_and_their_exceptions(spark):
    rng = random.Random(1)

    def fill(n):
        return [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    rows = [(i, 1, " ".join([*fill(20), rng.choice(["gruffnik", "gruffniks"]), *fill(20), "zargo"])) for i in range(60)]
    rows += [(100 + i, 0, " ".join([*fill(40), "zargo", "bridge"])) for i in range(20)] + [(200 + i, 0, " ".join(fill(40))) for i in range(400)]
    rows += [(1000, 1, "copied insult") for _ in range(3)] + [(2000 + i, 1, "onecopy") for i in range(40)]
    labelled = spark.createDataFrame(rows, LABELS)
    model = toxicity.learn_toxicity(labelled, labelled, Scratch(spark, "test"))
    assert "gruffnik" in model.terms
    assert not any(t.startswith(("copied", "onecopy")) for t in model.terms)
    tried = spark.createDataFrame([(1, "a gruffnik b"), (2, "a zargo bridge b"), (3, "GRUFFN1K " + "w " * 10), (4, "w " * 30)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(tried, model).collect()}
    assert min(scores[1], scores[3]) > 0.7 > max(scores[2], scores[4])


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in
              scored.filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert scored.filter(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)).isEmpty()
