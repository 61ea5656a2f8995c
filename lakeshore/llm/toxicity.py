"""Toxicity of documents by a weighted lexicon.

Labelled documents teach the lexicon: beginnings of words that are much more
frequent in toxic texts, each with its log odds, and longer words and phrases
around them that clean texts use as well, the exceptions.  Texts are folded
first, so that letters of other scripts and digits that stand for Latin letters
change nothing.  An Aho-Corasick automaton finds all terms of a text in one pass,
and the longest match wins, so an exception hides the term inside it.  The sum of
the matches' weights, set against the number of words, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch, text_hash
from lakeshore.sources.tables import read_table

# Letters that look like Latin ones, in the order of the Latin letters below them.
LOOKALIKE_LETTERS = "аɑαьсԁеɡһіїјӏոоοрԛѕυνѵԝхуγ"
LATIN_LETTERS = "aaabcdeghiijlnoopqsuvvwxyy"
# Digits and signs read as letters; one digit stands for both i and l, so l is read as i throughout.
SUBSTITUTES = "013457@$l"
READ_AS = "oieastasi"
INVISIBLE = "­​‌‍⁠﻿"

SHORTEST, LONGEST = 3, 12  # characters of a term
MOST_LABELLED = 50_000  # documents of either label that teach the lexicon
MOST_TERMS = 20_000
SURE = 12.0  # least log-likelihood ratio of a term, doubled
COVERS = 0.8  # share of a term's toxic texts in which a longer term replaces it
TOXIC_FROM = 0.7

_FOLD = str.maketrans(LOOKALIKE_LETTERS + SUBSTITUTES, LATIN_LETTERS + READ_AS, INVISIBLE)
_BETWEEN_WORDS = re.compile(r"[\W_]+")
_GAP = "  "  # two spaces, so that a phrase can end with one and the next term begin with the other


def folded(text: str | None) -> str:
    """The words of ``text`` in lower case, stand-in characters undone, with a gap before and after each."""
    plain = unicodedata.normalize("NFKC", text or "").lower().translate(_FOLD)
    return _BETWEEN_WORDS.sub(_GAP, f" {plain} ")


@dataclass
class ToxicityModel:
    """Weights of word beginnings, exception phrases, and how hits and length make a score.

    Terms and phrases of any spelling may be given; they are folded like the texts.
    """

    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    start: float = -2.0
    per_weight: float = 3.0
    per_length: float = -0.8

    def automaton(self) -> ahocorasick.Automaton:
        """Finds a term at the start of a word and an exception from the start to the end of words."""
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(folded(term)[1:-2], weight)
        for phrase in self.exceptions:
            found.add_word(folded(phrase)[1:-1], 0.0)
        found.make_automaton()
        return found

    def score(self, weight: float, words: int) -> float:
        """From 0 to 1, for the sum of the hits' weights in a text of so many words."""
        at = self.start + self.per_weight * math.log1p(weight) + self.per_length * math.log1p(words)
        return 1 / (1 + math.exp(-max(min(at, 500.0), -500.0)))


def _hits(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, float]]:
    """Where the longest matches in a folded text end, and their weights, exceptions left out."""
    return (hit for hit in automaton.iter_long(text) if hit[1]) if len(automaton) else iter(())


def _word_count(text: str) -> int:
    return max(text.count(_GAP) - 1, 0)


def _beginnings(text: str, _: object) -> set[str]:
    return {w[:n] for w in set(text.split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _surroundings(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The word of every hit, alone and with the word before or after it."""
    around = set()
    for end, _ in _hits(text, automaton):
        start = text.rfind(_GAP, 0, end) + 2
        stop = text.find(_GAP, end)
        word = text[start:stop]
        around |= {word, text[text.rfind(_GAP, 0, max(start - 2, 0)) + 2:stop].strip(),
                   text[start:text.find(_GAP, stop + 2) if stop + 2 < len(text) else stop].strip()}
    return around


def _document_counts(texts: DataFrame, features: Callable[[str, object], set[str]], model: ToxicityModel | None = None) -> DataFrame:
    """``feature, toxic, clean``: in how many texts of either label each feature occurs."""
    def count(batches):
        automaton = model.automaton() if model else None
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(features(folded(text), automaton))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([seen[k][x] for x in names], pa.int64()) for k in (1, 0))],
                                  names=["feature", "toxic", "clean"])

    return (texts.select("text", F.col("toxic").cast("int")).mapInArrow(count, "feature string, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _log_odds(toxic_texts: int, clean_texts: int) -> Column:
    return (F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("clean") + 0.5) / (clean_texts + 1)))


def _without_variants(found: Iterable[tuple[str, int, float]]) -> dict[str, float]:
    """Weights of those ``(term, toxic texts, weight)`` that add something.

    A term goes if a longer one covers most of its toxic texts and weighs as much,
    or if one of its own beginnings that stays weighs about as much.
    """
    terms = {term: (toxic, weight) for term, toxic, weight in found}
    covered = {t[:n] for t, (toxic, weight) in terms.items() for n in range(SHORTEST, len(t))
               if t[:n] in terms and toxic >= COVERS * terms[t[:n]][0] and weight >= terms[t[:n]][1]}
    kept: dict[str, float] = {}
    for term in sorted(terms.keys() - covered):  # beginnings sort before what continues them
        weight = terms[term][1]
        if all(kept.get(term[:n], 0.0) < weight - 0.5 for n in range(SHORTEST, len(term))):
            kept[term] = weight
    return kept


def learn_toxicity(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> ToxicityModel:
    """A model from the rows of ``labels(doc_id, toxic)``, of which at most ``MOST_LABELLED`` of
    either label are used, chosen by a hash of their ids.

    Equal texts count once.  Rows with a NULL label teach nothing.  Without texts of
    both labels the lexicon is empty.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED) for label in (0, 1)]
    chosen = scratch.store("chosen", chosen[0].unionByName(chosen[1]))
    # The chosen ids are bounded, so the texts stay where they are.
    named = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    single = scratch.store("single", named.join(F.broadcast(chosen), "doc_id").groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")))
    texts = scratch.store("texts", named.join(F.broadcast(single), ["doc_id", "text_hash"]).dropDuplicates(["text_hash"]))
    toxic, clean = texts.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not clean:
        return ToxicityModel({})

    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    evidence = 2 * sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (share * n))).otherwise(0.0) for c, n in (("toxic", toxic), ("clean", clean)))
    terms = (_document_counts(texts, _beginnings).withColumn("weight", _log_odds(toxic, clean)).withColumn("evidence", evidence)
             .filter((F.col("weight") > 1) & (F.col("toxic") > 1) & (F.col("evidence") > SURE))
             .orderBy(F.desc("evidence"), "feature").limit(MOST_TERMS))
    model = ToxicityModel(_without_variants((r.feature, r.toxic, r.weight) for r in terms.collect()))
    around = (_document_counts(texts, _surroundings, model).filter((_log_odds(toxic, clean) <= 0) & (F.col("clean") > 2))
              .orderBy(F.desc("clean"), "feature").limit(MOST_TERMS))
    model.exceptions = {r.feature for r in around.collect()}
    return _fitted(model, texts)


def _fitted(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """``model`` with the coefficients of a logistic regression of the labels, by Newton's method."""
    rows = _weighed(texts.select("toxic", "text"), model, "toxic int").groupBy(
        "toxic", F.round("weight", 1).alias("weight"), F.round(F.log1p("words"), 1).alias("length")).count().toArrow()
    toxic, weight, length, n = (rows.column(c).to_numpy().astype(float) for c in ("toxic", "weight", "length", "count"))
    x = np.stack([np.ones(len(n)), np.log1p(weight), length], axis=1)
    prior, steady = np.array([model.start, model.per_weight, model.per_length]), np.diag([0.5, 0.5, 0.5])
    b = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (n * (toxic - p)) - steady @ (b - prior)
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + steady, slope)
        b = b + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    model.start, model.per_weight, model.per_length = (float(v) for v in b)
    return model


def _weighed(docs: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    """The first column of ``docs`` with ``words, hits, weight, score`` of its column ``text``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    name = key.split()[0]

    def weigh(batches):
        automaton = sent.value.automaton()
        for batch in batches:
            words, hits, weights, scores = [], [], [], []
            for text in batch.column("text").to_pylist():
                text = folded(text)
                found = [w for _, w in _hits(text, automaton)]
                words.append(_word_count(text))
                hits.append(len(found))
                weights.append(sum(found))
                scores.append(sent.value.score(weights[-1], words[-1]))
            yield pa.record_batch([batch.column(0), pa.array(words, pa.int64()), pa.array(hits, pa.int64()),
                                   pa.array(weights, pa.float64()), pa.array(scores, pa.float64())],
                                  names=[name, "words", "hits", "weight", "score"])

    return docs.mapInArrow(weigh, f"{key}, words long, hits long, weight double, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, words, hits, weight, score`` of every row; NULL and empty texts have no words and a low score."""
    return _weighed(docs.select("doc_id", "text"), model, "doc_id long")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from two thirds of the labels.

    ``held_out`` marks the documents whose labels are left for measuring: those
    where the CRC-32 of the id in decimal leaves 1 when divided by 3.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, known, Scratch(spark, "toxicity")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "words", "hits")
