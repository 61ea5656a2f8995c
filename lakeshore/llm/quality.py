"""Text quality by the perplexity of a character n-gram model of trusted documents.

The model is interpolated modified Kneser-Ney of order four.  Counts, continuation
counts and discounts are aggregates and joins over n-grams, spread over the
cluster by n-gram.  For scoring, the finished tables are dealt into shards of
bounded size; every shard is sent to all tasks in turn and scores its part of
each document, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.stored import Scratch, selective, text_hash, without_rows
from lakeshore.sources.tables import read_table

ORDER = 4  # characters of 16 bits each in a LONG
CHARACTERS = 1 << 16
SHARD_ROWS = 4_000_000
BLOCK = 1024  # characters within which a repeated n-gram shows
SHORT = 50  # a text's scores count as if this many characters of its language's median were added
KEPT_BACK = 4  # one in so many trusted documents sets the limits
SPREAD = 4.0  # limits lie this many times as far from the median as the outermost trusted percent
MIDDLE_KNOWN, EDGE_KNOWN = 10, 100  # with so many documents, a language's own median and outermost percent count half
TYPICAL = {"entropy": 0.25, "fresh": -0.04}  # from the median to the outermost percent of ordinary text


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """The text's n-grams, packed, in parts of at most a million; the start is padded with zeros."""
    codes = np.frombuffer(("\0" * (ORDER - 1) + (text or "")).encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(codes) - ORDER + 1, 1 << 20):
        part = (codes[at:at + (1 << 20) + ORDER - 1] & 0xFFFF).astype(np.uint64)
        grams = np.zeros(len(part) - ORDER + 1, np.uint64)
        for i in range(ORDER):
            grams = (grams << np.uint64(16)) | part[i:i + len(grams)]
        yield grams


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, np.int64)
    return grams[first], np.diff(np.r_[first, len(grams)])


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n`` over the column ``text``."""
    def count(batches):
        for batch in batches:
            parts = [p for t in batch.column(0).to_pylist() for p in _grams(t)]
            grams, n = _distinct(np.concatenate(parts) if parts else np.zeros(0, np.uint64))
            yield pa.record_batch([grams.view(np.int64), n.astype(np.int64)], names=["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Discounted probabilities ``(gram, context, p)`` and what is left ``(context, rest)`` for the lower order."""
    seen = counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(x, 1) for x in seen)
    y = n1 / (n1 + 2 * n2)
    cuts = [min(max(d, 0.1), i) for i, d in ((0.9, 1 - 2 * y * n2 / n1), (1.9, 2 - 3 * y * n3 / n2), (2.9, 3 - 4 * y * n4 / n3))]
    cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
    cut_counts = counts.withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn("cut", cut)
    totals = cut_counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
    own = cut_counts.join(totals, "context").select("gram", "context", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"))
    return own, totals.select("context", "rest")


def train(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``kind, gram, value``: log probabilities of the n-grams of order k under kind k,
    and log weights of the lower order after each context under kind -k."""
    counts = {ORDER: scratch.store(f"counts{ORDER}", gram_counts(texts))}
    for order in range(ORDER - 1, 0, -1):  # in how many ways an n-gram is continued to the left
        shorter = F.col("gram").bitwiseAND((1 << 16 * order) - 1).alias("gram")
        counts[order] = scratch.store(f"counts{order}", counts[order + 1].select(shorter).groupBy("gram").agg(F.count(F.lit(1)).alias("n")))
    tables, lower = [], None
    for order in range(1, ORDER + 1):
        own, rest = _discounted(counts[order])
        whole = own.join(rest, "context")
        if lower is None:
            whole = whole.withColumn("lower", F.lit(1.0 / CHARACTERS))
        else:
            shorter = F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1)
            whole = whole.withColumn("short", shorter).join(lower.select(F.col("gram").alias("short"), F.col("p").alias("lower")), "short")
        lower = scratch.store(f"order{order}", whole.select("gram", (F.col("p") + F.col("rest") * F.col("lower")).alias("p")))
        tables += [lower.select(F.lit(order).alias("kind"), "gram", F.log("p").alias("value")),
                   rest.select(F.lit(-order).alias("kind"), F.col("context").alias("gram"), F.log("rest").alias("value"))]
    model = tables[0]
    for table in tables[1:]:
        model = model.unionByName(table)
    return scratch.store("model", model)


class ModelShard:
    """The entries that are needed where the character before the last falls into one shard."""

    def __init__(self, rows: pa.Table):
        kind, gram, value = (rows.column(c).to_numpy() for c in ("kind", "gram", "value"))
        self.tables = {}
        for k in np.unique(kind):
            grams, values = gram[kind == k].view(np.uint64), value[kind == k]
            order = np.argsort(grams)
            self.tables[int(k)] = grams[order], values[order]

    def _look_up(self, kind: int, grams: np.ndarray) -> np.ndarray:
        """The values; NaN for what the model does not know."""
        keys, values = self.tables.get(kind, (np.zeros(0, np.uint64), np.zeros(0)))
        if not len(keys):
            return np.full(len(grams), np.nan)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return np.where(keys[at] == grams, values[at], np.nan)

    def log_probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each n-gram's last character after the others."""
        if order == 0:
            return np.full(len(grams), -np.log(CHARACTERS))
        out = self._look_up(order, grams)
        new = np.flatnonzero(np.isnan(out))
        if len(new):
            weight = np.nan_to_num(self._look_up(-order, grams[new] >> np.uint64(16)), nan=0.0)
            out[new] = weight + self.log_probability(grams[new] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out


def shards(model: DataFrame) -> Iterator[tuple[int, int, ModelShard]]:
    """``(number, count, shard)``; each holds about ``SHARD_ROWS`` entries, however large the model is."""
    count = 1 + model.count() // SHARD_ROWS
    # The last character of a context, and the one before the last of an n-gram.
    before = F.when(F.col("kind") < 0, F.col("gram")).otherwise(F.shiftrightunsigned("gram", 16)).bitwiseAND(0xFFFF)
    for number in range(count):
        every = F.col("kind").isin(1, -1)  # order one has no context
        yield number, count, ModelShard(model.filter(every | (F.pmod(before, F.lit(count)) == number)).toArrow())


def document_scores(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id, text_hash, lang, chars, entropy, fresh`` of every document.

    ``entropy`` is the mean negative log probability of a character, the log of
    the perplexity; ``fresh`` is the share of n-grams that are new within their
    block of text, which is small where words repeat over and over.  Both are
    NULL for an empty or NULL text.
    """
    names = ["doc_id", "text_hash", "lang", "chars", "total", "fresh"]
    parts = []
    for number, count, shard in shards(model):
        sent = docs.sparkSession.sparkContext.broadcast(shard)

        def score(batches, number=number, count=count, sent=sent):
            for batch in batches:
                rows = []
                for text in batch.column("text").to_pylist():
                    chars, total, fresh = 0, 0.0, 0
                    for grams in _grams(text):
                        chars += len(grams)
                        if number == 0:
                            fresh += sum(len(_distinct(grams[i:i + BLOCK])[0]) for i in range(0, len(grams), BLOCK))
                        some, n = _distinct(grams)
                        if count > 1:
                            own = (some >> np.uint64(16)) % np.uint64(CHARACTERS) % np.uint64(count) == number
                            some, n = some[own], n[own]
                        total -= float((sent.value.log_probability(some) * n).sum())
                    rows.append((chars, total, fresh))
                chars, total, fresh = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch([*(batch.column(c) for c in names[:3]), pa.array(chars, pa.int64()),
                                       pa.array(total, pa.float64()), pa.array(fresh, pa.int64())], names=names)

        parts.append(docs.select("doc_id", text_hash().alias("text_hash"), "lang", "text").mapInArrow(
            score, "doc_id long, text_hash long, lang string, chars long, total double, fresh long"))
    scores = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            scores = scores.unionByName(part)
        # Rows that repeat id, text and language score alike: they are added up together and given back as many.
        same = (F.count(F.lit(1)) / len(parts)).cast("int")
        scores = scores.groupBy("doc_id", "text_hash", "lang").agg(
            same.alias("same"), (F.sum("chars") / len(parts) / same).cast("long").alias("chars"),
            (F.sum("total") / same).alias("total"), (F.sum("fresh") / same).cast("long").alias("fresh"))
        scores = scores.withColumn("same", F.explode(F.array_repeat(F.lit(0), F.col("same"))))
    some = F.nullif("chars", F.lit(0))
    return scores.select("doc_id", "text_hash", "lang", "chars", (F.col("total") / some).alias("entropy"), (F.col("fresh") / some).alias("fresh"))


def _trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, kept_back`` of trusted documents; of every language at least one with text is kept back."""
    trusted = labels.filter("quality = 1").select("doc_id").distinct()
    order = F.xxhash64("doc_id")
    first = (docs.filter("text <> ''").select("doc_id", "lang").join(trusted, "doc_id").groupBy("lang")
             .agg(F.min_by("doc_id", order).alias("doc_id")).select("doc_id", F.lit(True).alias("first")).distinct())
    return trusted.join(first, "doc_id", "left").select(
        "doc_id", (F.col("first").isNotNull() | (F.pmod(order, F.lit(KEPT_BACK)) == 0)).alias("kept_back"))


def _with_limits(scores: DataFrame, known: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds ``entropy_middle, entropy_limit, fresh_middle, fresh_limit`` for each row's language.

    The fewer documents of a language are ``known``, the more its median and
    spread are taken from all languages.  Only a higher perplexity is its own from
    the first document on, as the model may know little of the language.
    """
    edges = {"entropy": 0.99, "fresh": 0.01}
    middles = [x for c in edges for x in (F.count(c).alias(f"{c}_n"), F.percentile_approx(c, 0.5, 10_000).alias(f"{c}_middle"))]
    spreads = [(F.percentile_approx(c, edge, 10_000) - F.percentile_approx(c, 0.5, 10_000)).alias(f"{c}_away") for c, edge in edges.items()]
    by_language = scratch.store("languages", known.groupBy("lang").agg(*middles, *spreads))
    overall = known.agg(*middles).first()
    # One document of a language shows no spread.
    spread = by_language.agg(*[((F.coalesce(F.sum(F.col(f"{c}_away") * (F.col(f"{c}_n") - 1)), F.lit(0.0)) + TYPICAL[c] * EDGE_KNOWN)
                                / (F.coalesce(F.sum(F.greatest(F.col(f"{c}_n") - 1, F.lit(0))), F.lit(0)) + EDGE_KNOWN)).alias(c) for c in edges]).first()
    columns, defaults = [], {}
    for c in edges:
        n, own, away = (F.col(f"{c}_{x}") for x in ("n", "middle", "away"))
        every = F.lit(overall[f"{c}_middle"]).cast("double")
        start = F.greatest(own, every) if c == "entropy" else every
        middle = (own * n + start * MIDDLE_KNOWN) / (n + MIDDLE_KNOWN)
        away = (away * n + spread[c] * EDGE_KNOWN) / (n + EDGE_KNOWN)
        columns += [middle.alias(f"{c}_middle"), (middle + SPREAD * away).alias(f"{c}_limit")]
        defaults |= {f"{c}_middle": every, f"{c}_limit": every + SPREAD * spread[c]}
    return scores.join(by_language.select("lang", *columns), "lang", "left").withColumns(
        {c: F.coalesce(c, x) for c, x in defaults.items()})


def judge_quality(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, text_hash, lang, perplexity, perplexity_limit, fresh, fresh_limit, good`` of every document.

    Trusted text are the documents labelled ``quality`` 1.  The model learns from
    most of them, and the others, which it has not seen, set the limits of
    perplexity; all of them set those of fresh n-grams.  A document is poor if
    its perplexity is far above, or its share of fresh n-grams far below, that of
    nearly all trusted documents of its language; languages without trusted
    documents (and NULL) take the limits of all.  An empty text is good, as is
    everything when no document is trusted.
    """
    trusted = scratch.store("trusted", _trusted(docs, labels))
    # Texts of other documents are filtered out before the join shuffles any.
    model = train(docs.select("doc_id", "text").join(selective(trusted.filter("NOT kept_back"), "doc_id"), "doc_id", "left_semi"), scratch)
    scores = scratch.store("scores", document_scores(docs, model))
    known = scratch.store("known", scores.filter("chars > 0").join(trusted, "doc_id").select(
        "lang", F.when(F.col("kept_back"), F.col("entropy")).alias("entropy"), "fresh"))
    placed = _with_limits(scores, known, scratch)
    # Little text says little: short texts are drawn towards the median.
    drawn = {c: (F.col(c) * F.col("chars") + F.col(f"{c}_middle") * SHORT) / (F.col("chars") + SHORT) for c in ("entropy", "fresh")}
    good = (drawn["entropy"] <= F.col("entropy_limit")) & (drawn["fresh"] >= F.col("fresh_limit"))
    return placed.select(
        "doc_id", "text_hash", "lang", F.exp("entropy").alias("perplexity"), F.exp("entropy_limit").alias("perplexity_limit"),
        "fresh", "fresh_limit", F.coalesce(good, F.lit(True)).alias("good"))


def drop_poor(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` without those that ``judge_quality`` finds poor."""
    judged = scratch.store("judged", judge_quality(docs, labels, scratch))
    return without_rows(docs, judged.filter("NOT good").select("doc_id", "text_hash"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity, limits and verdict of every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), Scratch(spark, "quality"))
    return judged.drop("text_hash")
