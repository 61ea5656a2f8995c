"""Near-duplicate documents by a Jaccard join on word shingles.

Documents with equal shingle sets form one node.  Shingles are ordered by how
many documents hold them, rarest first; two sets of Jaccard similarity t share
a shingle among the first n - ceil(t * n) + 1 of each, so only these prefixes
are joined.  Length, positional and suffix filters drop candidates before each
remaining pair is verified once, on the whole sets.

A shingle that m nodes share links them to one of them instead of giving all
m * m / 2 pairs.  Once these links are verified, only pairs of nodes that are
still in different components need to be looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components, local_stars
from lakeshore.llm.counters import hashed_counts
from lakeshore.llm.shingles import Shingler
from lakeshore.llm.stored import Scratch, same_row, selective, text_hash, text_or_empty, without_rows
from lakeshore.sources.tables import read_table

PERCENT = 80
PROFILE = 32  # ranges of hash values whose shingle counts the suffix filter compares
LEADERS = 3  # different choices of the node that stands for a shingle
MEMBERS = 8  # of a large component that are compared before the others


def _node(shingles: np.ndarray) -> int:
    """Names a shingle set; sets are told apart by this hash and their size."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        yield batch, batch.column("text").cast(pa.binary()).to_pylist()


def prefix_length(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def document_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, profile`` of every document; the profile
    counts its shingles in each range of hash values."""
    def nodes(batches):
        shingler = Shingler()
        for batch, texts in _texts(batches):
            sets = [(len(s), _node(s), np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=PROFILE).tolist())
                    for s in shingler.sets(texts)]
            sizes, names, profiles = zip(*sets) if sets else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                                   pa.array(names, pa.int64()), pa.array(profiles, pa.list_(pa.int32()))],
                                  names=["doc_id", "text_hash", "n_shingles", "node", "profile"])

    return docs.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
        nodes, "doc_id long, text_hash long, n_shingles long, node long, profile array<int>")


def document_prefixes(docs: DataFrame) -> DataFrame:
    """``shingle, node, n, at`` of the rarest shingles of every document, ``at`` counting from 0."""
    def counted(batches):
        shingler = Shingler()
        for _, texts in _texts(batches):
            yield from shingler.sets(texts)

    frequency = docs.sparkSession.sparkContext.broadcast(hashed_counts(docs.select("text"), counted))

    def prefixes(batches):
        shingler, counts = Shingler(), frequency.value
        mask = np.uint64(len(counts) - 1)
        for _, texts in _texts(batches):
            held, size = [], 0
            for s in shingler.sets(texts):
                if len(s):
                    first = np.argsort(counts[s & mask], kind="stable")[:prefix_length(len(s))]
                    held.append((s[first].view(np.int64), _node(s), len(s)))
                    size += len(first)
                if size > 100_000:
                    yield batch_of(held)
                    held, size = [], 0
            if held:
                yield batch_of(held)

    def batch_of(held):
        lengths = [len(s) for s, _, _ in held]
        return pa.record_batch([np.concatenate([s for s, _, _ in held]), np.repeat([h for _, h, _ in held], lengths),
                                np.repeat(np.array([n for _, _, n in held], np.int32), lengths),
                                np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])],
                               names=["shingle", "node", "n", "at"])

    return docs.select("text").mapInArrow(prefixes, "shingle long, node long, n int, at int")


def node_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, shingles`` of the documents named by ``wanted(doc_id, text_hash)``."""
    wanted = selective(wanted, "text_hash")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.join(wanted, same_row(texts, wanted), "left_semi").select("text")

    def sets(batches):
        shingler = Shingler()
        for _, some in _texts(batches):
            made = list(shingler.sets(some))
            yield pa.record_batch([pa.array([_node(s) for s in made], pa.int64()),
                                   pa.array([s.tobytes() for s in made], pa.binary())], names=["node", "shingles"])

    return texts.mapInArrow(sets, "node long, shingles binary")


def needed_overlap(a: Column, b: Column) -> Column:
    """Shared shingles that two sets of these sizes need, times (100 + PERCENT)."""
    return F.lit(PERCENT) * (a + b)


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``pairs(a, b)`` of nodes whose sets are similar enough.

    ``nodes`` has one row of ``document_nodes`` for each node.
    """
    one, two = (nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("profile").alias(f"profile_{x}"))
                for x in "ab")
    # Suffix filter: sets share at most the smaller count of every range of hash values.
    most = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    close = scratch.store("close", pairs.join(one, "a").join(two, "b")
                          .filter(F.lit(100) * F.least("n_a", "n_b") >= F.lit(PERCENT) * F.greatest("n_a", "n_b"))
                          .filter(most * (100 + PERCENT) >= needed_overlap(F.col("n_a"), F.col("n_b"))).select("a", "b"))
    ends = close.select(F.col("a").alias("node")).unionByName(close.select(F.col("b").alias("node"))).distinct()
    sets = scratch.store("sets", node_sets(docs, nodes.join(ends, "node", "left_semi").select("doc_id", "text_hash")))
    whole = (close.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"))

    def compare(batches):
        last, first = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("a", "b", "set_a", "set_b"))))
            links = []
            for a, b, set_a, set_b in rows:
                if a != last:
                    last, first = a, np.frombuffer(set_a, np.uint64)
                other = np.frombuffer(set_b, np.uint64)
                shared = len(np.intersect1d(first, other, assume_unique=True))
                if 100 * shared >= PERCENT * (len(first) + len(other) - shared):
                    links.append((a, b))
            yield pa.record_batch([pa.array([x for x, _ in links], pa.int64()), pa.array([x for _, x in links], pa.int64())],
                                  names=["a", "b"])

    links = whole.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")
    links = scratch.store("links", links.distinct())
    scratch.drop("sets", "close")
    return links


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _split_shingles(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``shared``, with components, whose shingle nodes of different components hold."""
    placed = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low <> high").select("shingle"))
    return placed.join(split, "shingle").select("shingle", "node", "n", "at", "component").distinct()


def _pairs_of_members(rows: DataFrame) -> DataFrame:
    """Per shingle, pairs of about ``MEMBERS`` nodes of its largest component with one of each other.

    The shingle picks the members, so a node meets others with each shingle it holds.
    """
    order = F.xxhash64("node", "shingle")
    components = rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("k"), F.min_by("node", order).alias("b"))
    hubs = components.groupBy("shingle").agg(F.max("k").alias("k"), F.max_by("component", "k").alias("component"))
    members = rows.join(hubs, ["shingle", "component"]).filter(
        F.pmod(order, F.ceil(F.col("k") / MEMBERS)) == 0).select("shingle", F.col("node").alias("a"))
    others = components.join(hubs.select("shingle", F.col("component").alias("hub")), "shingle").filter("component <> hub")
    return _ordered_pairs(others.join(members, "shingle").select("a", "b"))


def _pairs_across(rows: DataFrame) -> DataFrame:
    """All pairs of different components that share a shingle and pass the filters.

    The filters depend only on a set's size and on the shingle's place in it.  So they
    are tested on pairs of (size, place) groups, and only groups that pass are expanded
    to their nodes: a passage that many otherwise different documents share costs as
    many tests as it has groups, not as many as it has pairs of documents.
    """
    groups = rows.groupBy("shingle", "n", "at").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    x, y = (groups.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("n", "at", "low", "high")]) for side in "ab")
    need = needed_overlap(F.col("n_a"), F.col("n_b"))
    # Positional filter: the shared shingle and those after it must suffice for the overlap.
    # It includes the length filter, as no set has more shingles after a place than in all.
    reach = [(F.col(f"n_{side}") - F.col(f"at_{side}")) * (100 + PERCENT) >= need for side in "ab"]
    once = F.struct("n_a", "at_a") <= F.struct("n_b", "at_b")
    apart = F.least("low_a", "low_b") != F.greatest("high_a", "high_b")
    fit = x.join(y, "shingle").filter(once & apart & reach[0] & reach[1]).select("shingle", "n_a", "at_a", "n_b", "at_b")
    for side in "ab":
        members = rows.select("shingle", F.col("n").alias(f"n_{side}"), F.col("at").alias(f"at_{side}"),
                              F.col("node").alias(side), F.col("component").alias(f"component_{side}"))
        fit = fit.join(members, ["shingle", f"n_{side}", f"at_{side}"])
    return _ordered_pairs(fit.filter("component_a <> component_b").select("a", "b"))


def similar_components(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, first`` of every document.

    Two documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest
    ``doc_id`` reachable over links.  A text without words (or NULL) links with
    nothing.  Rows with a NULL id take part and are never the smallest, unless
    all ids of a component are NULL; then so is ``component_id``.  ``first`` marks the
    row that can stand for its component: smallest id, then smallest ``text_hash``.
    """
    nodes = scratch.store("nodes", document_nodes(docs))
    prefixes = document_prefixes(docs)
    # One of a few node orders, picked by the shingle, decides which node stands for it:
    # so nodes are compared with several others, and mostly with the same ones.
    flip = F.element_at(F.array(*[F.lit(x) for x in (0, -1, 0x5555555555555555, 0x3333333333333333)[:LEADERS]]),
                        (F.pmod(F.col("shingle"), F.lit(LEADERS)) + 1).cast("int"))
    turned = F.col("node").bitwiseXOR(flip)
    shared = (prefixes.withColumn("turned", turned).groupBy("shingle")
              .agg(F.min("turned").alias("least"), F.max("turned").alias("most")).filter("least <> most")
              .select("shingle", F.col("least").bitwiseXOR(flip).alias("leader")))
    shared = scratch.store("shared", prefixes.join(scratch.store("leaders", shared), "shingle"))

    pairs = _ordered_pairs(shared.select(F.col("leader").alias("a"), F.col("node").alias("b")))
    pairs = scratch.store("pairs", pairs)
    scratch.drop("leaders")
    # A document stands for its node; a NULL id does so only if there is no other.
    stands = F.max(F.struct("doc_id", "text_hash")).alias("row")
    single = scratch.store("single", nodes.filter("n_shingles > 0").groupBy("node").agg(
        stands, F.any_value("n_shingles").alias("n_shingles"), F.any_value("profile").alias("profile")).select(
            "node", "row.doc_id", "row.text_hash", "n_shingles", "profile"))
    links, seen = verified(pairs, single, docs, scratch), pairs
    # Where large components still share a shingle, first compare some members of each:
    # most nodes find a link, and the rest of their pairs need no look.  Then take all pairs.
    for step, choose in (("some", _pairs_of_members), ("all", _pairs_across)):
        labels = connected_components(local_stars(links.toDF("u", "v")), scratch)
        rows = scratch.store(f"rows_{step}", _split_shingles(shared, labels))
        more = scratch.store(f"pairs_{step}", choose(rows).join(seen, ["a", "b"], "left_anti"))
        links = links.unionByName(verified(more, single, docs, scratch))
        seen = seen.unionByName(more)
    labels = connected_components(local_stars(links.toDF("u", "v")), scratch)
    scratch.drop("shared")

    placed = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
    rank = [F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text_hash"]
    least = placed.filter("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.min(F.struct(*rank)).alias("first"))
    return placed.join(least, "component", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
        (F.struct(*rank) == F.col("first")).alias("first"))


def drop_similar(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with one document left of each component: the one of the smallest ``doc_id``.

    If several have that id, or none has one, a hash of the text chooses among them.
    Texts without words all stay, and so do rows that repeat both id and text of the one that stays.
    """
    found = scratch.store("found", similar_components(docs, scratch))
    return without_rows(docs, found.filter("n_shingles > 0 AND NOT first").select("doc_id", "text_hash"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its shingle count and its component of near-duplicates."""
    found = similar_components(read_table(spark, tables_dir, "documents"), Scratch(spark, "near_duplicates"))
    return found.select("doc_id", "n_shingles", "component_id")
