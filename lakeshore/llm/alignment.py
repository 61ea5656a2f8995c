"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  The token ends of both together cut them
into stretches; every stretch is the overlap of one token on either side, so these are
all overlapping pairs.  Equal token ends cut the sequences into groups that hold the
same text.

How often a pair of ids is linked is counted over all documents.  Links are stored
in chunks of a few megabytes of text, each with one entry per distinct pair, so that
only these entries are shuffled to the counts, not every link.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.byte_pairs import PATTERN, read_ranks
from lakeshore.llm.stored import Scratch
from lakeshore.llm.tokens import PieceEncoder, tokenizer_file
from lakeshore.sources.tables import read_table

BLOCK_BYTES = 1 << 20  # of text that is aligned at once
CHUNK_BYTES = 1 << 23  # of text that shares one list of pairs; a longer document has its own
RIGHT_BITS = 32  # a pair is one number, the left id above the right one


@dataclass
class Side:
    """A tokenizer: ids of texts that begin with a space, and the bytes of every id."""

    encode: Callable[[list[str]], list[np.ndarray]]
    entries: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(e) for e in self.entries], np.int64)
        self._spelling = pa.array(self.entries, pa.large_binary())

    def covers(self, ids: list[np.ndarray], texts: list[str]) -> list[bool]:
        """Whether each text has tokens and they give it back byte for byte."""
        spelled = _joined(self._spelling, np.concatenate(ids), [len(i) for i in ids])
        return [len(i) > 0 and s.as_py() == t.encode() for i, s, t in zip(ids, spelled, texts, strict=True)]


def rank_side(ranks: dict[bytes, int]) -> Side:
    """Byte-level pairs by rank."""
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = PieceEncoder(lambda pieces: [array("I", library.encode_ordinary(p)).tobytes() for p in pieces])
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, rank in ranks.items():
        entries[rank] = entry
    return Side(lambda texts: [np.frombuffer(ids, "<u4") for ids in encoder.texts(texts)], entries)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which puts the first space before the text itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    entries = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
               for i in range(library.get_piece_size())]
    return Side(lambda texts: library.encode_as_numpy([t[1:] for t in texts], num_threads=1), entries)


def _joined(entries: pa.Array, chosen: np.ndarray, counts: list[int]) -> pa.Array:
    """The ``chosen`` entries without gaps: first ``counts[0]`` of them, then the next ``counts[1]``, and so on."""
    lists = pa.LargeListArray.from_arrays(np.cumsum([0, *counts]), entries.take(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar(b"", entries.type))


class Block:
    """Links and groups of a few documents, from their ids on either side."""

    def __init__(self, left: list[np.ndarray], right: list[np.ndarray], sides: tuple[Side, Side]):
        a, b = (np.concatenate(ids).astype(np.int64) for ids in (left, right))
        ends = [np.cumsum(side.lengths[ids]) for side, ids in zip(sides, (a, b))]
        marks = np.zeros((2, ends[0][-1] + 1 if len(a) else 0), bool)
        for side, at in zip(marks, ends):
            side[at] = True
        # Of every stretch: whether it ends a token of either side, and how many have ended by then.
        ends_a, ends_b = marks[:, np.flatnonzero(marks[0] | marks[1])]
        done_a, done_b = np.cumsum(ends_a), np.cumsum(ends_b)
        self.pairs = a[done_a - ends_a] << RIGHT_BITS | b[done_b - ends_b]

        closing = ends_a & ends_b
        group = np.cumsum(closing) - closing
        bounds = np.append(0, np.flatnonzero(ends_a) + 1)[np.cumsum([0, *(len(ids) for ids in left)])]
        self.links = np.diff(bounds)
        self.groups = np.diff(np.append(0, group + closing)[bounds])
        # Every id has two written forms per side: followed by a comma, or by what closes its part of a group.
        forms = np.concatenate([2 * a + closing[ends_a], 2 * (b + len(sides[0].entries)) + closing[ends_b]])
        self._forms = forms[np.argsort(np.concatenate([2 * group[ends_a], 2 * group[ends_b] + 1]), kind="stable")]
        self._counts = [len(x) + len(y) for x, y in zip(left, right)]

    def written(self, forms: pa.Array) -> list[bytes]:
        """The groups of every document as ``a1,a2|b1;a3|b2,b3``."""
        return [groups.as_py()[:-1] for groups in _joined(forms, self._forms, self._counts)]


def _written_forms(sides: tuple[Side, Side]) -> pa.Array:
    return pa.array([f"{i}{end}".encode() for side, close in zip(sides, "|;") for i in range(len(side.entries)) for end in (",", close)],
                    pa.large_binary())


def _numbered(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, the place of every pair among them, and how often each occurs."""
    coded = pa.array(pairs).dictionary_encode()
    distinct, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(distinct)
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return distinct[order], places[codes], np.bincount(codes, minlength=len(order))[order]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed, one byte of every number after the other."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _slices(sizes: list[int], most: int) -> Iterator[slice]:
    """Neighbours that are together at most ``most`` long, or alone."""
    start, total = 0, 0
    for at, size in enumerate(sizes):
        if at > start and total + size > most:
            yield slice(start, at)
            start, total = at, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def aligned_documents(docs: DataFrame, sides: Callable[[], tuple[Side, Side]], keep_groups: bool = False,
                      chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokens, groups and links of every row of ``docs``, in chunks.

    ``n_a, n_b, n_groups, n_links`` count them; ``groups_sha256`` is the digest of the
    written groups, which are returned as ``groups`` only if asked for.  A text that is
    NULL or empty, or that a tokenizer does not give back byte for byte, has no tokens
    and an empty digest.  ``links`` refers to the chunk's list of distinct ``pairs``,
    which the first row of a chunk carries.
    """
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def align(batches):
        both = sides()
        forms = _written_forms(both)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [f" {t}" if t else "" for t in batch.column("text").to_pylist()]
            for part in _slices([len(t) for t in texts], chunk_bytes):
                rows, pairs, sizes = [], [], []
                some = texts[part]
                for block in _slices([len(t) for t in some], min(BLOCK_BYTES, chunk_bytes)):
                    tokens = [side.encode(some[block]) for side in both]
                    for at, covered in enumerate(zip(*(side.covers(ids, some[block]) for side, ids in zip(both, tokens)))):
                        if not all(covered):
                            tokens[0][at] = tokens[1][at] = np.zeros(0, np.uint32)
                    found = Block(*tokens, both)
                    pairs.append(found.pairs)
                    sizes += found.links.tolist()
                    for a, b, n_groups, n_links, groups in zip(*tokens, found.groups.tolist(), found.links.tolist(), found.written(forms)):
                        rows.append({"n_a": len(a), "n_b": len(b), "n_groups": n_groups, "n_links": n_links,
                                     "groups_sha256": hashlib.sha256(groups).hexdigest() if groups else "", "groups": groups})
                distinct, inverse, n = _numbered(np.concatenate(pairs))
                for row, doc_id, links in zip(rows, ids[part], np.split(inverse, np.cumsum(sizes)[:-1]), strict=True):
                    row |= {"doc_id": doc_id, "chunk": chunk, "links": _packed(links)}
                table = pa.Table.from_pylist(rows, types.remove(types.get_field_index("pairs")))
                lists = pa.ListArray.from_arrays(pa.array([0, *[len(distinct)] * len(rows)], pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(distinct), pa.array(n.astype(np.int64))], ["pair", "n"]))
                yield from table.append_column("pairs", lists).to_batches()
                chunk += 1

    types = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in counts), ("groups_sha256", pa.string()),
                       *[("groups", pa.string())] * keep_groups, ("links", pa.binary()),
                       ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())])))])
    return docs.select("doc_id", "text").mapInArrow(align, (
        f"chunk long, doc_id long, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, "
        f"{'groups string, ' if keep_groups else ''}links binary, pairs array<struct<pair: long, n: long>>"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair, count, best`` from ``pair, n``: links in all documents, and whether no other
    left id is linked more often to the right one."""
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("count"))
    right = F.col("pair").bitwiseAND((1 << RIGHT_BITS) - 1)
    highest = totals.groupBy(right.alias("right")).agg(F.max("count").alias("highest"))
    return totals.withColumn("right", right).join(highest, "right").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_scores(aligned: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds to stored ``aligned_documents`` how well each row's links agree with those of all rows.

    ``count_sum`` adds up the counts of the links' pairs; ``n_best`` is the number of links
    whose pair is the most frequent one of its right id.
    """
    pairs = aligned.select("chunk", F.inline("pairs"))
    counted = pairs.select(F.col("chunk").alias("of_chunk"), "pair").join(scratch.store("counts", pair_counts(pairs)), "pair")
    rows = aligned.drop("pairs")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("chunk", "links"))

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")  # as the links number them
        count, best = (counts.column(c).to_numpy() for c in ("count", "best"))
        links = [_unpacked(x, n) for x, n in zip(documents.column("links").to_pylist(), documents.column("n_links").to_pylist())]
        return (documents.drop(["chunk", "links"]).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(count[x].sum()) for x in links], pa.int64())))

    return rows.groupBy("chunk").cogroup(counted.groupBy("of_chunk")).applyInArrow(add_up, f"{schema}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in every document."""
    scratch = Scratch(spark, "alignment")
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as model:
        files = spark.sparkContext.broadcast((read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)), model.read()))
    docs = read_table(spark, tables_dir, "documents")
    aligned = scratch.store("aligned", aligned_documents(docs, lambda: (rank_side(files.value[0]), piece_side(files.value[1])),
                                                         chunk_bytes=chunk_bytes))
    return link_scores(aligned, scratch)
