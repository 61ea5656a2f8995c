"""Packing documents into as few token sequences as possible.

How pieces are packed depends on their lengths alone, of which there are no
more than a sequence has tokens.  So the plan is made from one count per
length, whatever the number of documents, and covers equal sequences together:
first sets of pieces that are provably part of a best solution (dominance, after
Martello and Toth), then best fit, longest pieces first, for the rest.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.byte_pairs import PATTERN, read_ranks
from lakeshore.llm.stored import Scratch
from lakeshore.llm.tokens import PieceEncoder, tokenizer_file
from lakeshore.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0


@dataclass(frozen=True)
class Placement:
    """``sequences`` sequences from ``first_sequence`` on each get ``each`` pieces of
    ``length`` tokens at ``offset``; the pieces are numbered from ``first_piece``."""

    length: int
    first_piece: int
    sequences: int
    each: int
    first_sequence: int
    offset: int


class PackingPlan:
    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = dict(counts)
        self.placed = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.placements: list[Placement] = []
        self._fix_dominating_sets()
        self._best_fit()

    def _put(self, length: int, sequences: int, each: int, first: int, offset: int) -> None:
        self.placements.append(Placement(length, self.placed[length], sequences, each, first, offset))
        self.placed[length] += sequences * each
        self.left[length] -= sequences * each

    def _fix(self, lengths: tuple[int, ...]) -> None:
        """Fills as many new sequences as the pieces allow with pieces of these lengths."""
        times = min(self.left[x] // lengths.count(x) for x in lengths)
        offset = 0
        for length in lengths:
            self._put(length, times, 1, self.sequences, offset)
            offset += length
        self.sequences += times

    def _fix_dominating_sets(self) -> None:
        for length in sorted(self.left, reverse=True):
            while self.left[length] and (found := self._dominating_set(length)):
                self._fix(found)

    def _smallest(self, above: int, room: int, without: int) -> list[int]:
        """The three shortest pieces longer than ``above`` besides one of length ``without``."""
        out: list[int] = []
        for x in sorted(x for x, n in self.left.items() if n - (x == without) > 0 and above < x <= room):
            out += [x] * min(3, self.left[x] - (x == without))
            if len(out) >= 3:
                break
        return out[:3]

    def _dominating_set(self, length: int) -> tuple[int, ...] | None:
        """A set with a piece of ``length`` that no other set with it can beat, if one is found.

        A set dominates another if the other's pieces can be grouped so that each
        group fits in the place of a different piece of the set.
        """
        room = self.capacity - length
        if self.left.get(room, 0) - (room == length) > 0:
            return length, room  # one piece fills all the room
        small = self._smallest(0, room, length)
        if not small:
            return (length,)
        most = max(x for x, n in self.left.items() if n - (x == length) > 0 and x <= room)
        if len(small) == 1 or small[0] + small[1] > room:
            return length, most  # only one more piece fits, so the longest is best
        if len(small) == 3 and sum(small) <= room:
            return None
        # At most two more fit: the longest, and the longest beside it.
        spare = {x: n - (x == length) - (x == most) for x, n in self.left.items()}
        beside = max((x for x, n in spare.items() if n > 0 and x <= room - most), default=0)
        longer = sorted(x for x, n in self.left.items() for _ in range(min(2, n - (x == length))) if beside < x <= room)
        low, high = 0, len(longer) - 1
        while low < high:
            both = longer[low] + longer[high]
            if most < both <= room:
                return None  # two pieces that are both longer than the one beside
            low, high = (low, high - 1) if both > room else (low + 1, high)
        return (length, most, beside) if beside else (length, most)

    def _best_fit(self) -> None:
        groups: dict[int, list[tuple[int, int]]] = {}  # by free room: first sequence, number of sequences
        rooms = 0  # bit r is set if sequences with room r exist
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                fitting = rooms >> length
                if fitting:
                    room = length + (fitting & -fitting).bit_length() - 1
                    first, free = groups[room].pop()
                    if not groups[room]:
                        rooms &= ~(1 << room)
                else:
                    room, first = self.capacity, self.sequences
                    free = -(-n // (room // length))
                    self.sequences += free
                each = min(n, room // length)
                used = min(free, n // each)
                self._put(length, used, each, first, self.capacity - room)
                for r, start, many in ((room - each * length, first, used), (room, first + used, free - used)):
                    if r and many:
                        groups.setdefault(r, []).append((start, many))
                        rooms |= 1 << r


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and a closing separator, cut where they exceed a sequence.

    The first piece takes what is left over, so all others are full.  NULL
    counts as an empty text, which is one piece with the separator alone.
    Strings of special tokens inside a text are ordinary text.  ``ids`` are kept
    only if asked for.  ``nth`` counts the pieces of equal length within each ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        encoder = PieceEncoder(lambda pieces: [array("I", library.encode_ordinary(p)).tobytes() for p in pieces])
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(batch.column("text").to_pylist())):
                ids += SEPARATOR.to_bytes(4, "little")
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    some = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(some), part, seen[length], some)[:len(names)])
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a stored table of pieces.

    Only one count per length reaches the driver, and the plan that it sends back
    has a few rows per length.  Pieces are numbered where they lie, from the counts
    of the parts before theirs, so that their ids are not shuffled for it.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        [(p.length, p.first_piece, p.first_piece + p.sequences * p.each, p.each, p.first_sequence, p.offset)
         for p in PackingPlan(counts, capacity).placements if p.sequences],
        "length long, _from long, _to long, _each long, _sequence long, _offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = pieces.join(F.broadcast(starts), ["length", "part"]).withColumn("_number", F.col("_start") + F.col("nth"))
    within = F.col("_number") - F.col("_from")
    return (numbered.join(F.broadcast(plan), "length").filter("_number >= _from AND _number < _to")
            .withColumn("sequence_id", (F.col("_sequence") + F.floor(within / F.col("_each"))).cast("long"))
            .withColumn("offset", F.col("_offset") + F.col("length") * (within % F.col("_each")))
            .select(*pieces.drop("part", "nth").columns, "sequence_id", "offset"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, pieces``, from pieces with ``ids``.

    ``ids`` are the token ids (32-bit little-endian) of the sequence, and
    ``pieces`` tells in order which part of which document lies at each offset.
    """
    place = ["offset", "doc_id", "piece", "start", "length"]
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*place, "ids"))).alias("parts"))
    return parts.select(
        "sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in place])).alias("pieces"))


def pack_documents(docs: DataFrame, scratch: Scratch, ranks: dict[bytes, int]) -> DataFrame:
    """The documents' tokens as ``packed_sequences``."""
    return packed_sequences(pack_pieces(scratch.store("pieces", token_pieces(docs, ranks, keep_ids=True))))


def piece_places(sequences: DataFrame) -> DataFrame:
    """Where every piece lies in ``packed_sequences``, with a checksum of its ids there."""
    ids = F.substring("ids", 4 * F.col("p.offset").cast("int") + 1, 4 * F.col("p.length").cast("int"))
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", F.crc32(ids).alias("ids_crc32"), "sequence_id", "p.offset")


def packing_ranks(tokenizers: str | None = None) -> dict[bytes, int]:
    """The vocabulary that documents are packed with."""
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return piece_places(pack_documents(docs, Scratch(spark, "packing"), packing_ranks(tokenizers)))
