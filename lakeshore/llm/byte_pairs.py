"""Byte-pair encoding and decoding of whole texts.

A pre-token that is a vocabulary entry is found by a minimal perfect hash.  Any
other is merged from its bytes: a heap gives the pair of neighbours with the
lowest rank, and the bytes are linked so that a merge touches its neighbours only.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.shingles import mix
from lakeshore.llm.tokens import SPACE, PieceEncoder, tokenizer_file
from lakeshore.sources.tables import read_table

# The split pattern of the rank files, and the same with the white space of \s spelled out.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = (PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))

KEYS_PER_BUCKET = 4


class PerfectHash:
    """Maps n byte strings onto 0 to n - 1, with one small number per bucket of keys.

    Every bucket is moved until its keys fall on free places; buckets of one
    key hold their place itself.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.moves = np.zeros(max(1, self.n // KEYS_PER_BUCKET), np.int64)
        hashes, bucket = self._hashes(keys)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if self.n else []
        free = np.ones(self.n, bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            tries = np.arange(256)
            while True:
                places = np.sort(self._moved(hashes[group, None], tries), axis=0)
                fits = np.flatnonzero(free[places].all(0) & (np.diff(places, axis=0) > 0).all(0))
                if len(fits):
                    break
                tries = tries + 256
            self.moves[bucket[group[0]]] = tries[fits[0]]
            free[places[:, fits[0]]] = False
        places = iter(np.flatnonzero(free))
        for group in groups:
            if len(group) == 1:
                self.moves[bucket[group[0]]] = -1 - next(places)

    def _hashes(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        return hashes, (hashes % np.uint64(len(self.moves))).astype(np.int64)

    def _moved(self, hashes: np.ndarray, moves: np.ndarray) -> np.ndarray:
        return (mix(hashes + moves.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(max(1, self.n))).astype(np.int64)

    def places(self, keys: list[bytes]) -> np.ndarray:
        """The place of every key; one that was not given to the constructor gets any place."""
        hashes, bucket = self._hashes(keys)
        move = self.moves[bucket]
        return np.where(move < 0, -1 - move, self._moved(hashes, move))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Byte strings by rank, which is also their id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.hash = PerfectHash(list(ranks))
        self.entries: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for place, entry in zip(self.hash.places(list(ranks)).tolist(), ranks.items()):
            self.entries[place] = entry
        self.by_id = {i: token for token, i in ranks.items()}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        return cls(read_ranks(path))

    def merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is no entry, by merging its bytes."""
        n, rank = len(word), self.ranks.get
        end = [*range(1, n + 1), 0]  # of the part that starts here; 0 where none starts
        before = [*range(-1, n)]
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has been merged since
            end[start], end[middle], before[stop] = stop, 0, start
            if stop < n and (r := rank(word[start:end[stop]])) is not None:
                heapq.heappush(heap, (r, start, end[stop]))
            if start and (r := rank(word[before[start]:stop])) is not None:
                heapq.heappush(heap, (r, before[start], stop))
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[word[at:end[at]]])
            at = end[at]
        return ids

    def encoder(self) -> PieceEncoder:
        split = regex.compile(SPLIT)

        def encode(pieces: list[str]) -> list[bytes]:
            words = [[w.encode() for w in split.findall(p)] for p in pieces]
            new = list({w for some in words for w in some})
            ids = {}
            for word, place in zip(new, self.hash.places(new).tolist()):
                token, number = self.entries[place]
                found = [number] if token == word else self.merge(word)
                ids[word] = array("I", found).tobytes()
            return [b"".join([ids[w] for w in some]) for some in words]

        return PieceEncoder(encode)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    encoder = vocabulary.encoder()
    for batch in batches:
        yield batch, [np.frombuffer(x, "<u4") for x in encoder.texts(batch.column("text").to_pylist())]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; NULL counts as empty and has no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        for batch, ids in _encoded(batches, shared.value):
            yield pa.record_batch([batch.column("doc_id"), pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))],
                                  names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and the bytes in ``decoded`` for every row of ``encoded(doc_id, ids)``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        for batch in batches:
            texts = [shared.value.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded binary")


def token_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per text, how many tokens it has, and digests of its ids (in decimal, joined
    by commas) and of the bytes that the ids decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches):
        decimal = {i: str(i) for i in shared.value.by_id}
        for batch, encoded in _encoded(batches, shared.value):
            rows = [(len(x), hashlib.sha256(",".join(map(decimal.__getitem__, ids := x.tolist())).encode()).hexdigest(),
                     hashlib.sha256(shared.value.decode(ids)).hexdigest()) for x in encoded]
            counts, ids_digests, texts = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                                   pa.array(texts, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes and decodes all documents with the multilingual vocabulary."""
    vocabulary = Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary)
