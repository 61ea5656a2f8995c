"""Alignment of two tokenizers against trying all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakeshore.llm import alignment
from lakeshore.llm.byte_pairs import read_ranks

# Byte-level vocabularies write the bytes that have no visible character as characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, groups, sizes = {}, {}, {}
    for key, text in texts.items():
        a = left.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(BYTES[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(t[3:5], 16)]) if right.is_byte(i) else t.replace("▁", " ").encode())
             for i in right.encode(text or "") for t in [right.id_to_piece(i)]]
        if not text or {b"".join(t for _, t in side) for side in (a, b)} != {f" {text}".encode()}:
            links[key], groups[key], sizes[key] = [], [], (0, 0)
            continue
        spans = []
        for side in (a, b):
            at, spans_of = 0, []
            for i, t in side:
                spans_of.append((i, at, at + len(t)))
                at += len(t)
            spans.append(spans_of)
        links[key] = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups[key] = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans)
                       for low, high in zip([0, *ends], ends)]
        sizes[key] = len(a), len(b)
    counts = Counter(x for some in links.values() for x in some)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return {k: (*sizes[k], len(groups[k]), len(links[k]), sum(counts[x] == highest[x[1]] for x in links[k]), sum(counts[x] for x in links[k]),
                hashlib.sha256(";".join(groups[k]).encode()).hexdigest() if groups[k] else "") for k in texts}


def aligned(spark, folder, rows, **sizes):
    spark.createDataFrame(rows, "doc_id long, text string, chunk string").write.parquet(f"{folder}/documents.parquet")
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return sorted((r.doc_id, tuple(r[n] for n in names)) for r in alignment.document_alignments(spark, str(folder), **sizes).collect())


@pytest.mark.parametrize("chunk_bytes", [40, 1 << 23])
def test_equals_trying_all_pairs(spark, tmp_path, odd_documents, chunk_bytes):
    texts = [r.text for r in odd_documents.select("text").distinct().collect() if len(r.text or "") < 5000]
    texts += ["<|endoftext|> <s> </s> <0x41>", "▁ is a space", "naïve café 🙂🙂 x", "a\r\n\tb  c   ", "\x00", "é ﬁ ½", "the the the the", None]
    expected = brute_force(dict(enumerate(texts)))
    assert aligned(spark, tmp_path, [(i, t, "x") for i, t in enumerate(texts)], chunk_bytes=chunk_bytes) == sorted(expected.items())


def test_long_repeated_and_missing_rows(spark, tmp_path):
    text = "ein langer Text " * 100_000
    found = aligned(spark, tmp_path / "some", [(1, text, "x"), (1, text, "x"), (2, "ab", "x")])
    assert len(found) == 3 and found[0] == found[1] and found[0][1][0] > 400_000
    assert aligned(spark, tmp_path / "none", []) == []


@pytest.fixture(scope="module")
def sides():
    folder = os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return lambda: (alignment.rank_side(ranks), alignment.piece_side(model))


def test_groups_are_returned_on_request(spark, sides):
    docs = spark.createDataFrame([(1, "naïve 🙂 unaligned"), (2, None), (3, "▁")], "doc_id long, text string")
    rows = {r.doc_id: r for r in alignment.aligned_documents(docs, sides, keep_groups=True).collect()}
    both = sides()
    spelled = [["".join(side.entries[int(i)].hex() for i in ids.split(",")) for side, ids in zip(both, group.split("|"), strict=True)]
               for group in rows[1].groups.split(";")]
    assert all(a == b for a, b in spelled) and bytes.fromhex("".join(a for a, _ in spelled)).decode() == " naïve 🙂 unaligned"
    assert rows[1].groups_sha256 == hashlib.sha256(rows[1].groups.encode()).hexdigest()
    assert [(rows[i].groups, rows[i].groups_sha256, rows[i].n_links) for i in (2, 3)] == [("", "", 0)] * 2


def test_lining_tokens_up_costs_less_than_making_them(sides):
    rng = random.Random(5)
    texts = [" " + " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(500)) for _ in range(300)]
    both = sides()

    def seconds(work):
        times = []
        for _ in range(3):
            start = time.process_time()
            result = work()
            times.append(time.process_time() - start)
        return min(times), result

    left = both[0].encode(texts)
    encoding, right = seconds(lambda: both[1].encode(texts))
    aligning, _ = seconds(lambda: alignment.Block(left, right, both))
    assert aligning < encoding / 2
