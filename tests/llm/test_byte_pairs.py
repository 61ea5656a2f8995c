from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.llm.byte_pairs import PerfectHash, Vocabulary, decode_documents, encode_documents, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_perfect_hash_fills_every_place(vocabulary):
    for keys in ([], [b"a"], [b"a", b"b"], [str(i).encode() for i in range(999)], list(vocabulary.ranks)):
        assert sorted(PerfectHash(keys).places(keys).tolist()) == list(range(len(keys)))


def test_ids_equal_the_library_on_any_text(vocabulary, library):
    encoder = vocabulary.encoder()

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.sampled_from("abstI'’ \n\t\r\x1c\x85\xa0　.!é١٢3日本ß🙂") | st.characters(codec="utf-8"), max_size=60))
    def check(text):
        ids = b"".join(encoder.texts([text]))
        got = [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]
        assert got == library.encode_ordinary(text)
        assert vocabulary.decode(got) == text.encode()

    check()


def test_documents_round_trip(spark, odd_documents, no_documents, vocabulary, library):
    texts = sorted((r["text"] or "") for r in odd_documents.collect())
    encoded = encode_documents(odd_documents, vocabulary)
    assert sorted(bytes(r["decoded"]).decode() for r in decode_documents(encoded, vocabulary).collect()) == texts
    want = []
    for text in texts:
        ids = library.encode_ordinary(text)
        want.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(tuple(r)[1:] for r in token_digests(odd_documents, vocabulary).collect()) == sorted(want)
    assert token_digests(no_documents, vocabulary).count() == 0
