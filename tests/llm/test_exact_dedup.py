from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from lakeshore.llm import exact_dedup
from lakeshore.llm.stored import Scratch


def normalised(text: str | None) -> bytes:
    return (text or "").encode().lower()  # bytes.lower() changes A-Z only


def test_filters_merge_to_exact_counts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 52, 500, dtype=np.uint64)
    keys = np.concatenate([keys, keys[:100], keys[:20]])
    parts = [exact_dedup.filter_keys(*exact_dedup.quotient_filter(p, np.ones(len(p), np.uint64)))
             for p in np.array_split(rng.permutation(keys), 5)]
    merged = exact_dedup.filter_keys(*exact_dedup.quotient_filter(*(np.concatenate(x) for x in zip(*parts))))
    want = np.unique(keys, return_counts=True)
    assert (merged[0] == want[0]).all() and (merged[1] == want[1]).all()


def test_copies_match_brute_force(spark, odd_documents):
    rows = odd_documents.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[normalised(r["text"])].append(r["doc_id"])
    got = exact_dedup.find_copies(odd_documents, Scratch(spark, "test")).collect()
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(text).hexdigest(): ids for text, ids in groups.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_digest[r["text_sha256"]]
        assert r["doc_id"] in ids and r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        if r["kept"]:
            assert r["doc_id"] == r["keep_id"]
            kept[r["text_sha256"]] += 1
    assert kept == dict.fromkeys(by_digest, 1)


def test_dropping_copies_keeps_one_row_of_each_text(spark, odd_documents):
    left = exact_dedup.drop_copies(odd_documents, Scratch(spark, "test"))
    assert left.columns == odd_documents.columns
    texts = [normalised(r["text"]) for r in left.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {normalised(r["text"]) for r in odd_documents.collect()}


def test_no_documents(spark, no_documents):
    assert exact_dedup.find_copies(no_documents, Scratch(spark, "test")).count() == 0
    assert exact_dedup.drop_copies(no_documents, Scratch(spark, "test")).count() == 0
