from __future__ import annotations

from collections import Counter

import pytest

from lakeshore.llm import line_dedup
from lakeshore.llm.stored import Scratch


def key(line: str) -> bytes:
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


def expected(rows, min_docs, min_length=1):
    held = Counter(k for r in rows for k in {key(x) for x in (r["text"] or "").split("\n")})
    common = {k for k, n in held.items() if n >= min_docs and len(k.decode()) >= min_length}
    out = []
    for r in rows:
        lines = (r["text"] or "").split("\n")
        left = [x for x in lines if key(x) not in common]
        out.append((str(r["doc_id"]), len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


def test_common_lines_match_brute_force(spark, odd_documents):
    rows = odd_documents.collect()
    for min_docs, min_length in ((3, 1), (10, 1), (2, 5)):
        got = line_dedup.drop_common_lines(odd_documents, Scratch(spark, "test"), min_docs, min_length).collect()
        want = expected(rows, min_docs, min_length)
        assert sorted((str(r[0]), *r[1:]) for r in got) == want
        assert any(n for _, _, n, _ in want)


def test_runs_are_compacted_and_keep_their_counts(spark):
    runs = line_dedup.LineRuns(Scratch(spark, "test"), min_docs=5)
    for batch in range(7):
        runs.add(spark.createDataFrame([(1, 1, 1), (2, batch, 9), (3, 3, 1 if batch < 4 else 0)],
                                       "key_a long, key_b long, docs long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert {tuple(r) for r in runs.common().collect()} == {(1, 1), *((2, b) for b in range(7))}


def test_later_documents_lose_the_lines_of_earlier_ones(spark, odd_documents, tmp_path):
    days = [odd_documents.filter(f"row % 3 = {day}") for day in range(3)]
    seen = []
    for day, docs in enumerate(days):
        scratch = Scratch(spark, "test")
        runs = line_dedup.LineRuns(scratch, 4, str(tmp_path / f"runs{day - 1}") if day else None)
        got = line_dedup.drop_common_lines(docs, scratch, runs=runs).collect()
        runs.save(str(tmp_path / f"runs{day}"))
        seen += (rows := docs.collect())
        want = Counter(expected(seen, 4)) if day else Counter(expected(rows, 4))
        assert len(got) == len(rows) and not Counter((str(r[0]), *r[1:]) for r in got) - want
    with pytest.raises(ValueError, match="up to 4 documents"):
        line_dedup.LineRuns(Scratch(spark, "test"), 5, str(tmp_path / "runs2"))


def test_no_documents(spark, no_documents):
    assert line_dedup.drop_common_lines(no_documents, Scratch(spark, "test")).count() == 0
