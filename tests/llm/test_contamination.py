"""Benchmark passages in documents against a search window by window."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from feedlens.llm import contamination
from tests.llm.documents import SCHEMA, made_up_rows

_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs: list[tuple], items: list[tuple], size: int = 10) -> list[tuple]:
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        found = words(text)
        for start in range(max(len(found) - size, 0) + 1 if found else 0):
            windows.setdefault(tuple(found[start:start + size]), set()).add("" if item_id is None else str(item_id))
    lengths = {len(window) for window in windows}
    rows = []
    for doc_id, text in docs:
        found, hit, ids = words(text), set(), set()
        for start in range(len(found)):
            for length in lengths:
                window = tuple(found[start:start + length])
                if len(window) == length and window in windows:
                    hit |= set(range(start, start + length))
                    ids |= windows[window]
        rows.append((doc_id, len(found), len(hit), len(ids),
                     hashlib.sha256(",".join(sorted(ids, key=str.encode)).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with passages of made-up items in them, repeated rows and NULL ids."""
    rows = made_up_rows()
    long = max((r[1] for r in rows if r[1]), key=len)
    taken = long.split()
    items = [(1, " ".join(taken[50:90])), (2, " ".join(taken[80:95]).upper()), (10, " ".join(taken[50:90])),
             (3, None), (4, " ,. "), (5, "one, TWO"), (6, "x"), (None, " ".join(taken[300:312])),
             (7, "tick tock " * 8), (8, "nowhere to be found in any of these documents at all"), (9, " ".join(taken[7:12]))]
    more = [(500, "a tick tock " + "tick tock " * 9), (501, " ".join(taken[60:69])), (502, "start " + " ".join(taken[60:70])),
            (502, "start " + " ".join(taken[60:70])), (502, "other text"), (None, " ".join(taken[295:330])), (None, None),
            (503, "ΟΔΟΣ.Α É " + " ".join(taken[81:95]))]
    rows += [(doc_id, text, "en", "s", 0, "s", "r", 1) for doc_id, text in more]
    folder = str(tmp_path_factory.mktemp("contamination"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [r[:2] for r in rows], items


def result(spark, folder: str) -> list[tuple]:
    return sorted((tuple(r) for r in contamination.document_contamination(spark, folder).collect()), key=str)


def test_matches_brute_force(spark, tables):
    folder, docs, items = tables
    assert result(spark, folder) == brute_force(docs, items)


def test_several_passes_give_the_same(spark, tables, monkeypatch):
    folder, docs, items = tables
    monkeypatch.setattr(contamination, "TOKENS_PER_PASS", 30)
    assert result(spark, folder) == brute_force(docs, items)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sample_tables_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]
                   for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = brute_force(docs, items)
    assert any(row[-1] for row in expected)
    assert result(spark, folder) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination.contaminated_spans(docs.limit(0), items).count() == 0
    assert sorted(map(tuple, contamination.contaminated_spans(docs, items.limit(0)).collect())) == [(1, 3, [], []), (2, 0, [], [])]
    assert contamination.contaminated_spans(docs, items).where("size(spans) = 1").collect()[0].spans[0] == (0, 3)
