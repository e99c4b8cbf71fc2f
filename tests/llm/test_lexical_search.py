"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from feedlens.llm import lexical_search
from tests.llm.documents import SCHEMA, made_up_rows

_TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in _TERM.findall(text or ""))


def brute_force(docs: list[tuple], items: dict[int, Counter], k: int = 10) -> list[tuple]:
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    counted = [(doc_id, found, found.total()) for doc_id, found in counted if found]
    total = sum(n for _, _, n in counted)
    frequency = Counter(term for _, found, _ in counted for term in found)
    rows = []
    for item_id, wanted in items.items():
        scores = []
        for doc_id, found, n in counted:
            m = 25 + 75 * n * len(counted) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * frequency[term] + 1)))
                        * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * m))
                        for term, times in wanted.items() if term in found)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def ranked(docs, items, **options) -> list[tuple]:
    return sorted(map(tuple, lexical_search.rank_documents(docs, items, **options).collect()))


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up documents, repeated rows and NULL ids included, and items taken from them."""
    rows = made_up_rows()
    texts = [r[1] for r in rows if (r[1] or "").strip()]
    rows += [(900, texts[3], "en", "s", 0, "s", "r", 1), (900, texts[3], "en", "s", 0, "s", "r", 1),
             (None, texts[3] + " x", "en", "s", 0, "s", "r", 1)]
    items = [(1, " ".join(texts[3].split()[:30])), (2, texts[5] * 2), (3, "X x x"), (4, None), (5, "-"), (6, "unheard"),
             (7, " ".join(t.split()[0] for t in texts)), (8, "one"), (8, "two"), (8, "one"), (None, "x")]
    wanted = {i: terms(text) for i, text in items if i not in (None, 8)} | {8: terms("one two")}
    return (spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"),
            [r[:2] for r in rows], wanted)


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_matches_brute_force(made_up, k):
    docs, items, rows, wanted = made_up
    assert ranked(docs, items, k=k) == brute_force(rows, wanted, k)


def test_small_blocks_and_several_passes_give_the_same(made_up, monkeypatch):
    docs, items, rows, wanted = made_up
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 3)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 1)
    monkeypatch.setattr(lexical_search, "DOCS_PER_STEP", 4)
    assert ranked(docs, items) == brute_force(rows, wanted)


def test_masks_that_cannot_matter_are_not_scored(monkeypatch):
    import numpy as np
    scored = []
    monkeypatch.setattr(lexical_search, "DOCS_PER_STEP", 10)
    best = lexical_search.BestDocuments(np.arange(2), np.array([100, 1]), 5)
    add = best.add
    best.add = lambda scores, keys: (scored.extend(keys.tolist()), add(scores, keys))
    gains = np.zeros((2, 100), dtype=np.int32)
    gains[0, :10], gains[1, 5:] = 50, 9
    best.search(gains, gains > 0, gains.max(axis=1).astype(np.int64), np.arange(100))
    assert sorted(scored) == list(range(10)) and best.keys.tolist() == [5, 6, 7, 8, 9]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sample_tables_match_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]
                   for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    result = sorted(map(tuple, lexical_search.benchmark_search(spark, folder).collect()))
    assert result == brute_force(docs, {i: terms(text) for i, text in items})


def test_empty_tables(made_up):
    docs, items, _, _ = made_up
    assert ranked(docs.limit(0), items) == ranked(docs, items.limit(0)) == ranked(docs.where("text = ''"), items) == []
