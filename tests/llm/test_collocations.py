"""Phrase mining against counting every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from feedlens.llm import collocations


def brute_force(docs: list[tuple], top: int = 2000, min_count: int = 10) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        longest: Counter = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for inner in (phrase[:2], phrase[1:]):
                    longest[inner] = max(longest[inner], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * longest[phrase] >= 50 * a:
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts of few words, so that many phrases are frequent, with odd rows among them."""
    rng = random.Random(3)
    words = ["Élan", "a", "b", "B", "c d", "漢字", "e-f", "(g)", "h", "i"] + [f"w{i}" for i in range(40)]
    rare = [f"{a} {b}" for a, b in zip(words[10:30:2], words[11:31:2])]
    def text(n: int) -> str:
        out = "".join(rng.choice(rng.choices([words, rare], [3, 1])[0]) + rng.choice([" "] * 8 + ["  ", "\t", ", ", "\n", "? "])
                      for _ in range(n))
        return out
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randint(0, 120))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("xx", "one two"), ("de", " ,. "), ("en", text(5000))] + [("fr", "Un deux trois quatre")] * 12


def mined(spark, rows: list[tuple], **options) -> list[tuple]:
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int").repartition(4)
    return sorted(map(tuple, collocations.mine_phrases(docs, **options).collect()))


def test_matches_brute_force(spark, texts):
    assert mined(spark, texts) == brute_force(texts)


@pytest.mark.parametrize("top", [1, 25, 60])
def test_small_frontiers_give_the_same(spark, texts, top, monkeypatch):
    monkeypatch.setattr(collocations, "FIRST_FRONTIER", 30)
    monkeypatch.setattr(collocations, "FRONTIER_GROWTH", 4)
    assert mined(spark, texts, top=top) == brute_force(texts, top)


def test_sample_table_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, folder).collect())) == brute_force(docs)


def test_texts_without_phrases(spark):
    assert mined(spark, [("en", None)]) == mined(spark, [("en", "a b c")]) == []
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(empty).collect() == []
