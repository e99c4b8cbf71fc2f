"""Made-up documents for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, run string, id int"


def made_up_rows(seed: int = 1) -> list[tuple]:
    """Forty invented texts, then variations and odd ones; extra columns have clashing names."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts: list[str | None] = [text(rng.randint(1, 250)) for _ in range(40)]
    long = text(200)
    near = long.split()
    near[100] = "changed"
    passage = text(60)
    texts += [long, long, " ".join(near), long.upper(), long + " end", text(30) + "\n" + passage, passage + " " + text(9),
              passage, "a" * 400, "x", "x", "", None, " \n\t ", "one two", "▁ 😀 <|endoftext|> 　 ", text(20_000)]
    rng.shuffle(texts)
    return [(i * 3 - 20, t, ["en", None, "de"][i % 3], f"s{i % 4}", len(t or ""), "s", "r", 1)
            for i, t in enumerate(texts)]
