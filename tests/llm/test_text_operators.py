"""The operators on texts against brute force, on small made-up tables."""

from __future__ import annotations

import ctypes
import hashlib
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm import (fingerprints, mixing, ngram_join, quality, repeats, segmentation, sharding,
                          text_bytes, token_archive, tokens)
from tests.llm.documents import SCHEMA, made_up_rows

ROWS = made_up_rows()
BY_ID = {row[0]: row[1] or "" for row in ROWS}
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(docs, nothing):
    rows = sharding.assign_shards(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(BY_ID)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert all(r.text_crc32 == zlib.crc32(BY_ID[r.doc_id].encode()) for r in rows)
    assert sharding.assign_shards(nothing).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (sharding.assign_shards(many, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    assert before.join(after, "doc_id").where("s8 != s9").count() < 20_000 * 0.25


def test_repeats_match_brute_force(docs, nothing):
    rows = {r.doc_id: r for r in repeats.cut_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc_id in sorted(BY_ID):
        text = BY_ID[doc_id].encode()
        gone = np.zeros(len(text), dtype=bool)
        for start in range(len(text) - 99):
            if text[start:start + 100] in seen:
                gone[start:start + 100] = True
            seen.add(text[start:start + 100])
        kept = bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = rows[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(ROWS)
    assert repeats.cut_repeats(nothing).count() == 0


def test_contexts_of_a_common_line_are_compared_in_small_blocks(spark, monkeypatch):
    # Invented texts around one line; some share more than the line.
    rng, line = np.random.default_rng(3), "This made-up line stands in every text and is longer than a hundred bytes, " * 2
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    shared = [letters(60) for _ in range(5)]
    texts = [letters(90) + shared[i % 5] + line[:120] + shared[i % 3] + letters(90) for i in range(300)]
    search = repeats.repeated_strings

    def search_few(contexts, *columns):
        assert sum(map(len, contexts)) < 20_000
        return search(contexts, *columns)

    monkeypatch.setattr(repeats, "INDEX_BYTES", 5_000)
    monkeypatch.setattr(repeats, "repeated_strings", search_few)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    removed = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeats.cut_repeats(docs).collect()}
    seen: set[str] = set()
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), dtype=bool)
        for start in range(len(text) - 99):
            if text[start:start + 100] in seen:
                gone[start:start + 100] = True
            seen.add(text[start:start + 100])
        kept = "".join(c for c, out in zip(text, gone) if not out)
        assert removed[i] == (gone.sum(), hashlib.sha256(kept.encode()).hexdigest())


def test_scanning_many_rows_takes_little_memory():
    # Random letters stand for texts.
    data = np.random.default_rng(4).integers(97, 123, 2_000_000).astype(np.uint8)
    offsets = np.append(np.arange(0, len(data), 3_000), len(data))
    repeats.find_anchors(data, offsets, 100)
    tracemalloc.start()
    position, row, anchor, context, _ = repeats.find_anchors(data, offsets, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 * len(data)
    for i in (0, 300, len(offsets) - 2):
        alone = repeats.find_anchors(data[offsets[i]:offsets[i + 1]], offsets[i:i + 2] - offsets[i], 100)
        for column, one in zip((position - offsets[row], anchor, context), (alone[0], *alone[2:4])):
            assert column[row == i].tolist() == one.tolist()


def test_matching_statistics_are_those_of_the_suffix_order():
    text = np.frombuffer(b"abracadabra\0abracadabrb\0banana\0", dtype=np.uint8)
    order, match = repeats.matching_statistics(text)
    raw = text.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    for a, b in zip(order, order[1:]):
        assert match[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def linked_groups(texts: dict[int, str], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable doc_id of every text, from all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if label[a] != label[b] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(docs, nothing, size, percent):
    rows = ngram_join.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == linked_groups(BY_ID, size, percent)
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_near_duplicates_without_distinct_ids(spark):
    # Invented texts: a near copy without an id, and two texts under each of twenty ids, one of them with a near copy.
    words = lambda i: [f"{'abcdefgh'[i % 8]}{i}x{j}" for j in range(60)]
    near = lambda i: " ".join(words(i) + ["end"])
    rows = [(1, " ".join(words(1))), (None, near(1)), (None, near(99))]
    rows += [row for i in range(20) for row in ((10 + i, " ".join(words(100 + i))), (10 + i, " ".join(words(200 + i))),
                                                (500 + i, near(200 + i)), (10 + i, " ".join(words(200 + i))))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert len(found) == len(rows)
    component = {}
    keys = {r.text: r.key for r in spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "text", "xxhash64(text) as key").collect()}
    for r in found:
        component[r.doc_id, r.text_key] = r.component_id
    for doc_id, text in rows:
        wanted = {None: 1 if text == near(1) else None}.get(doc_id, doc_id if doc_id is None or doc_id < 500 else doc_id - 490)
        assert component[doc_id, keys[text]] == wanted


def test_large_groups_of_narrow_misses_match_brute_force(spark):
    # Invented families: edited copies of a text and of a changed version of it, many just below the threshold.
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 500, 150)]
    changed = base[:60] + [f"v{i}" for i in range(6)] + base[66:]
    texts = {}
    for doc_id in range(400):
        words = list(changed if doc_id % 3 == 0 else base)
        for place in rng.integers(0, 150, rng.integers(0, 9)):
            words[place] = f"e{rng.integers(0, 40)}"
        texts[doc_id] = " ".join(words[:150 - doc_id % 5])
    rows = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 90)
    wanted = linked_groups(texts, 3, 90)
    assert 20 < len({group for _, group in wanted.values()}) < 380
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()} == wanted


def test_signatures_never_differ_in_more_bits_than_sets_in_tokens():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 2 ** 64, size, dtype=np.uint64)) for size in (0, 1, 40, 900, 0)]
    sets += [np.unique(np.concatenate([sets[3][50:], sets[2]])), sets[3][:-1]]
    ranges = np.cumsum([0] + [len(s) for s in sets])
    bits = np.array(ngram_join._signatures(np.concatenate(sets), ranges).to_pylist(), dtype=np.int64).view(np.uint64)
    for a, one in zip(bits, sets):
        for b, two in zip(bits, sets):
            apart, differ = int(np.bitwise_count(a ^ b).sum()), len(np.setxor1d(one, two))
            assert apart <= differ and (apart - differ) % 2 == 0 and (apart == differ or differ > 20)


def test_texts_that_only_share_a_passage_are_not_sent(spark, monkeypatch):
    stored, write = {}, ngram_join.write_step

    def counted(frame, path):
        out = write(frame, path)
        stored[path.rsplit("/", 1)[1]] = out.count()
        return out

    monkeypatch.setattr(ngram_join, "write_step", counted)
    # Made-up words: every two texts have a third of their words in common, and one text has a near copy.
    texts = [(i, " ".join([*(f"s{i // 2}x{j}" for j in range(10)), *(f"w{i}x{j}" for j in range(20))])) for i in range(60)]
    texts.append((60, texts[0][1] + " end"))
    rows = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % 60 for i in range(61)}
    assert stored["texts"] + stored.get("other-texts", 0) <= 4 and stored["differences"] == 0


def test_fingerprints_estimate_likeness(docs, nothing):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(BY_ID, reverse=True)
    by_text: dict[str, str] = {}
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, other = BY_ID[doc_id], BY_ID[after]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row = rows[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        shingles = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(1, len(w))))}
                    for w in (text.lower().split(" "), edited.lower().split(" "))]
        if len(shingles[0]) > 50 and text.isascii():
            assert abs(row.near_edited - len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])) < 0.12
    assert fingerprints.fingerprint_documents(nothing).count() == 0


def test_archive_gives_back_the_library_ids(spark, docs, nothing, tmp_path):
    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    path = str(tmp_path / "archive")
    token_archive.write_archive(docs, path, file)
    rows = sorted(token_archive.read_archive(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(BY_ID)
    start = 0
    for row in rows:
        ids = tokenizer.encode(BY_ID[row.doc_id], add_special_tokens=False).ids + [token_archive.END_ID]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    longest = max(BY_ID, key=lambda i: len(BY_ID[i]))
    ids = tokenizer.encode(BY_ID[longest], add_special_tokens=False).ids
    assert token_archive.read_ids(spark, path, longest, 500, 900) == ids[500:900]
    token_archive.write_archive(nothing, str(tmp_path / "none"), file)
    assert token_archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_a_word_is_encoded_once_whatever_signs_follow():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as file:
        encoder = tokens.PieceEncoder(file.read())
    # Made-up texts: every word with many endings, then any mix of signs, spaces and letters.
    words, signs = ["maison", "é", "Straße", "it"], ["", "###", "&&&", "'s", "…", "-", "_", "),", "×÷"]
    rng = np.random.default_rng(2)
    odd = ["".join(rng.choice(list("aé×÷ßā '.,#-_1\n\t\u3000\u0301漢🙂"), 30)) for _ in range(500)]
    for texts, most in ([["x"] + [f"x {word}{sign} {word}" for word in words for sign in signs], 20], [odd, None]):
        ids, rows = encoder.encode(pa.array(texts))
        assert most is None or len(encoder.hashes) <= most
        for text, start, stop in zip(texts, rows, rows[1:]):
            assert ids[start:stop].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_grammar_compresses_and_expands():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50, 40), 200).astype(np.uint32)
    symbols, starts, terminals, rules, expansions = token_archive.compress(ids, np.array([0, 333, 333, 4000]))
    assert len(symbols) < len(ids) / 5
    assert token_archive.expand_all(symbols, terminals, rules, expansions).tolist() == ids.tolist()
    assert token_archive.expand(symbols, terminals, rules).tolist() == ids.tolist()
    assert token_archive.expand(symbols[starts[1]:starts[3]], terminals, rules).tolist() == ids[333:4000].tolist()
    for start, stop in ((0, 1), (17, 1234), (7999, 8000), (5, 5)):
        assert token_archive.expand_range(symbols, terminals, rules, expansions, start, stop).tolist() == \
            ids[start:stop].tolist()


def test_each_copy_of_a_long_document_becomes_one_symbol():
    document = np.random.default_rng(5).permutation(10_000)
    ids = np.tile(document, 40)
    symbols, _, terminals, rules, _ = token_archive.compress(ids, np.arange(40) * len(document))
    assert len(symbols) == 40
    assert token_archive.expand(symbols, terminals, rules).tolist() == ids.tolist()


def test_segmentation_is_exact_and_ordered(docs, nothing):
    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    rows = segmentation.segment_documents(docs, file).collect()
    assert len(rows) == len(ROWS) and all(r.is_exact for r in rows)
    segmenter = segmentation.Segmenter(segmentation.Vocabulary.load(file))
    for row in rows:
        text = BY_ID[row.doc_id]
        assert row.scores == sorted(row.scores, reverse=True)
        if text and len(text) < 300:
            best = segmenter.best_paths(" " + text, segmentation.BEST)
            assert np.allclose(row.scores, [score for score, _ in best])
    assert segmentation.segment_documents(nothing, file).count() == 0


def test_workers_keep_no_words_of_segmented_texts(spark, docs):
    segmentation.segment_documents(docs, f"{TOKENIZERS}/piece_bpe_32k.model").collect()

    def look(batches):
        for _ in batches:
            pass
        time.sleep(0.02)
        yield pa.record_batch({"segmenters": pa.array([len(segmentation._kept)]),
                               "words": pa.array([sum(len(kept.hashes) for kept in segmentation._kept)])})

    # Idle workers take turns, so these tasks reach all of them.
    seen = spark.range(0, 64, 1, 64).mapInArrow(look, "segmenters long, words long").collect()
    assert max(row.segmenters for row in seen) == 1 and max(row.words for row in seen) == 0


@pytest.mark.skipif(not hasattr(ctypes.pythonapi, "malloc_trim"), reason="only glibc gives memory back on request")
def test_tasks_give_freed_memory_back():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    left = []

    def task(batches):
        blocks = [b"x" * 3000 for _ in range(60_000)]
        left.extend(blocks[::1000])
        yield from batches

    before = resident()
    assert list(text_bytes.returns_memory(task)(iter([1, 2]))) == [1, 2]
    assert resident() - before < 60_000_000


def test_all_of_the_best_segmentations_are_given(docs):
    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    segmenter = segmentation.Segmenter(segmentation.Vocabulary.load(file))
    score = segmenter.vocabulary.scores
    for row in segmentation.segment_documents(docs, file).collect():
        best, text = np.frombuffer(row.ids, dtype="<u4").tolist(), BY_ID[row.doc_id]
        every = []
        for changes in row.changes:
            ids = list(best)
            for change in reversed(changes):
                ids[change.start:change.start + change.length] = change.ids
            every.append(ids)
        assert every[0] == best and len(every) == len(row.scores) == len(set(map(tuple, every)))
        assert not text or all(segmenter.decode(np.array(ids)) == text for ids in every)
        for ids, total in zip(every, row.scores):
            assert np.isnan(score[ids]).any() or np.isclose(score[ids].sum(), total)


def test_mix_reaches_its_margins(spark, docs, nothing):
    cells = spark.createDataFrame(
        [(s, l, t, 1000 + 700 * i * j + 90 * t) for i, s in enumerate("abc") for j, l in enumerate(["en", "de", None])
         for t in range(3)], "source string, lang string, topic int, tokens long")
    rates = mixing.rake(cells, keep=0.3, evenness=0.5).toPandas()
    assert rates.probability.between(0, 1).all()
    for margin in mixing.MARGINS:
        sums = rates.groupby(margin, dropna=False)[["tokens", "weight"]].sum()
        wanted = sums.tokens ** 0.5
        assert np.allclose(sums.weight / sums.weight.sum(), wanted / wanted.sum(), atol=0.01)
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == len(ROWS) and mixed.where("is_kept is null").count() == 0
    assert mixing.mix_documents(nothing).count() == 0


def independent_raking(tokens: np.ndarray, wanted: float, evenness: float) -> np.ndarray:
    """Rake a full table of cells along its axes, one value at a time."""
    kept = tokens * wanted / tokens.sum()
    for _ in range(3000):
        for axis in range(3):
            held = tokens.sum(axis=tuple({0, 1, 2} - {axis})) ** (1 - evenness)
            for i, share in enumerate(held / held.sum()):
                part = (slice(None),) * axis + (i,)
                kept[part] = np.minimum(tokens[part], kept[part] * share * wanted / kept[part].sum())
    return kept


@pytest.mark.parametrize("keep, evenness", [(0.4, 0.5), (0.9, 1.0), (None, 0.3)])
def test_raking_equals_an_independent_one(spark, keep, evenness):
    tokens = np.random.default_rng(8).integers(1, 5000, (3, 4, 2)).astype(float)
    cells = [(f"s{i}", None if j == 0 else f"l{j}", k, int(n)) for (i, j, k), n in np.ndenumerate(tokens)]
    rates = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long").repartition(5),
                        keep, evenness).collect()
    got = np.zeros_like(tokens)
    for r in rates:
        got[int(r.source[1]), int((r.lang or "l0")[1]), r.topic] = r.weight
    assert np.allclose(got, independent_raking(tokens, got.sum() if keep is None else keep * tokens.sum(), evenness), rtol=1e-3)


def test_a_corpus_at_its_targets_is_kept_whole(spark, docs):
    even = spark.createDataFrame([(s, l, 0, 500) for s in "ab" for l in "xyz"], "source string, lang string, topic int, tokens long")
    assert all(r.probability == pytest.approx(1) for r in mixing.rake(even, evenness=1.0).collect())
    mixed = mixing.mix_documents(docs, evenness=0.0)
    assert mixed.where("n_words > 0 and not is_kept").count() == 0


def test_topics_are_fitted_on_every_document(spark):
    # Invented texts: 12,000 on one topic, and five on a topic of their own.
    own = {1_007 + 2_000 * i: i + 1 for i in range(5)}
    texts = [" ".join(f"{'abcdef'[own.get(i, 0)]}{j}" for j in range(30)) for i in range(12_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    topics = mixing.fit_topics(docs, topics=6)
    found = {r.doc_id: r.topic for r in mixing.with_topics(docs, topics).select("doc_id", "topic").collect()}
    assert len({found[i] for i in own}) == 5
    assert len({found[i] for i in found if i not in own}) == 1
    assert all(np.allclose(a, b) for a, b in zip(topics, mixing.fit_topics(docs.repartition(3), topics=6)))


def test_quality_model_learns_from_good_texts_alone(spark, nothing):
    # Invented texts: plain ones are good, ones full of signs are bad.
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 8)))
    texts = [" ".join(word() + (" |" if i % 4 == 0 else "") for _ in range(60)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 800, 2)] + [(900, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels)).where("doc_id < 800").collect()
    good, bad = ([r.score for r in rows if (r.doc_id % 4 != 0) is kind] for kind in (True, False))
    assert np.mean([g > np.median(bad) for g in good]) > 0.97
    assert np.mean(np.array(good) >= quality.KEEP_SCORE) > 0.97
    model = quality.fit_quality(nothing, labels.limit(0))
    assert quality.score_quality(nothing, model).count() == 0


def test_rows_delivered_twice_keep_their_text(spark, docs):
    # Invented texts: one row three times, two texts under one id, and rows without an id.
    long, other = " ".join(f"w{i}" for i in range(90)), " ".join(f"v{i}" for i in range(90))
    rows = [(5, long), (5, long), (5, long), (6, "new " + long), (7, other), (7, "x"), (None, other[:250]), (None, "y"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = sorted(map(tuple, repeats.without_repeats(table).collect()), key=str)
    kept = {(7, other): (7, other[250:]), (6, "new " + long): (6, "new ")}
    assert texts == sorted((kept.get(row, row) for row in rows), key=str)
    assert repeats.cut_repeats(table).where("doc_id = 5 and n_removed = 0").count() == 3
