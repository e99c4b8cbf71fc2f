"""Phrases whose words belong together, by best-first growth of word pairs.

One scan counts all words and word pairs.  A pair ``x y`` is the root of
itself and of every longer phrase that starts with it, and none of these can
score above ``f(x y) / f(x)``.  So pairs are expanded in descending order of
that bound: a further scan counts the phrases around the best pairs only.  When
a language has enough surviving phrases that score at least the smallest bound
expanded, no other phrase can enter its list; the remaining languages go on
with a larger frontier.

Tasks look pairs up in bitmaps of fixed size.  A full bitmap lets too many
phrases be counted, never too few, and their counts stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.steps import write_step
from feedlens.llm.text_bytes import mix, prefix_hashes, slices, span_hashes, text_buffer, to_lower, word_spans
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


MIN_COUNT = 10
FIRST_FRONTIER = 200_000
FRONTIER_GROWTH = 16
BITMAP_BITS = 26
SHARES = 64
NO_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IN_WORD = ~np.isin(np.arange(256), list(b" \t" + _BREAKS))


class Words:
    """The words of a slice of documents, and which follow each other within a piece of text."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = text_buffer(part.column("text"))
        self.data = to_lower(data)
        self.starts, self.ends, rows = word_spans(data, offsets, _IN_WORD)
        self.row = np.repeat(np.arange(part.num_rows), np.diff(rows))
        languages = part.column("lang").fill_null(NO_LANGUAGE).dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = languages.indices.to_numpy(zero_copy_only=False)[self.row]
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "big")
                          for name in self.languages] or [0], dtype=np.uint64)
        self.hashes = mix(span_hashes(prefix_hashes(self.data), self.starts, self.ends) ^ salts[self.language])
        piece = np.cumsum(_IS_BREAK[data])[self.starts]
        self.joined = np.append((np.diff(piece) == 0) & (np.diff(self.row) == 0), False)[:len(self.starts)]

    def phrases(self, first: np.ndarray, size: int) -> list[str]:
        """Texts of the phrases of ``size`` words at the given words."""
        raw = self.data.tobytes()
        spans = [(self.starts[first + i].tolist(), self.ends[first + i].tolist()) for i in range(size)]
        words = [[raw[a:b] for a, b in zip(*span)] for span in spans]
        return [b" ".join(phrase).decode() for phrase in zip(*words)]


def count_equal(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of distinct rows of hashes and their counts; on a clash of sums rows stay apart."""
    total = columns[0].copy()
    for step, column in enumerate(columns[1:], 1):
        total = mix(total + np.uint64(step)) ^ column
    _, first, which, counts = np.unique(total, return_index=True, return_inverse=True, return_counts=True)
    odd = np.zeros(len(total), dtype=bool)
    for column in columns:
        odd |= column[first][which] != column
    odd = np.flatnonzero(odd)
    counts -= np.bincount(which[odd], minlength=len(counts))
    return np.concatenate([first, odd]), np.concatenate([counts, np.ones(len(odd), dtype=counts.dtype)])


def slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place of a word pair in the bitmaps; the same as ``_SLOT`` in SQL."""
    return (first ^ (second << np.uint64(7))) >> np.uint64(64 - BITMAP_BITS)


_SLOT = f"shiftrightunsigned(first ^ shiftleft(second, 7), {64 - BITMAP_BITS})"


def bitmap(pairs: DataFrame) -> np.ndarray:
    """Bits of the given word pairs, of the same size for any number of pairs."""
    filled = (pairs.select(F.expr(_SLOT).alias("slot"))
              .groupBy(F.shiftright("slot", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))).toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    out[filled.column("at").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return out


def within(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_and_pair_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``first, second, n`` of all words (``second`` is 0) and neighbouring words that are frequent enough.

    Words are hashes of their text and language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part)
            left = np.flatnonzero(words.joined)
            singles, n_singles = count_equal(words.hashes)
            pairs, n_pairs = count_equal(words.hashes[left], words.hashes[left + 1])
            yield pa.record_batch({
                "first": pa.array(words.hashes[np.concatenate([singles, left[pairs]])].view(np.int64)),
                "second": pa.array(np.concatenate([np.zeros(len(singles), dtype=np.int64),
                                                   words.hashes[left[pairs] + 1].view(np.int64)])),
                "n": pa.array(np.concatenate([n_singles, n_pairs]), pa.int64())})

    return (docs.select("lang", "text").mapInArrow(count, "first long, second long, n long")
            .groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def grow(docs: DataFrame, frequent: np.ndarray, frontier: np.ndarray, min_count: int) -> DataFrame:
    """Counts of the frontier's pairs and of all phrases of three words that hold one of them.

    Returns ``lang, phrase, w1, w2, w3, a`` (``w3`` is 0 for pairs), and per
    language one row with a NULL phrase and the number of all its words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part)
            h = words.hashes
            left = np.flatnonzero(words.joined)
            slots = slot(h[left], h[left + 1])
            wanted, common = np.zeros((2, len(h) + 1), dtype=bool)
            wanted[left], common[left] = within(frontier, slots), within(frequent, slots)
            pairs = left[wanted[left]]
            threes = left[common[left] & common[left + 1] & (wanted[left] | wanted[left + 1])]
            first_pairs, n_pairs = count_equal(h[pairs], h[pairs + 1])
            first_threes, n_threes = count_equal(h[threes], h[threes + 1], h[threes + 2])
            pairs, threes = pairs[first_pairs], threes[first_threes]
            totals = np.bincount(words.language, minlength=len(words.languages))
            at = np.concatenate([pairs, threes])
            none = [None] * len(totals)
            yield pa.record_batch({
                "lang": pa.array([words.languages[i] for i in words.language[at]] + words.languages, pa.string()),
                "phrase": pa.array(words.phrases(pairs, 2) + words.phrases(threes, 3) + none, pa.string()),
                "w1": pa.array(h[at].view(np.int64).tolist() + none, pa.int64()),
                "w2": pa.array(h[at + 1].view(np.int64).tolist() + none, pa.int64()),
                "w3": pa.array([0] * len(pairs) + h[threes + 2].view(np.int64).tolist() + none, pa.int64()),
                "a": pa.array(np.concatenate([n_pairs, n_threes, totals]), pa.int64())})

    return (docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, w1 long, w2 long, w3 long, a long")
            .groupBy("lang", "phrase", "w1", "w2", "w3").agg(F.sum("a").alias("a"))
            .where((F.col("a") >= min_count) | F.col("phrase").isNull()))


def score_phrases(phrases: DataFrame, counts: DataFrame, covered: float) -> DataFrame:
    """Score candidates by their weakest cut, without pairs that mostly occur within one longer candidate."""
    halves = """case when w3 = 0 then array(struct(1 as k, w1 as l1, 0L as l2, w2 as r1, 0L as r2))
                else array(struct(1 as k, w1 as l1, 0L as l2, w2 as r1, w3 as r2),
                           struct(2 as k, w1 as l1, w2 as l2, w3 as r1, 0L as r2)) end"""
    wide = "cast({} as decimal(15, 0))"
    part = lambda side: counts.select(F.col("first").alias(f"{side}1"), F.col("second").alias(f"{side}2"),
                                      F.col("n").alias(side))
    cut = (phrases.select("*", F.inline(F.expr(halves))).join(part("l"), ["l1", "l2"]).join(part("r"), ["r1", "r2"])
           .withColumn("score", F.expr(f"cast(1000000 as decimal(7, 0)) * {wide.format('a')} * {wide.format('a')} "
                                       f"div ({wide.format('l')} * {wide.format('r')})"))
           .groupBy("lang", "phrase", "w1", "w2", "w3", "a")
           .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (phrases.where("w3 != 0").select("a", F.inline(F.expr("array(struct(w1 as w1, w2 as w2), struct(w2 as w1, w3 as w2))")))
              .groupBy("w1", "w2").agg(F.max("a").alias("longest"), F.lit(0).cast("long").alias("w3")))
    return (cut.join(longer, ["w1", "w2", "w3"], "left")
            .where(F.col("longest").isNull() | (F.col("longest") < covered * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, covered: float = 0.5) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words attract each other most.

    Phrases do not cross punctuation or line ends, and occur at least
    ``min_count`` times.  A phrase is cut where its two parts, which occur
    ``l`` and ``r`` times, explain it best; its score is a million times
    ``a * a / (l * r)``, rounded down.  Pairs of which a share of ``covered``
    or more lies in one longer phrase are left out.  Returns ``lang, rank,
    phrase, a, l, r, n, score``; ``n`` is the number of the language's words,
    and equal scores are ranked by descending ``a``, then by phrase.  NULL
    texts have no words, repeated rows count each time, and a NULL language
    is ``und``.  Other columns are ignored.
    """
    work = new_work_path(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = write_step(word_and_pair_counts(docs, min_count), f"{work}/counts")
    alone = counts.where("second = 0").select("first", F.col("n").alias("n_first"))
    # Rounded up, so that the bound is never below a score.
    bounds = write_step(counts.where("second != 0").join(alone, "first").select(
        "first", "second", (F.floor(F.col("n") * 1e6 / F.col("n_first")) + 1).alias("bound")), f"{work}/bounds")
    n_pairs = bounds.count()
    frequent = bitmap(bounds)
    # A language's phrases are ranked in shares first, so no task sorts all of them.
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    in_share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    rank = Window.partitionBy("lang").orderBy(*order)
    out, size, wave = None, FIRST_FRONTIER, 0
    while True:
        least = 0 if size >= n_pairs else bounds.agg(F.percentile_approx("bound", 1 - size / n_pairs, 10_000)).first()[0]
        frontier = bitmap(bounds.where(F.col("bound") >= least)) if least else frequent
        phrases = write_step(grow(docs, frequent, frontier, min_count), f"{work}/phrases-{wave}")
        totals = phrases.where("phrase is null").select("lang", F.col("a").alias("n"))
        best = write_step(
            score_phrases(phrases.where("phrase is not null"), counts, covered).where(F.col("score") >= least)
            .withColumn("rank", F.row_number().over(in_share)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), f"{work}/best-{wave}")
        if not least:
            return out.union(best) if out else best
        settled = best.where(F.col("rank") == top).select("lang")
        done = best.join(settled, "lang", "left_semi")
        out = out.union(done) if out else done
        docs = docs.join(settled, "lang", "left_anti")
        if docs.isEmpty():
            return out
        size, wave = size * FRONTIER_GROWTH, wave + 1


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
