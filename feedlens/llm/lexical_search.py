"""Best documents for each benchmark item by the words they share.

Per block of documents and per item, bitmap operations group the documents by
the mask of the item's terms that they hold.  A mask's largest possible score
is the sum of what its terms bring at most in the block.  Masks are scored in
descending order of it, until none can reach the item's list of best documents
any more; documents behind the remaining masks are never scored.

Documents are read once for their postings, that is the counts of the items'
terms; statistics and searches then read only these.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.steps import write_step
from feedlens.llm.text_bytes import prefix_hashes, slices, span_hashes, text_buffer, to_lower, word_spans
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


ITEMS_PER_PASS = 500
BLOCK_CELLS = 1 << 24
DOCS_PER_STEP = 64
LENGTH_SHARE = 75
POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def is_term_byte() -> np.ndarray:
    """Bytes of terms: ASCII letters and digits, and all bytes of other characters."""
    table = np.zeros(256, dtype=bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


_TERM = is_term_byte()


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, A to Z in lower case, and each row's range among them."""
    data, offsets = text_buffer(column)
    starts, ends, rows = word_spans(data, offsets, _TERM)
    return span_hashes(prefix_hashes(to_lower(data)), starts, ends), rows


def read_items(items: DataFrame) -> Iterator[list[tuple[int, dict[int, int]]]]:
    """Blocks of items, each an id with the number of times it holds each term (as a hash)."""
    ids = items.where("item_id is not null").select("item_id", "text").distinct().orderBy("item_id", "text")
    block: list[tuple[int, Counter]] = []
    for row in ids.toLocalIterator():
        counts = Counter(term_hashes(pa.array([row.text], pa.large_string()))[0].tolist())
        if block and block[-1][0] == row.item_id:
            block[-1][1].update(counts)
            continue
        if len(block) == ITEMS_PER_PASS:
            yield block
            block = []
        block.append((row.item_id, counts))
    if block:
        yield block


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and the numbers and counts of the vocabulary's terms in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, rows = term_hashes(part.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else np.zeros(0, dtype=np.int64)
            owner = np.repeat(np.arange(part.num_rows), np.diff(rows))[known]
            cells, counts = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
            offsets = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
            terms = cells % max(len(vocabulary), 1)
            yield pa.record_batch({
                "doc_id": part.column("doc_id").cast(pa.int64()), "n_terms": pa.array(np.diff(rows), pa.int64()),
                "terms": pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(count, POSTINGS)


def document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` vocabulary terms occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, dtype=np.int64)
        for batch in batches:
            sums += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=size)
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"term": pa.array(seen, pa.int32()), "n": pa.array(sums[seen])})

    out = np.zeros(size, dtype=np.int64)
    for row in found.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


class BestDocuments:
    """The highest scores of one item so far, equal scores by ascending document."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.scores = np.zeros(0, dtype=np.int64)
        self.keys = np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The score that a further document must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, gains: np.ndarray, held: np.ndarray, most: np.ndarray, keys: np.ndarray) -> None:
        """Search a block: per term and document the gain and whether there is one, and per term the largest."""
        bits = np.packbits(held[self.terms], axis=0).T
        width = -(-bits.shape[1] // 8) * 8
        masks = np.zeros((len(keys), width), dtype=np.uint8)
        masks[:, :bits.shape[1]] = bits
        whole = masks.view(np.uint64)[:, 0] if width == 8 else masks.view(f"V{width}")[:, 0]
        _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        terms_of = np.unpackbits(masks[first], axis=1, count=len(self.terms)).astype(bool)
        highest = terms_of @ (self.weights * most[self.terms])
        by_mask = np.argsort(group, kind="stable")
        sizes = np.bincount(group)
        order = np.argsort(-highest, kind="stable")
        ends = np.cumsum(sizes[order])
        begins = np.cumsum(sizes) - sizes
        done = 0
        while done < len(order) and highest[order[done]] >= self.least():
            stop = int(np.searchsorted(ends, (ends[done - 1] if done else 0) + DOCS_PER_STEP)) + 1
            members = np.concatenate([by_mask[begins[m]:begins[m] + sizes[m]] for m in order[done:stop]])
            self.add(self.weights @ gains[np.ix_(self.terms, members)].astype(np.int64), keys[members])
            done = stop

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        able = scores >= self.least()
        scores, keys = np.append(self.scores, scores[able]), np.append(self.keys, keys[able])
        best = np.lexsort((keys, -scores))[:self.k]
        self.scores, self.keys = scores[best], keys[best]


def _search(found: DataFrame, items: list[tuple[int, dict[int, int]]], vocabulary: np.ndarray, weights: np.ndarray,
            n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Best ``k`` documents of each item in each task."""
    queries = [(np.searchsorted(vocabulary, np.array(list(terms), dtype=np.uint64)),
                np.array(list(terms.values()), dtype=np.int64)) for _, terms in items]
    size = len(vocabulary)
    block = max(DOCS_PER_STEP, BLOCK_CELLS // max(size, 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [BestDocuments(terms, times * weights[terms], k) for terms, times in queries]
        gains = np.zeros((size, block), dtype=np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                lists = part.column("terms")
                terms = lists.flatten().to_numpy(zero_copy_only=False)
                counts = part.column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column("n_terms").to_numpy() * n_docs // n_terms
                gains[:] = 0
                gains[terms, doc] = 1_000_000_000 * counts // (1000 * counts + 8 * length[doc])
                used = gains[:, :part.num_rows]
                held, most = used > 0, used.max(axis=1).astype(np.int64)
                keys = part.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
                for item in best:
                    if len(item.terms):
                        item.search(used, held, most, keys)
        sizes = [len(item.keys) for item in best]
        if sum(sizes):
            keys = np.concatenate([item.keys for item in best])
            yield pa.record_batch({
                "item_id": pa.array(np.repeat([item_id for item_id, _ in items], sizes), pa.int64()),
                "doc_id": pa.array(keys, pa.int64(), mask=keys == np.iinfo(np.int64).max),
                "score": pa.array(np.concatenate([item.scores for item in best]))})

    return found.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it, and its
    gain rises with its count in a document and falls with the document's
    length.  Only scores above 0 count, and equal scores are ranked by
    ascending ``doc_id``, NULL last.  Repeated document rows are documents of
    their own.  Texts that share an ``item_id`` are searched as one item, equal
    ones once; items with a NULL id or without terms have no rows, and neither
    have documents without terms.  Other columns are ignored.

    Up to ``ITEMS_PER_PASS`` items are searched in one pass over the documents.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "lexical-search")
    out = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number, block in enumerate(read_items(items)):
        vocabulary = np.unique(np.array([term for _, terms in block for term in terms], dtype=np.uint64))
        found = write_step(postings(docs, vocabulary), f"{work}/{number}").where("n_terms > 0")
        n_docs, n_terms = found.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            break
        frequencies = document_frequencies(found, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies],
                           dtype=np.int64)
        out = out.union(_search(found, block, vocabulary, weights, n_docs, n_terms, k))
    ranks = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (out.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
