"""Document fingerprints by one-permutation MinHash.

The five-word shingles of a text are hashed once and fall into bins; each bin
keeps its smallest hash.  An empty bin borrows from a filled bin, chosen by a
hash of the bin's own number, so that texts with few shingles stay comparable
(optimal densification).  Four bits of every bin are stored.  Two different
bins agree in four bits once in sixteen, which the likeness corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.doc_order import order_key, run_bounds, run_of
from feedlens.llm.text_bytes import mix, seeded, shingles, slices, text_buffer, word_hashes
from feedlens.sources.tables import table_path


BIN_BITS = 9
BINS = 1 << BIN_BITS
STORED_BITS = 4
SHINGLE_WORDS = 5

_EMPTY = np.uint64(2 ** 64 - 1)


def min_hashes(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Smallest hash of every bin for each text, empty bins filled from others."""
    rows = len(ranges) - 1
    lowest = np.full(rows * BINS, _EMPTY)
    owner = np.repeat(np.arange(rows), np.diff(ranges))
    np.minimum.at(lowest, owner * BINS + (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64),
                  hashes & np.uint64(2 ** (64 - BIN_BITS) - 1))
    lowest = lowest.reshape(rows, BINS)
    filled = lowest.copy()
    row, empty = np.nonzero((lowest == _EMPTY) & (np.diff(ranges) > 0)[:, None])
    attempt = 0
    while len(row):
        source = (mix(empty.astype(np.uint64) + np.uint64(BINS * attempt + 1)) % np.uint64(BINS)).astype(np.int64)
        found = lowest[row, source]
        filled[row, empty] = found
        row, empty, attempt = row[found == _EMPTY], empty[found == _EMPTY], attempt + 1
    return filled


def fingerprint(column: pa.Array) -> np.ndarray:
    """The stored bits of every bin, one row per text; a text without words has zeros."""
    hashes, ranges = shingles(*word_hashes(*text_buffer(column)), SHINGLE_WORDS)
    low = mix(min_hashes(hashes, ranges) ^ seeded(3, BINS)) & np.uint64(2 ** STORED_BITS - 1)
    return np.where((np.diff(ranges) > 0)[:, None], low, np.uint64(0)).astype(np.uint8)


def packed(bits: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, one digit per bin."""
    return [row.tobytes().hex() for row in (bits[:, 0::2] << 4 | bits[:, 1::2])]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the texts behind two rows of fingerprints."""
    chance = 2.0 ** -STORED_BITS
    return np.clip(((left == right).mean(axis=1) - chance) / (1 - chance), 0, 1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and the next document.

    The next document is the one with the next smaller doc_id, and the largest
    after the smallest.  The edited text has its last half (rounded down, in
    code points) replaced by as many code points from the start of the next
    document.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  A NULL text counts as empty,
    a NULL doc_id comes last, rows of equal doc_id follow each other in any
    order, and a single document follows itself.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = run_bounds(docs)
    key = order_key(F.col("doc_id"))
    # The largest document of each run also ends the run above it; the topmost ends the lowest.
    tops = (docs.select(key.alias("key")).withColumn("run", run_of(bounds, F.col("key")))
            .groupBy("run").agg(F.max("key").alias("key")).orderBy("run").collect())
    ends = {top.key: after.run for top, after in zip(tops, tops[1:] + tops[:1])}
    guests = F.create_map(*[F.lit(x) for pair in ends.items() for x in pair]) if ends else F.lit(None).cast("map<bigint,int>")
    dealt = (docs.withColumn("key", key).withColumn("run", run_of(bounds, F.col("key")))
             .withColumn("runs", F.when(F.col("key").isin(list(ends)),
                                        F.array("run", F.element_at(guests, F.col("key"))))
                         .otherwise(F.array("run")))
             .select("doc_id", "text", "key", F.posexplode("runs").alias("guest", "run"))
             .repartition("run").sortWithinPartitions("run", "guest", F.desc("key")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            bits = fingerprint(part.column("text"))
            ids, texts, runs, guests = (part.column(c).to_pylist() for c in ("doc_id", "text", "run", "guest"))
            if last:
                ids, texts, runs, guests = ([a, *b] for a, b in zip(last, (ids, texts, runs, guests)))
                bits = np.concatenate([last[4], bits])
            last = ids[-1], texts[-1], runs[-1], guests[-1], bits[-1:]
            own = [i for i in range(len(ids) - 1) if runs[i] == runs[i + 1] and not guests[i]]
            if not own:
                continue
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
            after = fingerprint(pa.array(edited, pa.large_string()))
            own = np.array(own)
            yield pa.record_batch({
                "doc_id": pa.array([ids[i] for i in own], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                "fingerprint": pa.array(packed(bits[own])),
                "edited_fingerprint": pa.array(packed(after)),
                "near_edited": pa.array(likeness(bits[own], after)),
                "near_next": pa.array(likeness(bits[own], bits[own + 1]))})

    return dealt.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_documents(spark.read.parquet(table_path(tables_dir, "documents")))
