"""Quality scores from positive-unlabelled learning.

Only good documents are trusted labels; all other web text is a mix of good
and bad.  A linear model on text statistics minimises the non-negative
unbiased risk: the risk on bad text is estimated as the unlabelled risk less
the good documents' share of it, and is never allowed below zero.  The share
of good documents, the class prior, is estimated from the labelled rows.

The model is fitted on a bounded sample, ``sample_rows`` trusted and as many
unlabelled documents, and then scores every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.text_bytes import slices, text_buffer, word_hashes
from feedlens.sources.tables import table_path


SAMPLE_ROWS = 20_000
FOLDS = 5
KEEP_SCORE = 0.3


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text, computed over the whole text.

    Shares of every ASCII character (letters pooled into lower and upper
    case), of other bytes, and of words that repeat one of the four words
    before them, on a logarithmic scale; then word length and text length.
    """
    data, offsets = text_buffer(column)
    rows, sizes = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(rows), sizes)
    counts = np.bincount(owner * 256 + data, minlength=rows * 256).reshape(rows, 256).astype(float)
    groups = [counts[:, 97:123].sum(1), counts[:, 65:91].sum(1), counts[:, 48:58].sum(1),
              counts[:, 128:].sum(1), counts[:, :10].sum(1) + counts[:, 11:32].sum(1)]
    signs = [counts[:, [10]], counts[:, 32:48], counts[:, 58:65], counts[:, 91:97], counts[:, 123:128]]
    shares = np.column_stack([*groups, *signs]) / np.maximum(sizes, 1)[:, None]

    words, ranges = word_hashes(data, offsets)
    n_words = np.diff(ranges)
    of_row = np.repeat(np.arange(rows), n_words)
    again = []
    for lag in range(1, 5):
        same = (words[lag:] == words[:-lag]) & (of_row[lag:] == of_row[:-lag])
        again.append(np.bincount(of_row[lag:][same], minlength=rows) / np.maximum(n_words, 1))
    return np.column_stack([
        np.log1p(1000 * shares), np.log1p(1000 * np.column_stack(again)),
        np.log1p(sizes / np.maximum(n_words, 1)), np.log1p(sizes)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear model; ``score`` gives the chance that a text is good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, column: pa.Array) -> np.ndarray:
        margin = (text_statistics(column) - self.centre) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_weights(trusted: np.ndarray, unlabelled: np.ndarray, prior: float,
                steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased logistic risk with Adam."""
    both = np.concatenate([trusted, unlabelled])
    centre, scale = both.mean(0), both.std(0) + 1e-3
    good, mixed = (np.column_stack([(x - centre) / scale, np.ones(len(x))]) for x in (trusted, unlabelled))
    theta = np.zeros(good.shape[1])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z_good, z_mixed = good @ theta, mixed @ theta
        bad_risk = np.logaddexp(0, z_mixed).mean() - prior * np.logaddexp(0, z_good).mean()
        p_good, p_mixed = 1 / (1 + np.exp(-z_good)), 1 / (1 + np.exp(-z_mixed))
        as_bad = p_mixed @ mixed / len(mixed) - prior * (p_good @ good) / len(good)
        if bad_risk >= 0:
            gradient = as_bad - prior * ((1 - p_good) @ good) / len(good)
        else:
            gradient = -as_bad
        gradient = gradient + decay * np.append(theta[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta = theta - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, theta[:-1], float(theta[-1]), prior)


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on at most ``sample_rows`` trusted and about as many unlabelled documents.

    ``labels`` holds ``doc_id, quality``.  Labels of the held-out fold are not
    read.  Rows with quality 0 or no label count as unlabelled text; quality 0
    is used only to estimate the class prior.  Without any trusted document,
    every text scores 0.5.
    """
    spread = F.xxhash64("doc_id", F.lit("sample"))
    known = labels.where(F.col("doc_id").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    shares = known.agg(F.avg(F.when(F.col("quality").isNotNull(), (F.col("quality") == 1).cast("int")))).first()
    prior = min(max(shares[0] or 0.5, 0.01), 0.99)
    trusted = known.where("quality = 1").select("doc_id").distinct().orderBy(spread).limit(sample_rows)
    share = min(1.0, sample_rows / max(docs.select("doc_id").count(), 1))
    sample = (docs.select("doc_id", "text")
              .join(F.broadcast(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left")
              .withColumn("mixed", (F.pmod(spread, F.lit(1_000_000)) < int(share * 1_000_000))
                          & ~in_held_out_fold(F.col("doc_id")))
              .where("trusted or mixed"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = text_statistics(part.column("text")).astype(np.float32)
            yield pa.record_batch({
                "trusted": part.column("trusted"), "mixed": part.column("mixed"),
                "values": pa.array([row.tobytes() for row in values], pa.binary())})

    rows = sample.mapInArrow(measure, "trusted boolean, mixed boolean, values binary").toPandas()
    values = np.array([np.frombuffer(v, np.float32) for v in rows["values"]], dtype=float)
    good, mixed = (rows[c].eq(True).to_numpy() for c in ("trusted", "mixed"))
    if not good.any() or not mixed.any():
        width = text_statistics(pa.array([""])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, prior)
    return fit_weights(values[good], values[mixed], prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: 0 to 1, higher for better text; NULL scores as an empty text.

    An existing column of that name is replaced.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.append_column("score", pa.array(model.score(part.column("text")), pa.float64()))

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return (score_quality(docs, fit_quality(docs, labels))
            .select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")))
