"""Mix a corpus to target weights by iterative proportional fitting.

Tokens are counted for each cell of source, language and topic.  The cells'
weights are raked: scaled to the target shares of the sources, then of the
languages, then of the topics, over and over until all three hold.  Cells are
few whatever the number of documents, so one small task rakes them.  Documents
are then sampled with their cell's probability, so the sample has the target
shares in expectation.

Topics are clusters of word use, fitted on all documents: in each round, tasks
add up the documents nearest to each centre, and only these sums leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.steps import write_step
from feedlens.llm.text_bytes import slices, text_buffer, word_hashes
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


TOPICS = 8
FEATURES = 128
LEAST_GAIN = 1e-4
UNIT = 1 << 30
MARGINS = ("source", "lang", "topic")
EVENNESS = 0.1
SHORT_SHARE = 0.01
TOLERANCE = 1e-6


def word_use(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Logarithmic counts of hashed words per text, and the number of words."""
    words, rows = word_hashes(*text_buffer(column))
    owner = np.repeat(np.arange(len(column)), np.diff(rows))
    counts = np.bincount(owner * FEATURES + (words % np.uint64(FEATURES)).astype(np.int64),
                         minlength=len(column) * FEATURES)
    return np.log1p(counts.reshape(len(column), FEATURES)), np.diff(rows)


def _directions(use: np.ndarray, usual: np.ndarray) -> np.ndarray:
    own = use / np.maximum(np.linalg.norm(use, axis=1, keepdims=True), 1e-9) - usual
    return own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)


def _stored_use(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("use").to_pylist()), np.float16).reshape(-1, FEATURES).astype(float)


def _sums(uses: DataFrame, usual: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of documents nearest to each centre, and the sum of their directions.

    Directions are added as whole numbers of ``1 / UNIT``, so the sums do not
    depend on how the documents are dealt over tasks.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), FEATURES + 1), dtype=np.int64)
        for batch in batches:
            points = _directions(_stored_use(batch), usual)
            nearest = np.argmax(points @ centres.T, axis=1)
            whole = np.rint(points * UNIT).astype(np.int64)
            for i in np.unique(nearest):
                sums[i, 0] += (nearest == i).sum()
                sums[i, 1:] += whole[nearest == i].sum(axis=0)
        used = np.flatnonzero(sums[:, 0])
        yield pa.record_batch({"centre": pa.array(used, pa.int32()),
                               "sums": pa.array([sums[i].tobytes() for i in used], pa.binary())})

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for centre, part in zip(batch.column("centre").to_pylist(), batch.column("sums").to_pylist()):
                sums[centre] = sums.get(centre, 0) + np.frombuffer(part, np.int64)
        yield pa.record_batch({"centre": pa.array(list(sums), pa.int32()),
                               "sums": pa.array([part.tobytes() for part in sums.values()], pa.binary())})

    schema = "centre int, sums binary"
    total = np.zeros((len(centres), FEATURES + 1), dtype=np.int64)
    for row in uses.mapInArrow(add, schema).repartition(1).mapInArrow(unite, schema).collect():
        total[row.centre] = np.frombuffer(row.sums, np.int64)
    return total[:, 0], total[:, 1:] / UNIT


def _farthest(uses: DataFrame, usual: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Direction of the document that is least like any centre; of several, the first by word use."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = np.round((_directions(_stored_use(batch), usual) @ centres.T).max(axis=1, initial=-1.0), 9)
            least = np.flatnonzero(likeness == likeness.min(initial=2.0))
            use = min((batch.column("use")[int(i)].as_py() for i in least), default=None)
            if use is not None:
                yield pa.record_batch({"likeness": pa.array([likeness.min()]), "use": pa.array([use], pa.binary())})

    row = uses.mapInArrow(measure, "likeness double, use binary").orderBy("likeness", "use").first()
    return _directions(np.frombuffer(row.use, np.float16).astype(float)[None], usual)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means on all documents: usual word use and the topics' directions."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            use, words = word_use(part.column("text"))
            yield pa.record_batch({"use": pa.array([row.tobytes() for row in use[words > 0].astype(np.float16)],
                                                   pa.binary())})

    uses = write_step(docs.select("text").mapInArrow(measure, "use binary"),
                      new_work_path(docs.sparkSession, "word-use"))
    (count,), total = _sums(uses, np.zeros(FEATURES), np.zeros((1, FEATURES)))
    if not count:
        return np.zeros(FEATURES), np.zeros((1, FEATURES))
    usual = total[0] / count
    centres = np.zeros((0, FEATURES))
    while len(centres) < min(topics, count):
        centres = np.vstack([centres, _farthest(uses, usual, centres)])
    likeness = 0.0
    while True:
        counts, sums = _sums(uses, usual, centres)
        sums = np.where(counts[:, None] > 0, sums, centres)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = sums / np.maximum(lengths, 1e-9)
        # The lengths add up to the documents' likeness to their centres, which no round lowers.
        before, likeness = likeness, lengths[counts > 0].sum() / count
        if likeness - before < LEAST_GAIN:
            break
    return usual, centres


def with_topics(docs: DataFrame, topics: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``topic`` and ``n_words`` to documents, replacing columns of these names."""
    usual, centres = topics
    docs = docs.drop("topic", "n_words")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            use, words = word_use(part.column("text"))
            topic = np.argmax(_directions(use, usual) @ centres.T, axis=1)
            yield (part.append_column("topic", pa.array(topic, pa.int32()))
                   .append_column("n_words", pa.array(words, pa.int64())))

    return docs.mapInArrow(assign, T.StructType([
        *docs.schema.fields, T.StructField("topic", T.IntegerType()), T.StructField("n_words", T.LongType())]))


def rake_cells(cells: pd.DataFrame, keep: float | None, evenness: float) -> np.ndarray:
    """Tokens to keep of every cell; see :func:`rake`."""
    tokens = cells.tokens.to_numpy(np.float64)
    places = [pd.factorize(cells[margin], use_na_sentinel=False)[0] for margin in MARGINS]
    held = [np.bincount(place, tokens) for place in places]
    shares = [sums ** (1 - evenness) / (sums ** (1 - evenness)).sum() for sums in held]
    wanted = tokens.sum() * (1.0 if keep is None else keep)
    if keep is None:
        for sums, share in zip(held, shares):
            order = np.argsort(sums / share, kind="stable")
            scarce = np.cumsum(sums[order]) <= SHORT_SHARE * tokens.sum()
            wanted = min(wanted, (sums / share)[order[scarce.sum()]])
    weight = tokens * wanted / tokens.sum()
    moved = 1.0
    while moved > TOLERANCE:
        before = weight
        for place, share in zip(places, shares):
            weight = np.minimum(tokens, weight * (share * wanted / np.bincount(place, weight))[place])
        moved = np.abs(weight - before).sum() / wanted
    return weight


def rake(cells: DataFrame, keep: float | None = None, evenness: float = EVENNESS) -> DataFrame:
    """Tokens to keep of every cell, so that each margin has its target share.

    ``cells`` holds ``source, lang, topic, tokens``.  A target share is
    proportional to the margin's tokens to the power ``1 - evenness``: 0 leaves
    the shares as they are, 1 makes them equal.  Of all tokens, the share
    ``keep`` is to stay.  By default as much stays as the targets allow: all of
    a corpus that is at its targets, else so much that values too rare for
    their target hold at most ``SHORT_SHARE`` of all tokens.  No cell keeps more
    than it has, so such values are kept whole and fall short.  Adds
    ``weight``, the tokens to keep, and ``probability``, the share of the cell
    that they are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            every = pd.concat(parts, ignore_index=True).sort_values(list(MARGINS), ignore_index=True)
            weight = rake_cells(every, keep, evenness)
            yield every.assign(weight=weight, probability=weight / every.tokens)

    return (cells.where("tokens > 0").select(*MARGINS, F.col("tokens").cast("long").alias("tokens")).coalesce(1)
            .mapInPandas(run, "source string, lang string, topic int, tokens long, weight double, probability double"))


def mix_documents(docs: DataFrame, keep: float | None = None, evenness: float = EVENNESS, seed: int = 5) -> DataFrame:
    """Decide which documents a balanced mix keeps; :func:`rake` tells what ``keep`` and ``evenness`` mean.

    Adds ``topic, n_words, probability, is_kept`` to the columns of ``docs``,
    replacing any of these names; a NULL source or language is a value of its
    own.  The draw depends on the seed and the doc_id only.  Documents without
    words weigh nothing and are not kept.
    """
    docs = docs.drop("topic", "n_words", "probability", "is_kept")
    topics = fit_topics(docs)
    cells = (with_topics(docs.select("source", "lang", "text"), topics)
             .groupBy(*MARGINS).agg(F.sum("n_words").alias("tokens")))
    rates = rake(cells, keep, evenness).select(*(F.col(m).alias(f"cell_{m}") for m in MARGINS), "probability")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    marked = with_topics(docs, topics)
    same = [marked[m].eqNullSafe(rates[f"cell_{m}"]) for m in MARGINS]
    return (marked.join(rates, same, "left").drop(*(f"cell_{m}" for m in MARGINS))
            .withColumn("probability", F.when(F.col("n_words") > 0, F.col("probability")).otherwise(0.0))
            .withColumn("is_kept", draw < F.col("probability")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and decision for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "lang", "text")
    return mix_documents(docs).drop("text")
