"""Nearest neighbours by cross-polytope hashing.

A few pseudo-random rotations (random signs and Hadamard transforms) are
applied to every vector; in each rotated space the vector falls to its nearest
signed axis.  A query probes, in every table, the several axes nearest to it,
and all vectors found there are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.text_bytes import mix, seeded
from feedlens.sources.tables import table_path


TABLES = 8
PROBES = 16
BLOCK = 8192
ROUNDS = 3


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors in the rotated space of one table, padded to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for signs in (seeded(100 + table, ROUNDS * size).reshape(ROUNDS, size) & np.uint64(1)):
        out = out * np.where(signs == 1, 1.0, -1.0)
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out = out.reshape(len(vectors), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def axes_by_distance(vectors: np.ndarray, table: int) -> np.ndarray:
    """All signed axes of a table for each vector, nearest first."""
    turned = rotated(vectors, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` nearest points of each query: query row, point row, exact score.

    ``ids`` must ascend, so that of equally near points the smaller ids are kept.
    """
    near = np.round(queries @ points.T, 12)
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None]
        above, level = near > least, near == least
        keep = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    else:
        keep = np.ones(near.shape, dtype=bool)
    row, column = np.nonzero(keep & (near > -np.inf))
    return row, column, (queries[row] * points[column]).sum(axis=1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query.

    Both tables hold ``vec_id, embedding``; a row is never its own neighbour,
    which its vec_id decides.  Vectors that are NULL, zero or hold NULL or
    non-finite components take no part, nor do those whose length differs from
    the most common one.  Returns ``query_id, rank, vec_id, score``, ties in order of
    vec_id; all other rows if there are fewer than ``k``.
    """
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
                    "and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    vectors, queries = (t.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                        .where("vec_id is not null").where(usable) for t in (vectors, queries))
    widths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"))
    width = (widths.orderBy(F.desc("n"), F.desc("width")).first() or {"width": 0})["width"]
    vectors, queries = (t.where(F.size("embedding") == width) for t in (vectors, queries))

    def matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column("embedding")
        return batch.column("vec_id").to_numpy(), column.flatten().to_numpy().reshape(len(column), width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, points = matrix(batch)
                cells = [axes_by_distance(points, t)[:, 0] + t * 4 * width for t in range(TABLES)]
                cell, n = np.unique(np.concatenate(cells), return_counts=True)
                yield pa.record_batch({"cell": pa.array(cell, pa.int32()), "n": pa.array(n, pa.int64())})

    def sizes(table: DataFrame) -> dict[int, int]:
        """Vectors at each signed axis of each table: a few thousand numbers for any input."""
        return {r.cell: r.n for r in table.mapInArrow(place, "cell int, n long")
                .groupBy("cell").agg(F.sum("n").alias("n")).collect()}

    in_cell = sizes(vectors)
    asked = sizes(queries)
    point_blocks = {cell: -(-n // BLOCK) for cell, n in in_cell.items()}
    query_blocks = {cell: max(1, -(-PROBES * asked.get(cell, 0) // BLOCK)) for cell in in_cell}

    def packed(cells: np.ndarray, rows: np.ndarray, ids: np.ndarray, points: np.ndarray,
               query: bool) -> Iterator[pa.RecordBatch]:
        """Deal rows to the blocks of their cells: a grid of points by queries for each cell."""
        order = np.argsort(cells, kind="stable")
        cells, rows = cells[order], rows[order]
        out = []
        for cell, start, stop in zip(*_runs(cells)):
            own = rows[start:stop]
            across, down = point_blocks[cell], query_blocks[cell]
            mine, others = (down, across) if query else (across, down)
            block = (mix(ids[own].astype(np.uint64)) % np.uint64(mine)).astype(np.int64)
            for b in np.unique(block):
                part = own[block == b]
                data = ids[part].tobytes(), points[part].tobytes()
                out += [(f"{cell}-{o}-{b}" if query else f"{cell}-{b}-{o}", query, *data) for o in range(others)]
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.string(), pa.bool_(), pa.binary(), pa.binary()))],
                names=["cell", "is_query", "ids", "points"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, points = matrix(batch)
                cells = np.concatenate([axes_by_distance(points, t)[:, 0] + t * 4 * width for t in range(TABLES)])
                yield from packed(cells, np.tile(np.arange(len(ids)), TABLES), ids, points, False)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, points = matrix(batch)
            cells, rows = [], []
            for t in range(TABLES):
                axes = axes_by_distance(points, t) + t * 4 * width
                held = np.array([in_cell.get(c, 0) for c in range(t * 4 * width, (t + 1) * 4 * width)])
                wanted = np.broadcast_to(np.arange(axes.shape[1]) < PROBES, axes.shape)
                if t == 0:  # the first table is probed until it holds enough other vectors
                    seen = np.cumsum(held[axes], axis=1) - held[axes]
                    wanted = wanted | (seen <= k)
                row, column = np.nonzero(wanted & (held[axes - t * 4 * width] > 0))
                cells.append(axes[row, column])
                rows.append(row)
            yield from packed(np.concatenate(cells), np.concatenate(rows), ids, points, True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpack(rows: list) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(b"".join(r[2] for r in rows), np.int64)
            order = np.argsort(ids, kind="stable")
            return ids[order], np.frombuffer(b"".join(r[3] for r in rows)).reshape(-1, width)[order]

        # What k neighbours found in one cell have reached, nothing below it can beat in another.
        reached: dict[int, float] = {}

        def answer(rows: list) -> Iterator[pa.RecordBatch]:
            asked, held = ([r for r in rows if r[1] is kind] for kind in (True, False))
            if not asked or not held:
                return
            (query_ids, targets), (ids, points) = unpack(asked), unpack(held)
            for start in range(0, len(query_ids), 256):
                some = slice(start, start + 256)
                row, column, score = best_of_block(targets[some], query_ids[some], points, ids, k)
                asking = query_ids[some].tolist()
                floor = np.array([reached.get(q, -np.inf) for q in asking])
                lowest = np.full(len(asking), np.inf)
                np.minimum.at(lowest, row, score)
                full = np.bincount(row, minlength=len(asking)) >= k
                reached.update((q, max(a, b)) for q, a, b, ok in zip(asking, floor, lowest, full) if ok)
                row, column, score = (x[score >= floor[row]] for x in (row, column, score))
                yield pa.record_batch({"query_id": pa.array(query_ids[some][row], pa.int64()),
                                       "vec_id": pa.array(ids[column], pa.int64()), "score": pa.array(score)})

        rows: list = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "is_query", "ids", "points"))):
                if rows and rows[0][0] != row[0]:
                    yield from answer(rows)
                    rows = []
                rows.append(row)
        yield from answer(rows)

    packed_schema = "cell string, is_query boolean, ids binary, points binary"
    found = (vectors.mapInArrow(index, packed_schema).union(queries.mapInArrow(probe, packed_schema))
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _runs(values: np.ndarray) -> tuple[list, list, list]:
    """Distinct values of a sorted array with their starts and stops."""
    distinct, starts = np.unique(values, return_index=True)
    return distinct.tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)]


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
