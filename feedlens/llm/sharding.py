"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Documents and the virtual nodes of every shard are hashed onto one ring.  A
document goes to the shard of the first node clockwise; when that shard is
full, it continues clockwise to the next shard with room.  Capacities add up
to exactly the number of documents, so shard sizes differ by one row at most,
and a changed shard count moves few documents besides those that must move.

Everything is DataFrame and SQL functions.  The ring is cut into a fixed
number of arcs, so filling the shards is a fold over one small array, whatever
the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import table_path


ARC_BITS = 12
ROWS_PER_BIN = 100_000

# Gives each arc's documents to the shards in clockwise order, as far as they have room.
_FILL = """
aggregate(
  arcs,
  named_struct('free', capacities, 'pieces', cast(array() as {pieces})),
  (state, a) -> aggregate(
    a.clockwise,
    named_struct('left', a.n, 'free', state.free, 'pieces', state.pieces),
    (s, shard) -> if(least(s.left, s.free[shard]) <= 0L, s, named_struct(
      'left', s.left - least(s.left, s.free[shard]),
      'free', transform(s.free, (f, i) -> if(i = shard, f - least(s.left, f), f)),
      'pieces', concat(s.pieces, array(named_struct(
        'arc', a.arc, 'shard', shard, 'first', a.n - s.left,
        'last', a.n - s.left + least(s.left, s.free[shard]) - 1L,
        'start', capacities[shard] - s.free[shard]))))),
    s -> named_struct('free', s.free, 'pieces', s.pieces))
).pieces
"""
_PIECES = "array<struct<arc: bigint, shard: int, first: bigint, last: bigint, start: bigint>>"


def _clockwise(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """For each arc, the shards in the order in which a document meets them."""
    nodes = (f"array_sort(transform(sequence(0, {shards * virtual_nodes - 1}), x -> named_struct("
             f"'arc', shiftrightunsigned(xxhash64('node', x div {shards}, x % {shards}), {64 - ARC_BITS}), "
             f"'order', x div {shards}, 'shard', x % {shards})))")
    return (spark.range(1 << ARC_BITS).withColumnRenamed("id", "arc")
            .withColumn("nodes", F.expr(nodes))
            .select("arc", F.expr(
                "array_distinct(transform(concat(filter(nodes, x -> x.arc >= arc), "
                "filter(nodes, x -> x.arc < arc)), x -> x.shard))").alias("clockwise")))


def assign_shards(docs: DataFrame, shards: int = 8, virtual_nodes: int = 128) -> DataFrame:
    """Shard and gapless position of every document.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: size
    is the text's UTF-8 bytes plus one (a NULL text has none), ``law`` is
    always ``rows`` (row counts of shards differ by one at most) and
    ``grown_shard`` is NULL, as balance depends on all documents.  Rows with a
    NULL doc_id are placed by their text, repeated rows each get a place of
    their own, and an empty table gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.select("doc_id").count()
    bins = total // (ROWS_PER_BIN << ARC_BITS) + 1
    in_arc = 1 << (63 - ARC_BITS)
    rows = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("place", F.shiftrightunsigned(
                F.xxhash64(F.coalesce("doc_id", "text_crc32")), 1))
            .withColumn("arc", F.shiftright("place", 63 - ARC_BITS))
            .withColumn("bin", F.expr(f"(place & {in_arc - 1}L) div {-(-in_arc // bins)}L")))

    in_bins = rows.groupBy("arc", "bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy("arc").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_bins.select("arc", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    capacities = [total // shards + (shard < total % shards) for shard in range(shards)]
    pieces = (_clockwise(spark, shards, virtual_nodes)
              .join(in_bins.groupBy("arc").agg(F.sum("n").alias("n")), "arc")
              .agg(F.array_sort(F.collect_list(F.struct("arc", "n", "clockwise"))).alias("arcs"))
              .withColumn("capacities", F.expr(f"array({', '.join(f'{c}L' for c in capacities)})"))
              .select(F.inline(F.expr(_FILL.format(pieces=_PIECES)))))

    in_order = Window.partitionBy("arc", "bin").orderBy("place", "doc_id", "text_crc32", "size")
    placed = (rows.withColumn("rank", F.row_number().over(in_order) - 1)
              .join(offsets, ["arc", "bin"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    # At most one piece for each arc and one more for each shard that fills up.
    return (placed.join(F.broadcast(pieces), "arc")
            .where(F.col("rank").between(F.col("first"), F.col("last")))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - F.col("first")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    return assign_shards(spark.read.parquet(table_path(tables_dir, "documents")))
