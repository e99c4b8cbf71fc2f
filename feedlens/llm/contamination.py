"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words.  A document
holds a window only if it holds every three-word shingle of it, so one
necessary shingle is enough to find all candidates: the rarest in the corpus.
Each place of that shingle gives one possible start of the window, which must
lie within the document, and the words there are then compared exactly.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.steps import write_step
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


SHINGLE_WORDS = 3
TOKENS_PER_PASS = 200_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS = "array<struct<first: int, last: int>>"


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and all other characters beyond ASCII, A to Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def _token(words: str, place: str, size: int) -> str:
    """SQL for the hash of the shingle of ``size`` words at a place."""
    return f"xxhash64({', '.join(f'{words}[{place} + {i}]' for i in range(size))})"


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items with the ids of the items that hold them."""
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         words_of(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item", F.explode(F.expr(
                f"transform(sequence(0, greatest(size(words) - {size}, 0)), i -> slice(words, i + 1, {size}))"))
                .alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _window_tokens(windows: DataFrame) -> DataFrame:
    """Every shingle of every window; a window of fewer words than a shingle is one itself."""
    cases = " ".join(f"when size(window) = {n} then array(struct(0 as offset, {n} as width, {_token('window', '0', n)} as token))"
                     for n in range(1, SHINGLE_WORDS))
    return windows.select("window", "items", F.inline(F.expr(
        f"case {cases} else transform(sequence(0, greatest(size(window) - {SHINGLE_WORDS}, 0)), "
        f"i -> struct(i as offset, {SHINGLE_WORDS} as width, {_token('window', 'i', SHINGLE_WORDS)} as token)) end")))


def _places(docs: DataFrame, tokens: dict[int, list[int]], size: int) -> DataFrame:
    """Per document its words' count and the places of benchmark shingles, each with the words around it.

    ``tokens`` maps a shingle's width to the hashes to look for.  The words
    around a place are those that any window with that shingle can cover.
    """
    found = [f"""if(size(words) < {width}, array(), transform(
        filter(sequence(0, greatest(size(words) - {width}, 0)), i -> {_token('words', 'i', width)} in ({', '.join(f"bigint('{t}')" if t == -2 ** 63 else f'{t}L' for t in hashes)})),
        i -> struct(i as place, {_token('words', 'i', width)} as token,
                    greatest(i - {size - width}, 0) as first,
                    slice(words, greatest(i - {size - width}, 0) + 1, least(i, {size - width}) + {size}) as around)))"""
             for width, hashes in sorted(tokens.items())]
    none = "cast(array() as array<struct<place: int, token: bigint, first: int, around: array<string>>>)"
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
            .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                    F.expr(f"concat({', '.join([none, *found])})").alias("places")))


def contaminated_spans(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``size`` consecutive words of an item, or the whole of a
    shorter item.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``spans`` (ascending, disjoint ranges of word positions, the
    last one excluded) and ``items`` (sorted ids, as text, of the items whose
    passages occur).  NULL texts have no words, repeated rows each get their
    row, an item without words matches nothing, and an item with a NULL id
    counts under an empty id.  Other columns are ignored.

    Hashes of the items' shingles, up to ``TOKENS_PER_PASS``, are part of one
    scan's filter; larger benchmarks take several scans, each for a share of
    the windows.
    """
    work = new_work_path(docs.sparkSession, "contamination")
    tokens = write_step(_window_tokens(_item_windows(items, size)), f"{work}/tokens")
    passes = max(1, -(-tokens.select("token").distinct().count() // TOKENS_PER_PASS))
    counted, occurrences = None, []
    for number in range(passes):
        part = tokens.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == number)
        hashes: dict[int, list[int]] = {}
        for row in part.select("width", "token").distinct().toLocalIterator():
            hashes.setdefault(row.width, []).append(row.token)
        found = write_step(_places(docs, hashes, size), f"{work}/places-{number}")
        counted = counted or found.select("doc_id", "text_key", "n_words")
        places = found.where(F.size("places") > 0).select("doc_id", "text_key", F.inline("places"))
        rarity = places.groupBy("token").agg(F.count("*").alias("n"))
        anchors = (part.join(rarity, "token", "left").groupBy("window")
                   .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("rarest"),
                        F.first("items").alias("items"))
                   .where("rarest.n > 0").select("window", "items", "rarest.offset", "rarest.token"))
        # At most TOKENS_PER_PASS windows, of ``size`` words each.
        occurrences.append(
            places.join(F.broadcast(anchors), "token")
            .withColumn("start", F.col("place") - F.col("offset"))
            .where("start >= 0")
            .where(F.expr("slice(around, start - first + 1, size(window)) = window"))
            .select("doc_id", "text_key", "start", (F.col("start") + F.size("window")).alias("end"), "items"))
    hits = occurrences[0]
    for more in occurrences[1:]:
        hits = hits.union(more)

    so_far = (Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = (hits.withColumn("first", F.greatest("start", F.coalesce(F.max("end").over(so_far), F.lit(0))))
              .groupBy("doc_id", "text_key")
              .agg(F.array_sort(F.collect_list(F.expr("if(first < end, struct(first, end as last), null)"))).alias("spans"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
              .withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"}))
    same = counted.doc_id.eqNullSafe(marked.hit_id) & (counted.text_key == marked.hit_key)
    return counted.join(marked, same, "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.expr(f"cast(array() as {_SPANS})")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and in how many items."""
    marked = contaminated_spans(spark.read.parquet(table_path(tables_dir, "documents")),
                                spark.read.parquet(table_path(tables_dir, "benchmark")))
    hit = F.expr("aggregate(spans, 0L, (n, span) -> n + span.last - span.first)")
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))
