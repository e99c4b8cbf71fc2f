"""Near-duplicate documents: a Jaccard join of word n-gram sets.

Two sets that are similar enough must share a token among the first few of
each, in any order of the tokens that is the same for all documents.  The join
uses several such orders and keeps the candidates that pass all of them.  The
orders put rare tokens first, by a counting sketch of fixed size over all
documents, and differ in how they arrange tokens of like rarity.  The place of
the first token that two sets share bounds how many they can share at all.  Each
set also has a short signature, and the bits in which two signatures differ bound
from below how many tokens only one of the sets has.  So nearly all candidates
that do not link go before any text is sent.

Large groups of near copies are never expanded into all pairs.  Equal sets are
one node from the start, and all members of a token's group are first compared
with one pivot.  Members of a large group are then described by how they differ
from a set in the group's middle.  Two sets that differ little from it are
linked without a comparison; two that differ more can only be linked if they
share some of their differences, which few do.  So no link is lost, and members
that miss each other narrowly are not compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.steps import write_step
from feedlens.llm.text_bytes import (distinct_per_row, mix, returns_memory, seeded, shingles, slices,
                                     text_buffer, word_hashes)
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


ORDERS = 2
SKETCH_BITS = 19
BLOCKS = 32
BUCKETS_PER_PARTITION = 4
CELLS_PER_PARTITION = 16
MOST_PARTNERS = 32
MIDDLE_OF = 31
SIGNATURE_BITS = 1024


def _shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_row(*shingles(*word_hashes(*text_buffer(column)), words))


def _set_ids(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """64-bit names of sets: equal sets have equal names."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(total[ranges[1:]] - total[ranges[:-1]] + np.diff(ranges).astype(np.uint64)).view(np.int64)


def _signatures(hashes: np.ndarray, ranges: np.ndarray) -> pa.Array:
    """Per set a row of bits that tell whether an odd number of its tokens falls into each cell.

    A token that only one of two sets has changes one bit, so two sets differ in
    at least as many tokens as their signatures in bits.
    """
    per_row = SIGNATURE_BITS // 64
    cell = (hashes & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64)
    word = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges)) * per_row + cell // 64
    order = np.argsort(word, kind="stable")
    word, bit = word[order], np.uint64(1) << (cell[order] % 64).astype(np.uint64)
    bits = np.zeros((len(ranges) - 1) * per_row, dtype=np.uint64)
    if len(word):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        bits[word[starts]] = np.bitwise_xor.reduceat(bit, starts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(ranges)) * per_row, pa.int32()), pa.array(bits.view(np.int64)))


def _summaries(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, name and signature, and per task the sketch of token counts."""
    @returns_memory
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for part in slices(batches):
            hashes, ranges = _shingle_sets(part.column("text"), words)
            sketch += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(sketch))
            rows = part.num_rows
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "text_key": part.column("text_key"),
                "n_shingles": pa.array(np.diff(ranges), pa.int64()),
                "id": pa.array(_set_ids(hashes, ranges)), "signature": _signatures(hashes, ranges),
                "block": pa.nulls(rows, pa.int32()),
                "counts": pa.nulls(rows, pa.binary())})
        if sketch.any():
            blocks = np.minimum(sketch, 65535).astype(np.uint16).reshape(BLOCKS, -1)
            yield pa.record_batch({
                "doc_id": pa.nulls(BLOCKS, pa.int64()), "text_key": pa.nulls(BLOCKS, pa.int64()), "n_shingles": pa.nulls(BLOCKS, pa.int64()),
                "id": pa.nulls(BLOCKS, pa.int64()), "signature": pa.nulls(BLOCKS, pa.list_(pa.int64())),
                "block": pa.array(range(BLOCKS), pa.int32()),
                "counts": pa.array([b.tobytes() for b in blocks], pa.binary())})

    return docs.mapInArrow(summarise, "doc_id long, text_key long, n_shingles long, id long, signature array<long>, "
                                      "block int, counts binary")


def _rarity(parts: DataFrame) -> np.ndarray:
    """Sum the tasks' sketches into one class of rarity per cell: half a megabyte, whatever the input."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
                sums[block] = sums.get(block, 0) + counts
        if sums:
            yield pa.record_batch({"block": pa.array(sums, pa.int32()), "classes": pa.array(
                [np.log2(s + 1).astype(np.uint8).tobytes() for s in sums.values()], pa.binary())})

    rows = parts.repartition(BLOCKS, "block").mapInArrow(add, "block int, classes binary").collect()
    out = np.zeros((BLOCKS, (1 << SKETCH_BITS) // BLOCKS), dtype=np.uint8)
    for row in rows:
        out[row.block] = np.frombuffer(row.classes, np.uint8)
    return out.ravel()


def _shared_prefixes(docs: DataFrame, rarity: np.ndarray, words: int, percent: int) -> DataFrame:
    """Members of every token's group: sets with that token in their prefix, two at least.

    Returns ``token_order, token, id, pivot, left, pivot_left``; the pivot is the
    group's smallest member, and ``left`` counts a member's tokens from this one
    on.  Tasks pack their prefix tokens by bucket before the
    shuffle, each (token, set) once.
    """
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @returns_memory
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, ranges = _shingle_sets(part.column("text"), words)
            ids, sizes = _set_ids(hashes, ranges), np.diff(ranges)
            first = np.zeros(len(ids), dtype=bool)
            first[np.unique(ids, return_index=True)[1]] = True
            length = np.where(first & (sizes > 0), sizes + (-percent * sizes // 100) + 1, 0)
            rare = rarity[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
            for order, salt in enumerate(seeded(4, ORDERS)):
                keys, of_row = distinct_per_row(rare | (mix(hashes ^ salt) >> np.uint64(8)), ranges)
                place = np.arange(len(keys)) - np.repeat(of_row[:-1], np.diff(of_row))
                head = place < np.repeat(length, np.diff(of_row))
                tokens, owners = mix(keys[head]), np.repeat(ids, np.diff(of_row))[head]
                left = (np.repeat(of_row[1:], np.diff(of_row)) - np.arange(len(keys)))[head].astype(np.uint32)
                bucket = (tokens >> np.uint64(32)).astype(np.int64) % buckets
                by_bucket = np.argsort(bucket, kind="stable")
                tokens, owners, left = tokens[by_bucket].astype(np.uint32), owners[by_bucket], left[by_bucket]
                cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch({
                    "bucket": pa.array(used * ORDERS + order, pa.int32()),
                    "tokens": pa.array([tokens[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
                    "ids": pa.array([owners[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary()),
                    "left": pa.array([left[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary())})

    def groups(bucket: int, tokens: list[bytes], ids: list[bytes], lefts: list[bytes]) -> pa.RecordBatch:
        token, member = np.frombuffer(b"".join(tokens), np.uint32), np.frombuffer(b"".join(ids), np.int64)
        left = np.frombuffer(b"".join(lefts), np.uint32)
        # Of two tokens of a set that look alike here, the earlier counts.
        order = np.lexsort((-left.astype(np.int64), member, token))
        token, member, left = token[order], member[order], left[order].astype(np.int32)
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (member[1:] != member[:-1])
        token, member, left = token[new], member[new], left[new]
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        sizes = np.diff(np.append(starts, len(token)))
        shared = np.repeat(sizes > 1, sizes)
        full = token[shared].astype(np.int64) | np.int64(bucket) << np.int64(32)
        return pa.record_batch({
            "token_order": pa.array(np.full(len(full), bucket % ORDERS), pa.int32()), "token": pa.array(full),
            "id": pa.array(member[shared]), "pivot": pa.array(np.repeat(member[starts], sizes)[shared]),
            "left": pa.array(left[shared]), "pivot_left": pa.array(np.repeat(left[starts], sizes)[shared])})

    @returns_memory
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for bucket, *part in zip(*(batch.column(c).to_pylist() for c in ("bucket", "tokens", "ids", "left"))):
                if bucket != current and parts:
                    yield groups(current, *zip(*parts))
                    parts = []
                current = bucket
                parts.append(part)
        if parts:
            yield groups(current, *zip(*parts))

    return (docs.mapInArrow(prefixes, "bucket int, tokens binary, ids binary, left binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(collect, "token_order int, token long, id long, pivot long, left int, pivot_left int"))


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough, by exact comparison.

    Pairs are dealt over a grid of cells by both members, and each text goes
    once to every cell that needs it.  So a text in very many pairs is sent to
    one row or column of the grid at most, not along with every pair.
    """
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = math.isqrt(CELLS_PER_PARTITION * partitions) + 1
    line = lambda name: F.pmod(F.xxhash64(name), F.lit(side))
    dealt = pairs.select((line("a") * side + line("b")).alias("cell"), "a", "b")
    needed = dealt.select("cell", F.col("a").alias("id")).union(dealt.select("cell", "b")).distinct()
    rows = (needed.join(texts, "id").select("cell", F.lit(False).alias("is_pair"), F.col("id").alias("a"),
                                            F.lit(None).cast("long").alias("b"), "text")
            .union(dealt.select("cell", F.lit(True), "a", "b", F.lit(None).cast("string"))))

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}
        for part in slices(batches):
            hashes, ranges = _shingle_sets(part.column("text"), words)
            links = []
            for i, (at, is_pair, a, b) in enumerate(zip(*(part.column(c).to_pylist() for c in (
                    "cell", "is_pair", "a", "b")))):
                if at != cell:
                    cell, sets = at, {}
                if not is_pair:
                    sets[a] = hashes[ranges[i]:ranges[i + 1]].copy()
                    continue
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    links.append((a, b))
            if links:
                yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*links)], names=["a", "b"])

    return (rows.repartition("cell").sortWithinPartitions("cell", "is_pair")
            .mapInArrow(compare, "a long, b long"))


def _texts(docs: DataFrame, sets: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each of the given sets, as ``id, text``."""
    rows = ids.distinct().join(sets, "id").select("id", F.col("row.doc_id").alias("row_id"), F.col("row.text_key").alias("row_key"))
    return (docs.join(rows, docs["doc_id"].eqNullSafe(rows["row_id"]) & (docs["text_key"] == rows["row_key"]))
            .dropDuplicates(["id"]).select("id", "text"))


def _in_all_orders(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` that share a prefix token in every order; no others are candidates.

    ``pairs`` holds ``a, b, token_order, left`` for each shared prefix token;
    ``left`` is how many tokens both have from there on at most.  It is largest
    at the first shared token, and no more than that can be common: ``least``
    is the smallest such bound of all orders.
    """
    most = [F.max(F.when(F.col("token_order") == order, F.col("left"))).alias(f"most_{order}") for order in range(ORDERS)]
    least = F.least(*[F.coalesce(f"most_{order}", F.lit(0)) for order in range(ORDERS)])
    return pairs.groupBy("a", "b").agg(*most).select("a", "b", least.cast("long").alias("least")).where("least > 0")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with the sum of their sizes, in how many bits their signatures differ, and whether they may link."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"{side}_n"),
                                       F.col("signature").alias(f"{side}_bits")), side)
    differing = F.zip_with("a_bits", "b_bits", lambda one, two: F.bit_count(one.bitwiseXOR(two)))
    return (pairs.select("a", "b", "least", (F.col("a_n") + F.col("b_n")).alias("both"),
                         F.aggregate(differing, F.lit(0), lambda total, bits: total + bits).alias("apart"))
            .withColumn("may_link", F.expr(f"{100 + percent} * least >= {percent} * both and "
                                           f"{100 + percent} * apart <= {100 - percent} * both")))


def _alike() -> Column:
    """Whether at most half of two sets' tokens seem to be in only one of them, by their signatures."""
    half = 1 - F.exp(-F.col("both") / SIGNATURE_BITS)
    return F.col("apart") <= SIGNATURE_BITS / 2 * half


def _crowded(members: DataFrame) -> DataFrame:
    """Members ``(pivot, id)`` of the groups in which each has many others of another star, on average.

    ``members`` are those that resemble their pivot, not all that share a token with it.
    A set in several of these groups is a member of the largest alone, so its text is sent once.
    """
    stars = members.groupBy("pivot", "star").agg(F.count("*").alias("n"))
    crowds = (stars.groupBy("pivot").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same"))
              .where(F.col("all") * F.col("all") - F.col("same") > MOST_PARTNERS * F.col("all")).select("pivot", "all"))
    homes = members.join(crowds, "pivot").groupBy("id").agg(F.max(F.struct("all", "pivot"))["pivot"].alias("pivot"))
    large = homes.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") > MOST_PARTNERS)
    return homes.join(large, "pivot").select("pivot", "id")


def _middles(members: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Per pivot a set in the middle of its members: the shingles that most of a few members have.

    The choice only steers the work; any other set would lead to the same links.
    """
    place = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("id"), "id"))
    few = members.withColumn("place", place).where(F.col("place") <= MIDDLE_OF)

    def middle(group: pa.Table) -> pa.Table:
        hashes, counts = np.unique(np.concatenate([
            _shingle_sets(chunk, words)[0] for chunk in group.column("text").chunks]), return_counts=True)
        return pa.table({"pivot": group.column("pivot")[:1].cast(pa.int64()), "middle": pa.array(
            [hashes[2 * counts > group.num_rows].tobytes()], pa.binary())})

    return (few.join(texts, "id").select("pivot", "text").groupBy("pivot")
            .applyInArrow(middle, "pivot long, middle binary"))


def _differences(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """How each member differs from the middle of its pivot's group.

    ``n_diff`` counts the shingles that only one of the two has, and ``diff``
    lists them where they are at most half the member's size.  ``excess`` is
    scaled such that two members link exactly if ``2 * (100 + percent)`` times
    their number of common differences reaches the sum of their excesses.
    """
    rows = (members.join(_middles(members, texts, words), "pivot").join(texts, "id")
            .select("pivot", "id", "middle", "text"))

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, ranges = _shingle_sets(part.column("text"), words)
            sizes = np.diff(ranges)
            diffs = [np.setxor1d(hashes[start:end], np.frombuffer(middle.as_buffer(), np.uint64), assume_unique=True)
                     for start, end, middle in zip(ranges[:-1], ranges[1:], part.column("middle"))]
            counts = np.array([len(diff) for diff in diffs], dtype=np.int64)
            yield pa.record_batch({
                "pivot": part.column("pivot"), "id": part.column("id"), "n_diff": pa.array(counts),
                "excess": pa.array((100 + percent) * counts - (100 - percent) * sizes, pa.int64()),
                "diff": pa.array([diff.view(np.int64) if 2 * len(diff) <= size else None
                                  for diff, size in zip(diffs, sizes)], pa.list_(pa.int64()))})

    return rows.mapInArrow(compare, "pivot long, id long, n_diff long, excess long, diff array<long>")


def _sure_links(near: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from each group's most central member to those that need no common difference.

    Two members that link without one both link to the most central member too.
    """
    core = near.groupBy("pivot").agg(F.min(F.struct("excess", "id")).alias("core"))
    return (near.join(core, "pivot").where("id != core.id and excess + core.excess <= 0")
            .select(F.col("core.id").alias("a"), F.col("id").alias("b")))


def _sharing_differences(near: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different stars that may have enough differences in common.

    Differences are ordered by how many members have them.  ``left`` counts
    those from one on, so the first common one bounds how many there can be.
    """
    tokens = near.select("pivot", "id", "star", "excess", F.explode("diff").alias("token"))
    common = tokens.groupBy("pivot", "token").agg(F.count("*").alias("members")).where("members > 1")
    last_first = Window.partitionBy("pivot", "id").orderBy(F.desc("members"), F.desc("token"))
    placed = tokens.join(common, ["pivot", "token"]).withColumn("left", F.row_number().over(last_first))
    one, two = (placed.select("pivot", "token", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "star", "excess", "left")])
                for side in "ab")
    return (one.join(two, ["pivot", "token"])
            .where("a_id < b_id and a_star != b_star and a_excess + b_excess > 0")
            .where(f"{2 * (100 + percent)} * least(a_left, b_left) >= a_excess + b_excess")
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets reach a Jaccard similarity.

    Two documents link when ``100 * intersection >= percent * union`` of their
    distinct shingles of ``words`` words; letters A to Z are lower-cased.  A
    text with fewer words is one shingle; one without words, or NULL, links
    with nothing.  Returns ``doc_id, n_shingles, component_id, text_key`` for
    every row: the smallest doc_id reachable by links, and ``xxhash64`` of the
    text, which tells rows with one doc_id apart.  Texts that share a doc_id are
    compared each on their own, and a NULL doc_id is never a component's name
    unless all its members have none.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    work = new_work_path(spark, "ngram-join")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return write_step(frame, f"{work}/{name}")

    summaries = stored(_summaries(docs, words), "summaries")
    rarity = _rarity(summaries.where("block is not null").select("block", "counts"))
    hashed = summaries.where("block is null")
    members = hashed.select("doc_id", "text_key", "n_shingles", "id")
    shared = stored(_shared_prefixes(docs, rarity, words, percent), "shared")

    sets = stored(hashed.where("n_shingles > 0").groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("row"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "sets")

    to_pivot = shared.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"), "token_order",
                                                    F.least("left", "pivot_left").alias("left"))
    pivot_pairs = stored(_compared(_in_all_orders(to_pivot), sets, percent).withColumn("is_alike", _alike())
                         .where("may_link or is_alike"), "pivot-pairs")
    texts = stored(_texts(docs, sets, pivot_pairs.select(F.explode(F.array("a", "b")).alias("id"))), "texts")
    pivot_links = stored(_links(pivot_pairs.where("may_link").select("a", "b"), texts, words, percent), "pivot-links")

    def starred(frame: DataFrame, *links: DataFrame) -> DataFrame:
        """Rows with the node that their set is linked to, from the first links that have one, else the set itself."""
        for rank, found in enumerate(links):
            frame = frame.join(found.groupBy(F.col("b").alias("id")).agg(F.min("a").alias(f"star{rank}")), "id", "left")
        stars = [f"star{rank}" for rank in range(len(links))]
        return frame.withColumn("star", F.coalesce(*stars, "id")).drop(*stars)

    alike = pivot_pairs.where("is_alike")
    crowded = _crowded(starred(alike.select(F.col("a").alias("pivot"), F.col("b").alias("id"))
                               .union(alike.select("a", "a").distinct()), pivot_links))
    differences = stored(_differences(crowded, texts, words, percent), "differences")
    near = differences.where("diff is not null")
    sure_links = stored(_sure_links(near), "sure-links")
    sharing = _sharing_differences(starred(near, sure_links, pivot_links), percent)

    labelled = starred(shared, sure_links, pivot_links)
    mixed = (labelled.groupBy("token_order", "token").agg(F.min("star").alias("low"), F.max("star").alias("high"))
             .where("low != high").select("token_order", "token"))
    rest = (labelled.join(mixed, ["token_order", "token"]).join(sets.select("id", "n_shingles"), "id")
            .join(differences.select("id", F.col("pivot").alias("home"), "n_diff",
                                     F.col("diff").isNotNull().alias("is_near")), "id", "left"))
    one, two = (rest.select("token_order", "token", *[F.col(c).alias(f"{side}_{c}") for c in (
        "id", "star", "n_shingles", "home", "n_diff", "is_near", "left")]) for side in "ab")
    across = (one.join(two, ["token_order", "token"]).where("a_id < b_id and a_star != b_star")
              .where(f"100 * least(a_n_shingles, b_n_shingles) >= {percent} * greatest(a_n_shingles, b_n_shingles)")
              .where(f"coalesce(a_home != b_home, true) or not (a_is_near and b_is_near) and "
                     f"{100 + percent} * abs(a_n_diff - b_n_diff) <= {100 - percent} * (a_n_shingles + b_n_shingles)")
              .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "token_order",
                      F.least("a_left", "b_left").alias("left")))
    # The bound on common differences already holds for pairs that share them.
    found = (_in_all_orders(across).union(sharing.withColumn("least", F.lit(2 ** 40)))
             .groupBy("a", "b").agg(F.min("least").alias("least")))
    others = stored(_compared(found, sets, percent).where("may_link").select("a", "b"), "other-pairs")
    other_texts = stored(_texts(docs, sets, others.select(F.explode(F.array("a", "b")).alias("id"))), "other-texts")
    other_links = stored(_links(others, other_texts, words, percent), "other-links")

    linked = connected_components(pivot_links.union(sure_links).union(other_links))
    placed = sets.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.select("id", "component").join(names, "component").select("id", "component_id")
    return (members.join(named, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), words=3, percent=90)
