"""Passages that repeat across a corpus, found with run-length indexes.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier: in a smaller doc_id, or earlier in the same document.

Every such string holds an anchor, the span of ``ANCHOR`` bytes with the
smallest hash in it, so equal strings meet under the same anchor.  What can
surround an anchor within one string is its context.  Anchors are shuffled as
hashes: a context seen before is a repeat as a whole.  Only contexts that
differ under the same anchor are compared as text.  Their index is a
run-compressed Burrows-Wheeler transform that keeps, for the head of each run,
its text position and its match with the suffix before it.  One pass over the
text streams the matching statistics of all other positions from these
samples, and matches of ``length`` bytes or more are marked.

An anchor with more contexts than one index should hold, such as one in a
licence line, has them dealt over blocks with an index each.  A block passes on
the earliest place of each string, and all places of a string but the earliest
of all blocks are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.doc_order import has_repeated_ids, number_rows, order_key
from feedlens.llm.steps import write_step
from feedlens.llm.text_bytes import (merge_spans, mix, prefix_hashes, slices, span_hashes, text_buffer,
                                     window_hashes)
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


LENGTH = 100
ANCHOR = 24
BUCKETS_PER_PARTITION = 4
INDEX_BYTES = 1 << 20
SEARCHED_AT_ONCE = 1 << 18
SCANNED_AT_ONCE = 1 << 18

_FOUND = "doc_id long, n_bytes long, sha256 string, start long, end long, anchor long"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum over every run of ``width`` values, by start."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: position, row, hash, and hashes of the context and its sides.

    Rows are scanned a few at a time, as the scan takes some fifty times their memory.
    """
    parts, first = [], 0
    while first < len(offsets) - 1 or not parts:
        start = offsets[first]
        last = max(first + 1, int(np.searchsorted(offsets, start + SCANNED_AT_ONCE, side="right")) - 1)
        some = offsets[first:last + 1]
        position, row, *hashes = _anchors_of_rows(data[start:some[-1]], some - start, length)
        parts.append((position + start, row + first, *hashes))
        first = last
    return tuple(np.concatenate(column) for column in zip(*parts))


def _anchors_of_rows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    width = length - ANCHOR + 1
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, *[none.astype(np.uint64)] * 3
    prefix = prefix_hashes(data)
    hashes = window_hashes(prefix, ANCHOR)
    lowest = _sliding(hashes, width, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(lowest)]
    lowest[np.arange(len(lowest)) + length > ends] = 0
    padding = np.zeros(width - 1, dtype=np.uint64)
    reached = _sliding(np.concatenate([padding, lowest, padding]), width, np.maximum)
    position = np.flatnonzero((hashes == reached) & (reached > 0))
    row = np.searchsorted(offsets, position, side="right") - 1
    low = np.maximum(offsets[row], position - length + ANCHOR)
    high = np.minimum(offsets[row + 1], position + length)
    context = mix(span_hashes(prefix, low, high) + (position - low).astype(np.uint64))
    side = (length - ANCHOR) // 2
    after = position + ANCHOR
    sides = [np.where(fits, span_hashes(prefix, np.where(fits, start, position), np.where(fits, start + side, position)),
                      mix(position.astype(np.uint64) ^ context)) >> np.uint64(32)
             for start, fits in ((position - side, position - side >= offsets[row]), (after, after + side <= offsets[row + 1]))]
    return position, row, hashes[position], context, sides[0] << np.uint64(32) | sides[1]


def _shares_a_side(anchor: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which contexts have the bytes before or after their anchor in common with another of the same anchor."""
    shared = np.zeros(len(anchor), dtype=bool)
    for half in (sides >> np.uint64(32), sides & np.uint64(0xFFFFFFFF)):
        order = np.lexsort((half, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (half[order][1:] == half[order][:-1])
        shared[order] |= np.append(same, False) | np.append(False, same)
    return shared


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by all keys, the last two being document and position; which rows start a new context."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), dtype=bool)
    anchor, context = keys[0][order], keys[1][order]
    new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
    return order, new


def _found(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "sha256": pa.string(), "start": pa.int64(),
             "end": pa.int64(), "anchor": pa.int64()}
    return pa.record_batch({name: pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind)
                            for name, kind in kinds.items()})


def _whole_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Rows of three kinds: each document's size and hash, repeated spans, and contexts to compare."""
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = ("anchors", "contexts", "owners", "positions", "sides")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_buffer(part.column("text"))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            position, row, anchor, context, sides = find_anchors(data, offsets, length)
            owner, position = ids[row], position - offsets[row]
            order, new = _first_of_each(anchor, context, owner, position)
            again = order[~new]
            spans = merge_spans(owner[again], np.maximum(position[again] - length + ANCHOR, 0), position[again] + length)
            hashed = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
            known = [_found(len(ids), doc_id=ids, n_bytes=np.diff(offsets), sha256=hashed),
                     _found(len(spans[0]), doc_id=spans[0], start=spans[1], end=spans[2])]
            for rows in known:
                if rows.num_rows:
                    yield pa.record_batch({
                        "bucket": pa.array(rows.column("doc_id").to_numpy() % buckets, pa.int32()),
                        **{name: rows.column(name) for name in rows.schema.names},
                        **{name: pa.nulls(rows.num_rows, pa.binary()) for name in packed}})
            order = order[new]
            bucket = (anchor[order] % np.uint64(buckets)).astype(np.int64)
            order = order[np.argsort(bucket, kind="stable")]
            cuts = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cuts))
            values = anchor[order], context[order], owner[order], position[order].astype(np.uint32), sides[order]
            if len(used):
                rows = _found(len(used))
                yield pa.record_batch({
                    "bucket": pa.array(used, pa.int32()),
                    **{name: rows.column(name) for name in rows.schema.names},
                    **{name: pa.array([column[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary())
                       for name, column in zip(packed, values)}})

    def compare(rows: list[tuple[bytes, ...]]) -> Iterator[pa.RecordBatch]:
        anchor, context, owner, position, sides = (np.frombuffer(b"".join(column), kind) for column, kind in zip(
            zip(*rows), (np.uint64, np.uint64, np.int64, np.uint32, np.uint64)))
        position = position.astype(np.int64)
        order, new = _first_of_each(anchor, context, owner, position)
        again = order[~new]
        spans = merge_spans(owner[again], np.maximum(position[again] - length + ANCHOR, 0), position[again] + length)
        yield _found(len(spans[0]), doc_id=spans[0], start=spans[1], end=spans[2])
        first = order[new]
        # A string reaches half of what it has besides the anchor on one side at least.
        open_ = first[_shares_a_side(anchor[first], sides[first])]
        yield _found(len(open_), doc_id=owner[open_], start=position[open_], anchor=anchor[open_].view(np.int64))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            known = batch.filter(batch.column("anchors").is_null())
            if known.num_rows:
                yield known.select(["doc_id", "n_bytes", "sha256", "start", "end", "anchor"])
            batch = batch.filter(batch.column("anchors").is_valid())
            for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", *packed))):
                if bucket != current and rows:
                    yield from compare(rows)
                    rows = []
                current = bucket
                rows.append(row)
        if rows:
            yield from compare(rows)

    return (docs.mapInArrow(scan, f"bucket int, {_FOUND}, " + ", ".join(f"{name} binary" for name in packed))
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, _FOUND))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexicographic order, by prefix doubling of those that still tie."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:len(text) + i]
    order = np.argsort(key)
    # A suffix ranks by the first place of those that tie with it.
    rank = np.zeros(len(text), dtype=np.uint64)
    places, key, known = np.arange(len(text)), key[order], 8
    while len(places):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = np.maximum.accumulate(np.where(new, places, 0))
        places = places[~(new & np.append(new[1:], True))]
        tied = order[places]
        # Of two that tie to the end of one, that one is shorter and comes first.
        after = np.where(tied + known < len(text), rank[np.minimum(tied + known, len(text) - 1)] + np.uint64(len(text)),
                         (len(text) - tied).astype(np.uint64))
        key = rank[tied] << np.uint64(32) | after
        within = np.argsort(key)
        order[places], key = tied[within], key[within]
        known *= 2
    return order


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the match between the suffixes at ``a`` and at ``b``."""
    padded = np.concatenate([text, np.zeros(1, dtype=np.uint8)]).astype(np.int16)
    padded[-1] = -1
    size, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    while len(going):
        x, y = a[going] + size[going], b[going] + size[going]
        going = going[(x != y) & (padded[np.minimum(x, len(text))] == padded[np.minimum(y, len(text))])]
        size[going] += 1
    return size


def matching_statistics(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and each position's match with the suffix before it in that order.

    Only the heads of the runs of the Burrows-Wheeler transform are compared as
    text.  Anywhere else, the byte before a suffix equals the byte before its
    neighbour, so the match is the one of the position before, less one.
    """
    order = suffix_order(text)
    transform = text[order - 1]
    heads = np.flatnonzero(np.concatenate([[True], (transform[1:] != transform[:-1])]) | (order == 0)
                           | np.concatenate([[True], order[:-1] == 0]))
    samples = np.zeros(len(heads), dtype=np.int64)
    samples[1:] = common_prefix(text, order[heads[1:]], order[heads[1:] - 1])
    sampled = np.zeros(len(text), dtype=np.int64)
    length = np.zeros(len(text), dtype=np.int64)
    sampled[order[heads]], length[order[heads]] = order[heads], samples
    last = np.maximum.accumulate(sampled)
    return order, length[last] - (np.arange(len(text)) - last)


def repeated_strings(contexts: list[bytes], owner: np.ndarray, start: np.ndarray, length: int,
                     anchor: np.ndarray, crowded: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Spans of each owner covered by strings of ``length`` bytes that also start earlier.

    Also returns, for contexts that are ``crowded``, the strings that belong to
    their anchor: owner, earliest start, anchor and hash of each.
    """
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"\0".join(contexts) + b"\0", dtype=np.uint8)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    order, match = matching_statistics(text)
    row = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(text)) - begins[row] + start[row]
    whole = np.arange(len(text)) + length < begins[row + 1]
    rank = np.unique(owner, return_inverse=True)[1][row].astype(np.int64) << 40 | place
    rank[~whole] = np.iinfo(np.int64).max
    classes = np.flatnonzero(match[order] < length)
    earliest = np.repeat(np.minimum.reduceat(rank[order], classes), np.diff(np.append(classes, len(text))))
    again = np.zeros(len(text), dtype=bool)
    again[order] = rank[order] > earliest
    first = whole & ~again & crowded[row]
    again &= whole
    if first.any():
        prefix = prefix_hashes(text)
        lowest = _sliding(window_hashes(prefix, ANCHOR), length - ANCHOR + 1, np.minimum)
        first = np.flatnonzero(first)
        first = first[lowest[first] == anchor[row[first]].view(np.uint64)]
        hashes = span_hashes(prefix, first, first + length).view(np.int64)
    else:
        first = hashes = np.zeros(0, dtype=np.int64)
    return (merge_spans(owner[row[again]], place[again], place[again] + length),
            (owner[row[first]], place[first], anchor[row[first]], hashes))


def _later_places(pieces: DataFrame, length: int) -> DataFrame:
    """Spans as they are, and one for each place of a string that is not its earliest."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            yield batch.filter(batch.column("end").is_valid()).select(["doc_id", "start", "end"])
            batch = batch.filter(batch.column("end").is_null())
            if not batch.num_rows:
                continue
            rows = np.concatenate([earliest, [batch.column(name).to_numpy(zero_copy_only=False)
                                              for name in ("string", "anchor", "doc_id", "start")]], axis=1)
            new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            _, _, doc_id, start = rows[:, (rows[2:] != rows[2:, first]).any(axis=0)]
            yield pa.record_batch(list(merge_spans(doc_id, start, start + length)), names=["doc_id", "start", "end"])
            earliest = rows[:, first[-1:]]

    return (pieces.repartition(F.coalesce("string", "doc_id"))
            .sortWithinPartitions("string", "anchor", "doc_id", "start")
            .mapInArrow(mark, "doc_id long, start long, end long"))


def crowded_anchors(asked: DataFrame, length: int) -> DataFrame:
    """Anchors with too many contexts for one index, and the number of blocks for them."""
    most = max(1, INDEX_BYTES // (2 * length - ANCHOR))
    return (asked.groupBy("anchor").count().where(F.col("count") > most)
            .select("anchor", F.ceil(F.col("count") / most).alias("blocks")))


def _compared_repeats(contexts: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """Repeated spans among the contexts that share an anchor."""
    names = ("doc_id", "start", "end", "anchor", "string")

    def search(rows: dict[str, list]) -> Iterator[pa.RecordBatch]:
        spans, strings = repeated_strings(rows["context"], np.array(rows["doc_id"]), np.array(rows["start"]), length,
                                          np.array(rows["anchor"]), np.array(rows["block"]) >= 0)
        for doc_id, start, *others in ((*spans, None, None), (*strings[:2], None, *strings[2:])):
            yield pa.record_batch([pa.nulls(len(doc_id), pa.int64()) if column is None else pa.array(column, pa.int64())
                                   for column in (doc_id, start, *others)], names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {"anchor": [], "block": [], "doc_id": [], "start": [], "context": []}
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in rows)):
                if size > min(SEARCHED_AT_ONCE, INDEX_BYTES) and row[:2] != (rows["anchor"][-1], rows["block"][-1]):
                    yield from search(rows)
                    rows, size = {name: [] for name in rows}, 0
                for values, value in zip(rows.values(), row):
                    values.append(value)
                size += len(row[4])
        if size:
            yield from search(rows)

    dealt = not crowded.isEmpty()
    if dealt:
        contexts = contexts.join(F.broadcast(crowded), "anchor", "left").withColumn(
            "block", F.coalesce(F.pmod(F.xxhash64("doc_id", "start"), "blocks"), F.lit(-1))).drop("blocks")
    else:
        contexts = contexts.withColumn("block", F.lit(-1))
    pieces = (contexts.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
              .mapInArrow(index, ", ".join(f"{name} long" for name in names)))
    return _later_places(pieces, length) if dealt else pieces.select("doc_id", "start", "end")


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Returns for each document ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` and ``kept``, the remaining bytes, which is NULL where nothing
    was removed.  Strings are judged on the texts as given and never cross
    documents.  A NULL text counts as empty, a NULL doc_id comes first.  A row
    delivered several times counts once and has its result in each of its rows;
    different texts under one doc_id follow each other in a fixed order.
    """
    rows, cut = _rows_and_cuts(docs.select("doc_id", "text"), length)
    return rows.select("doc_id", "row_order").join(cut, "row_order").drop("row_order")


def _rows_and_cuts(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``row_order``, and the columns of :func:`cut_repeats` for each of it."""
    work = new_work_path(docs.sparkSession, "repeats")
    if has_repeated_ids(docs):
        rows = number_rows(docs, f"{work}/order")
        return rows, _cut_distinct(rows.dropDuplicates(["row_order"]), work, length)
    rows = docs.withColumn("row_order", order_key(F.col("doc_id")))
    return rows, _cut_distinct(rows, work, length)


def _cut_distinct(docs: DataFrame, work: str, length: int) -> DataFrame:
    """The columns of :func:`cut_repeats` for each ``row_order``; no two documents share one."""
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return write_step(frame, f"{work}/{name}")

    docs = docs.select(F.col("row_order").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = stored(_whole_repeats(docs, length), "found")
    wholes = found.where("n_bytes is not null").select("doc_id", "n_bytes", "sha256")
    spans = found.where("end is not null").select("doc_id", "start", "end")
    asked = found.where("anchor is not null").groupBy("doc_id").agg(
        F.collect_list("start").alias("positions"), F.collect_list("anchor").alias("anchors"))
    texts = stored(docs.join(found.where("n_bytes is null").select("doc_id").distinct(), "doc_id")
                   .dropDuplicates(["doc_id"]), "texts")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text, positions, anchors in zip(*(part.column(c).to_pylist() for c in (
                    "doc_id", "text", "positions", "anchors"))):
                text = text.encode()
                for position, anchor in zip(positions, anchors):
                    start = max(position - length + ANCHOR, 0)
                    rows.append((anchor, doc_id, start, text[start:position + length]))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["anchor", "doc_id", "start", "context"])

    contexts = texts.join(asked, "doc_id").mapInArrow(
        surround, "anchor long, doc_id long, start long, context binary")
    crowded = stored(crowded_anchors(found.where("anchor is not null"), length), "crowded")
    # Small once written, and the shuffles behind it are gone before texts move again.
    spans = stored(spans.union(_compared_repeats(contexts, crowded, length)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                text = text.encode()
                bounds = np.array([(s["start"], s["end"]) for s in spans])
                _, start, end = merge_spans(np.zeros(len(bounds), dtype=np.int64), bounds[:, 0], bounds[:, 1])
                end = np.minimum(end, len(text))
                kept = b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)]))
                rows.append((doc_id, len(text) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                names=["doc_id", "n_removed", "n_spans", "kept_sha256", "kept"])

    changed = texts.join(spans, "doc_id").mapInArrow(
        cut, "doc_id long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (wholes.join(changed, "doc_id", "left")
            .select(F.col("doc_id").alias("row_order"), "n_bytes",
                    F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All documents and columns, the texts without what :func:`cut_repeats` removes.

    A character of which a byte is removed goes as a whole, and ``n_chars``,
    where there is such a column, is counted anew.  NULL texts stay NULL.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode(errors="ignore") for kept in batch.column("kept").to_pylist()]
            yield pa.record_batch({"cut_id": batch.column("cut_id"), "cut_text": pa.array(texts, pa.string())})

    numbered, cut = _rows_and_cuts(docs, length)
    changed = (cut.where("kept is not null").select(F.col("row_order").alias("cut_id"), "kept")
               .mapInArrow(decode, "cut_id long, cut_text string"))
    rows = numbered.join(changed, numbered["row_order"] == changed["cut_id"], "left")
    out = {"text": F.coalesce("cut_text", "text")}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(F.col("cut_text").isNull(), F.col("n_chars")).otherwise(
            F.char_length("cut_text")).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(out[name].alias(name) if name in out else numbered[name] for name in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what remains."""
    return cut_repeats(spark.read.parquet(table_path(tables_dir, "documents"))).drop("kept")
