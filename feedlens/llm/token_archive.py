"""Token archives: the ids of all documents, compressed by grammar.

Each shard holds neighbouring documents and is compressed on its own with
Re-Pair: frequent pairs of ids are replaced by new symbols, again and again,
and the rules are kept.  A round replaces all pairs that are frequent at that
point at once.  No rule spans two documents, and the number of ids behind each
rule is stored, so any stretch of any document can be decoded alone.

An archive is a Parquet dataset with one row per shard, in doc_id order:

===================  ==========================================================
first_id, last_id    Range of doc_id (NULL ids count as the lowest number)
run, part            Order of the shards
n_ids                Ids in the shard
doc_ids, sizes       64-bit doc_id and number of ids of every document
starts               Where each document begins in ``symbols``
terminals            Symbols below this number are ids, others are rules
rules, expansions    Pairs of symbols, and the number of ids behind each pair
n_symbols, width     Number of symbols, and the bits that each takes
symbols              The compressed documents, packed
===================  ==========================================================

The other arrays are little-endian; those without a width above have 32 bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.doc_order import order_key, run_bounds, run_of
from feedlens.llm.text_bytes import slices
from feedlens.llm.tokens import piece_encoder
from feedlens.session import new_work_path
from feedlens.sources.tables import table_path


END_ID = 2
SHARD_IDS = 2_000_000
MIN_COUNT = 16
CELL_BITS = 20

_ARCHIVE = ("first_id long, last_id long, run int, part int, n_ids long, doc_ids binary, sizes binary, "
            "starts binary, terminals int, rules binary, expansions binary, n_symbols int, width int, symbols binary")


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Re-Pair the ids of documents that begin at ``starts``.

    Returns the symbols, the documents' starts among them, the first rule's
    number, the rules as pairs and the number of ids behind each rule.
    """
    symbols, starts = ids.astype(np.uint32), starts.copy()
    terminals = int(ids.max(initial=0)) + 1
    rules, expansions = np.zeros((0, 2), dtype=np.uint32), np.ones(terminals, dtype=np.uint32)
    # Places whose pair may be frequent.  A pair that is rare once stays rare, so
    # later rounds look only at new symbols and at pairs that overlapped others.
    live = np.ones(len(symbols), dtype=bool)
    while True:
        live[starts[starts > 0] - 1] = False
        live[-1:] = False
        place = np.flatnonzero(live)
        pairs = symbols[place].astype(np.uint64) << np.uint64(32) | symbols[place + 1]
        cells = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        often = np.bincount(cells, minlength=1 << CELL_BITS)[cells] >= MIN_COUNT
        place = place[often]
        found, which, counts = np.unique(pairs[often], return_inverse=True, return_counts=True)
        frequent = counts >= MIN_COUNT
        if not frequent.any():
            break
        place, which = place[frequent[which]], (np.cumsum(frequent) - 1)[which[frequent[which]]]
        # Of pairs that overlap, every other one is replaced.
        index = np.arange(len(place))
        begins = np.maximum.accumulate(np.where(np.diff(place, prepend=-2) > 1, index, 0))
        taken = (index - begins) % 2 == 0
        live = np.zeros(len(symbols), dtype=bool)
        live[place] = True
        place, which = place[taken], which[taken]
        live[place[place > 0] - 1] = True
        new = found[frequent]
        new = np.column_stack([new >> np.uint64(32), new & np.uint64(2 ** 32 - 1)]).astype(np.uint32)
        symbols[place] = which + terminals + len(rules)
        expansions = np.concatenate([expansions, expansions[new].sum(axis=1, dtype=np.uint32)])
        rules = np.concatenate([rules, new])
        starts = starts - np.searchsorted(place + 1, starts)
        kept = np.ones(len(symbols), dtype=bool)
        kept[place + 1] = False
        symbols, live = symbols[kept], live[kept]
    return symbols, starts, terminals, rules, expansions[terminals:]


def pack(symbols: np.ndarray, width: int) -> bytes:
    """The symbols with ``width`` bits each, highest bit first."""
    bits = np.unpackbits(symbols.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width:]).tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Symbols ``start`` to ``stop`` of packed ones; only their bytes are read."""
    first = start * width // 8
    data = np.frombuffer(packed, dtype=np.uint8)[first:-(-stop * width // 8)]
    skipped = start * width - first * 8
    bits = np.zeros((stop - start, 32), dtype=np.uint8)
    bits[:, 32 - width:] = np.unpackbits(data)[skipped:skipped + (stop - start) * width].reshape(-1, width)
    return np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)


def expand(symbols: np.ndarray, terminals: int, rules: np.ndarray) -> np.ndarray:
    """The ids behind a stretch of symbols."""
    while len(at := np.flatnonzero(symbols >= terminals)):
        pairs = rules[symbols[at] - terminals]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[at] = 2
        left = at + np.arange(len(at))
        symbols = np.repeat(symbols, sizes)
        symbols[left], symbols[left + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand_all(symbols: np.ndarray, terminals: int, rules: np.ndarray, expansions: np.ndarray) -> np.ndarray:
    """The ids behind all symbols of a shard; each rule is spelt out once."""
    numbers = np.arange(terminals + len(rules), dtype=np.uint32)
    spelt = np.concatenate([numbers[:terminals], expand(numbers[terminals:], terminals, rules)])
    n_ids = np.concatenate([np.ones(terminals, dtype=np.int64), expansions])
    sizes = n_ids[symbols]
    after = np.cumsum(sizes)
    return spelt[np.repeat((np.cumsum(n_ids) - n_ids)[symbols] - after + sizes, sizes) + np.arange(sizes.sum())]


def expand_range(symbols: np.ndarray, terminals: int, rules: np.ndarray, expansions: np.ndarray,
                 start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` behind the symbols; only the symbols that hold them are expanded."""
    sizes = np.ones(len(symbols), dtype=np.int64)
    is_rule = symbols >= terminals
    sizes[is_rule] = expansions[symbols[is_rule] - terminals]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    before = ends[first - 1] if first else 0
    return expand(symbols[first:last], terminals, rules)[start - before:stop - before]


def write_archive(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode all texts, append the end id to each, and write them as an archive.

    A NULL text counts as empty and still has its end id.  Rows with equal
    doc_ids are kept next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select(order_key(F.col("doc_id")).alias("doc_id"), "text")
    dealt = (docs.withColumn("run", run_of(run_bounds(docs), F.col("doc_id")))
             .repartition("run").sortWithinPartitions("run", "doc_id"))

    def shard(run: int, part: int, doc_ids: list, sizes: list, ids: list) -> pa.RecordBatch:
        doc_ids, sizes, ids = np.concatenate(doc_ids), np.concatenate(sizes), np.concatenate(ids)
        symbols, starts, terminals, rules, expansions = compress(ids, np.cumsum(sizes) - sizes)
        width = (terminals + len(rules) - 1).bit_length()
        row = {"first_id": doc_ids[0], "last_id": doc_ids[-1], "run": run, "part": part, "n_ids": len(ids),
               "doc_ids": doc_ids.astype("<i8").tobytes(), "sizes": sizes.astype("<u4").tobytes(),
               "starts": starts.astype("<u4").tobytes(), "terminals": terminals,
               "rules": rules.astype("<u4").tobytes(), "expansions": expansions.astype("<u4").tobytes(),
               "n_symbols": len(symbols), "width": width, "symbols": pack(symbols, width)}
        kinds = ([pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64()] + [pa.binary()] * 3 + [pa.int32()] + [pa.binary()] * 2
                 + [pa.int32()] * 2 + [pa.binary()])
        return pa.record_batch([pa.array([value], kind) for value, kind in zip(row.values(), kinds)], names=list(row))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        run, part, size, held = -1, 0, 0, ([], [], [])
        for rows in slices(batches):
            ids, ranges = encoder.encode(rows.column("text"))
            ids, ranges = np.insert(ids, ranges[1:], END_ID), ranges + np.arange(len(ranges))
            doc_ids, runs = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "run"))
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(runs)) + 1, [len(runs)]])
            for a, b in zip(cuts, cuts[1:]):
                if size and (runs[a] != run or size >= SHARD_IDS):
                    yield shard(run, part, *held)
                    part, size, held = part + 1 if runs[a] == run else 0, 0, ([], [], [])
                run = int(runs[a])
                for values, value in zip(held, (doc_ids[a:b], np.diff(ranges[a:b + 1]), ids[ranges[a]:ranges[b]])):
                    values.append(value)
                size += int(ranges[b] - ranges[a])
        if size:
            yield shard(run, part, *held)

    dealt.mapInArrow(encode, _ARCHIVE).write.parquet(path)


def _arrays(row: dict) -> dict[str, np.ndarray]:
    kinds = {"doc_ids": "<i8", "sizes": "<u4", "starts": "<u4", "rules": "<u4", "expansions": "<u4"}
    out = {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}
    return out | {"rules": out["rules"].reshape(-1, 2)}


def read_ids(spark: SparkSession, path: str, doc_id: int, start: int = 0, stop: int | None = None) -> list[int]:
    """Ids ``start`` to ``stop`` of one document, decoded without the rest of its shard."""
    shards = spark.read.schema(_ARCHIVE).parquet(path).where(
        (F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    for row in shards.toLocalIterator():
        values = _arrays(row.asDict())
        for at in np.flatnonzero(values["doc_ids"] == doc_id)[:1]:
            ends = np.append(values["starts"][1:], row.n_symbols)
            stop = int(values["sizes"][at]) if stop is None else min(stop, int(values["sizes"][at]))
            symbols = unpack(row.symbols, row.width, int(values["starts"][at]), int(ends[at]))
            return expand_range(symbols, row.terminals, values["rules"], values["expansions"],
                                start, max(start, stop)).tolist()
    raise KeyError(doc_id)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Decode an archive: ``doc_id, start, n_tokens, ids`` of every document.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_ARCHIVE).parquet(path)
    before = Window.orderBy("run", "part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard of two million ids: small enough for one ordered sum.
    starts = shards.select("run", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                values = _arrays(row)
                symbols = unpack(row["symbols"], row["width"], 0, row["n_symbols"])
                ids = expand_all(symbols, row["terminals"], values["rules"], values["expansions"]).astype("<u4")
                ends = np.cumsum(values["sizes"], dtype=np.int64)
                begins = ends - values["sizes"]
                yield pa.record_batch({
                    "doc_id": pa.array(values["doc_ids"], pa.int64(), mask=values["doc_ids"] == -2 ** 63),
                    "start": pa.array(begins + row["before"], pa.int64()),
                    "n_tokens": pa.array(values["sizes"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())})

    return shards.join(starts, ["run", "part"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token archive, and return position, size and checksum of each from it."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_path(spark, "token-archive")
    write_archive(spark.read.parquet(table_path(tables_dir, "documents")), path, f"{folder}/byte_bpe_50k.json")
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
