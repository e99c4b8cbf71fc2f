"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A text is a lattice: every vocabulary piece found in it is an edge with a
score, and a segmentation is a path.  A forward Viterbi pass gives the best
path and the best score up to every position.  These scores are exact
heuristics for an A-star search from the end of the text back to its start,
which yields the next best paths in order.

No piece goes on from another character to a word mark, so the lattice falls
apart into words.  Each task runs the forward pass once per distinct word, for
many words at a time, and also learns how much a word loses by its second best
path.  The N best segmentations of a document differ from the best only in the
N - 1 words that lose least, so only these are searched.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.text_bytes import returns_memory, slices
from feedlens.llm.tokens import PieceStore
from feedlens.sources.tables import table_path


BEST = 4
MARK = "▁"
WORDS_AT_ONCE = 20_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FOREIGN_MARK = 0x110000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, their scores (NaN for those that no text matches) and the ids of the 256 bytes."""

    pieces: tuple[str, ...]
    scores: np.ndarray
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in size]
        scores = np.array([np.nan if odd else model.get_score(i) for i, odd in zip(size, special)])
        # A score of minus a billion marks a piece that no merge makes; here it is just worse than all others.
        scores[scores < -1e8] = scores[scores > -1e8].min() - 1
        return cls(tuple(model.id_to_piece(i) for i in size), scores,
                   tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)))


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of joined texts: a space is a word mark, and a mark in the text is a foreign character."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).copy()
    codes[codes == ord(MARK)] = _FOREIGN_MARK
    codes[codes == ord(" ")] = ord(MARK)
    return codes


class Segmenter(PieceStore):
    """Best segmentations of text columns, and the next best ones of single texts."""

    cuts_at_end = True

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        usable = np.flatnonzero(~np.isnan(vocabulary.scores))
        self.edges = {vocabulary.pieces[i]: (int(i), float(vocabulary.scores[i])) for i in usable}
        self.longest = max(map(len, self.edges))
        self.unknown = min(score for _, score in self.edges.values()) - 10
        names = np.zeros(len(usable), dtype=np.uint64)
        for i, piece in enumerate(vocabulary.pieces[j] for j in usable):
            name = 0
            for character in piece:
                name = (name * int(_FACTOR) + ord(character) + 1) % 2 ** 64
            names[i] = name
        order = np.argsort(names)
        self.names, self.name_ids = names[order], usable[order]
        self.bytes = [piece.replace(MARK, " ").encode() for piece in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids):
            self.bytes[i] = bytes([byte])

    def forget(self) -> None:
        super().forget()
        self.score, self.loss = np.zeros(0), np.zeros(0)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        space = data == 0x20
        return space & ~np.concatenate([[False], space[:-1]])

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(piece) for piece in pieces])
        found: list[np.ndarray] = [np.zeros(0, dtype=np.uint32)] * len(pieces)
        score, loss = np.zeros(len(pieces)), np.zeros(len(pieces))
        for length in np.unique(lengths):
            of_length = np.flatnonzero(lengths == length)
            for start in range(0, len(of_length), WORDS_AT_ONCE):
                some = of_length[start:start + WORDS_AT_ONCE]
                codes = _codes([pieces[i] for i in some]).reshape(len(some), length)
                paths, score[some], loss[some] = self._forward(codes)
                for i, path in zip(some, paths):
                    found[i] = path
        self.score, self.loss = np.append(self.score, score), np.append(self.loss, loss)
        return np.concatenate(found).astype(np.uint32), np.array([len(ids) for ids in found])

    def _forward(self, codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Best path, its score, and the loss of the second best, for words of one length."""
        words, length = codes.shape
        edges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for start in range(length):
            name = np.zeros(words, dtype=np.uint64)
            for stop in range(start + 1, min(start + self.longest, length) + 1):
                name = name * _FACTOR + (codes[:, stop - 1] + np.uint64(1))
                at = np.minimum(np.searchsorted(self.names, name), len(self.names) - 1)
                ids = np.where(self.names[at] == name, self.name_ids[at], -1)
                value = np.where(ids >= 0, self.vocabulary.scores[ids],
                                 self.unknown if stop == start + 1 else -np.inf)
                if stop == start + 1 or (ids >= 0).any():
                    edges[start, stop] = ids, value
        ahead = np.full((words, length + 1), -np.inf)
        back = np.zeros((words, length + 1), dtype=np.int64)
        ahead[:, 0] = 0
        for start, stop in sorted(edges, key=lambda edge: edge[1]):
            total = ahead[:, start] + edges[start, stop][1]
            better = total > ahead[:, stop]
            ahead[better, stop], back[better, stop] = total[better], start
        behind = np.full((words, length + 1), -np.inf)
        behind[:, length] = 0
        for start, stop in sorted(edges, key=lambda edge: -edge[0]):
            behind[:, start] = np.maximum(behind[:, start], behind[:, stop] + edges[start, stop][1])
        # Path ids are filled in from the right; the second best path has an edge that the best has not.
        ids_at = np.full((words, length), -2, dtype=np.int64)
        on_path = np.zeros((words, length + 1), dtype=bool)
        on_path[:, length] = True
        second = np.full(words, -np.inf)
        for start, stop in sorted(edges, key=lambda edge: (-edge[1], -edge[0])):
            ids, value = edges[start, stop]
            used = on_path[:, stop] & (back[:, stop] == start)
            on_path[used, start] = True
            ids_at[used, start] = ids[used]
            through = ahead[:, start] + value + behind[:, stop]
            second = np.where(used, second, np.maximum(second, through))
        paths = np.split(ids_at[ids_at > -2], np.cumsum((ids_at > -2).sum(axis=1))[:-1])
        for i in np.flatnonzero((ids_at == -1).any(axis=1)):
            paths[i] = np.concatenate([self._as_bytes(codes[i, start]) if ids_at[i, start] == -1 else [ids_at[i, start]]
                                       for start in np.flatnonzero(ids_at[i] > -2)])
        return paths, ahead[:, length], ahead[:, length] - second

    def _as_bytes(self, code: int) -> list[int]:
        return [self.vocabulary.byte_ids[b] for b in (MARK if code == _FOREIGN_MARK else chr(code)).encode()]

    def best_paths(self, text: str, count: int) -> list[tuple[float, list[int]]]:
        """The ``count`` best segmentations of a text, as scores and ids, by A-star from its end.

        A space stands for the word mark; fewer are returned if there are no more.
        """
        marked = "".join(MARK if c == " " else "\0" if c == MARK else c for c in text)
        arcs: list[list[tuple[int, int, float]]] = [[] for _ in range(len(text) + 1)]
        ahead = [0.0] + [-np.inf] * len(text)
        for stop in range(1, len(text) + 1):
            for start in range(max(0, stop - self.longest), stop):
                edge = self.edges.get(marked[start:stop], (-1, self.unknown) if stop == start + 1 else None)
                if edge:
                    arcs[stop].append((start, *edge))
                    ahead[stop] = max(ahead[stop], ahead[start] + edge[1])
        found: list[tuple[float, list[int]]] = []
        queue: list = [(-ahead[-1], 0, len(text), 0.0, None)]
        pushed = 0
        while queue and len(found) < count:
            _, _, stop, behind, path = heapq.heappop(queue)
            if stop == 0:
                ids: list[int] = []
                while path:
                    (start, piece), path = path
                    ids += [piece] if piece >= 0 else [self.vocabulary.byte_ids[b] for b in text[start].encode()]
                found.append((behind, ids))
                continue
            for start, piece, value in arcs[stop]:
                pushed += 1
                heapq.heappush(queue, (-(ahead[start] + value + behind), pushed, start, value + behind,
                                       ((start, piece), path)))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text behind the ids of a whole text."""
        return b"".join([self.bytes[i] for i in ids.tolist()])[1:].decode()


def segment_documents(docs: DataFrame, model_file: str, count: int = BEST) -> DataFrame:
    """The ``count`` best segmentations of every text.

    Returns ``doc_id, ids, n_tokens, scores, changes, is_exact``: ids of the best
    as little-endian unsigned 32-bit integers, scores from best to worst, and
    whether decoding the ids gives the text.  ``changes`` tells for each score
    how its segmentation differs from the best: the ``length`` tokens from
    ``start`` on are replaced by ``ids``, all places being those of the best.  A space is put before every text, as the
    vocabulary's words begin with one; characters without a piece become
    bytes.  An empty or NULL text has no ids and one score of 0.
    """
    vocabulary = Vocabulary.load(model_file)
    changed = pa.list_(pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())})))

    @returns_memory
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _kept_segmenter(vocabulary)
        searched: dict[str, list[tuple[float, list[int]]]] = {}
        for part in slices(batches):
            column = pc.fill_null(part.column("text"), "")
            spaced = pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(" ", column, ""))
            piece, begins, ends, rows = segmenter.pieces(spaced)
            ids, ranges = segmenter.gather(piece, rows)
            total, loss = np.concatenate([[0], np.cumsum(segmenter.score[piece])]), segmenter.loss[piece]
            sizes = np.diff(segmenter.starts)[piece]
            token = np.concatenate([[0], np.cumsum(sizes)])
            texts = spaced.to_pylist()
            out = []
            for i, text in enumerate(texts):
                first, last = rows[i], rows[i + 1]
                found: list[tuple[float, list[tuple[int, int, list[int]]]]] = [(0.0, [])]
                raw = None
                for at in np.argsort(loss[first:last], kind="stable")[:count - 1] + first if last > first else ():
                    raw = raw or text.encode()
                    word = raw[begins[at] - begins[first]:ends[at] - begins[first]].decode()
                    if word not in searched:
                        if len(searched) > WORDS_AT_ONCE:
                            searched.clear()
                        paths = segmenter.best_paths(word, count)
                        known = ids[token[at]:token[at + 1]].tolist()
                        searched[word] = [(paths[0][0] - score, path) for score, path in paths if path != known][:count - 1]
                    place = int(token[at] - token[first]), int(sizes[at])
                    found += [(loss + more, [*changes, (*place, path)])
                              for loss, changes in found for more, path in searched[word]]
                    found = sorted(found, key=lambda one: one[0])[:count]
                own = ids[ranges[i]:ranges[i + 1]]
                best = total[last] - total[first]
                out.append((own.astype("<u4").tobytes(), len(own), [best - loss for loss, _ in found],
                            [[dict(zip(("start", "length", "ids"), change)) for change in sorted(changes)]
                             for _, changes in found], segmenter.decode(own) == text[1:]))
            yield pa.record_batch([part.column("doc_id"), *(pa.array(column, kind) for column, kind in zip(
                zip(*out), (pa.binary(), pa.int64(), pa.list_(pa.float64()), changed, pa.bool_())))],
                names=["doc_id", "ids", "n_tokens", "scores", "changes", "is_exact"])
        segmenter.forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        segment, "doc_id long, ids binary, n_tokens long, scores array<double>, "
        "changes array<array<struct<start: int, length: int, ids: array<int>>>>, is_exact boolean")


_kept: list[Segmenter] = []


def _kept_segmenter(vocabulary: Vocabulary) -> Segmenter:
    """The worker's segmenter: its vocabulary stays for later tasks, the words of a task do not."""
    if not _kept or _kept[0].vocabulary.pieces != vocabulary.pieces:
        _kept[:] = [Segmenter(vocabulary)]
    return _kept[0]


def document_segments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Segmentation of all documents: token count, checksum of the best ids, and the four best with their scores."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return segment_documents(docs, f"{folder}/piece_bpe_32k.model").select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "scores", "changes", "is_exact")
