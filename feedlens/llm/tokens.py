"""Exact token ids of texts, with every distinct word encoded once per task.

The byte-level vocabulary's splitting rule always cuts before a space that is
followed by a visible character and between a letter and a punctuation mark,
and never merges across a cut.  So texts are cut there, the library encodes each
distinct piece once, and the ids of all pieces are gathered with NumPy.  The ids
are those of encoding whole texts.
"""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm.text_bytes import prefix_hashes, span_hashes, text_buffer


KNOWN_PIECES = 2_000_000
PIECES_PER_TEXT = 100


def _visible() -> np.ndarray:
    """Bytes that begin a visible character; rare lead bytes that can begin a space are left out."""
    table = np.zeros(256, dtype=bool)
    table[0x21:0x7F] = table[0xC3:0xF5] = True
    table[0xE1:0xE4] = False
    return table


_VISIBLE = _visible()
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
# Lead bytes of two-byte Latin letters, apart from the two signs at 0xC3 0x97 and 0xC3 0xB7.
_LATIN = np.isin(np.arange(256), [0xC3, 0xC4, 0xC5, 0xC6])
_FOLLOWS_SPACE = frozenset(np.flatnonzero(_VISIBLE).tolist())


class PieceStore:
    """Ids of the distinct pieces that texts are cut into, learnt as they occur.

    A subclass says where texts can be cut and gives the ids of new pieces.
    """

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Start anew: sorted hashes of known pieces, their numbers, and the ids of each number."""
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.numbers = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where a piece may begin, apart from the start of a row."""
        raise NotImplementedError

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces, one after another, and how many each has."""
        raise NotImplementedError

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number, start and end of every piece of a text column, and each row's range among them."""
        data, offsets = text_buffer(column)
        cut = np.zeros(len(data), dtype=bool)
        cut[:-1] = self.cuts(data)[:-1]
        full = np.diff(offsets) > 0
        cut[offsets[1:][full] - 1] &= self.cuts_at_end
        cut[offsets[:-1][full]] = True
        begins = np.flatnonzero(cut)
        ends = np.append(begins[1:], len(data))[:len(begins)]
        hashes = span_hashes(prefix_hashes(data), begins, ends)
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(starts) - 1
        hashes, first = hashes[starts], order[starts]
        if len(self.hashes) > KNOWN_PIECES:
            self.forget()
        new = ~self._known(hashes)
        if new.any():
            raw = data.tobytes()
            ids, sizes = self.learn([raw[begins[i]:ends[i]].decode() for i in first[new]])
            numbers = np.arange(len(sizes)) + len(self.starts) - 1
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            places = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, places, hashes[new])
            self.numbers = np.insert(self.numbers, places, numbers)
        piece = self.numbers[np.searchsorted(self.hashes, hashes)][which] if len(hashes) else which
        return piece, begins, ends, np.searchsorted(begins, offsets)

    def gather(self, piece: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given pieces, and each row's range among them."""
        if not len(piece):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(rows), dtype=np.int64)
        sizes = np.diff(self.starts)[piece]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[piece] - after + sizes, sizes) + np.arange(after[-1])]
        return ids, np.concatenate([[0], after])[rows]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a text column, and each row's range among them."""
        piece, _, _, rows = self.pieces(column)
        return self.gather(piece, rows)


class PieceEncoder(PieceStore):
    """Encodes with a byte-level BPE tokenizer; ``definition`` is the content of its file."""

    cuts_at_end = False

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # A byte-level vocabulary spells every byte as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        cut = (data == 0x20) & np.append(_VISIBLE[data[1:]], False)
        letter = _LETTER[data]
        letter[1:] |= _LATIN[data[:-1]] & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] |= _MARK[data[1:]] & letter[:-1]
        return cut

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that follow a space in texts of many: no token reaches from one into the next."""
        raw = [piece.encode() for piece in pieces]
        spaced = np.array([len(piece) > 1 and piece[0] == 0x20 and piece[1] in _FOLLOWS_SPACE for piece in raw], dtype=bool)
        words = [piece for piece, ok in zip(pieces, spaced) if ok]
        texts = ("".join(words[start:start + PIECES_PER_TEXT]) for start in range(0, len(words), PIECES_PER_TEXT))
        found = np.fromiter(chain.from_iterable(self._ids([text])[0] for text in texts), dtype=np.uint32)
        ends = np.cumsum([len(piece) for piece, ok in zip(raw, spaced) if ok], dtype=np.int64)
        reached = np.searchsorted(np.cumsum(self.n_bytes[found]), ends, side="right")
        others = self._ids([piece for piece, ok in zip(pieces, spaced) if not ok])
        # These words come first so far; bring all pieces back into their order.
        ids = np.concatenate([found, np.fromiter(chain.from_iterable(others), dtype=np.uint32)])
        counts = np.concatenate([np.diff(reached, prepend=0), np.array([len(ids) for ids in others], dtype=np.int64)])
        order = np.argsort(np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)]))
        sizes, starts = counts[order], (np.cumsum(counts) - counts)[order]
        after = np.cumsum(sizes)
        return ids[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1])], sizes


_encoders: dict[int, PieceEncoder] = {}


def piece_encoder(definition: str) -> PieceEncoder:
    """The encoder of a tokenizer, kept by the Python worker for its later tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
