"""Encoding and decoding with the BPE vocabulary of a SentencePiece model.

The words of a batch that weren't met before are put one after another and
indexed by a suffix array. A binary search finds every piece's occurrences in
it; these are the edges of a graph over character positions. They are sorted by
position and relaxed in order of their scores: neighbouring pieces merge until no
edge spans two of them, which gives exactly the segmentation of the model's own library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.arrow_text import byte_slices

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_INDEX_CHARS = 1 << 17
_CACHED_CHARS = 1 << 20
_SLICE_BYTES = 1 << 19
_ROWS = 1000
_CODES = 0x110000


@dataclass(frozen=True)
class Vocabulary:
    """``pieces[id]`` as bytes; ``texts`` are the pieces that text can match, best score first.

    ``order`` ranks their scores. ``alone`` marks pieces that are part of a better one:
    merging one of these can open a better merge beside it.
    """

    pieces: list[bytes]
    texts: list[str]
    ids: np.ndarray
    order: np.ndarray
    alone: np.ndarray
    byte_ids: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback that takes text as it is (no normalization)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize(" a  ﬁ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ" or not any(map(model.is_byte, range(model.vocab_size()))):
        raise ValueError("the model must keep text unchanged and have a piece for every byte")
    pieces, byte_ids, matched = [], np.zeros(256, np.int32), []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            pieces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            matched.append((-model.get_score(i), i, piece))
            pieces.append(piece.replace(SPACE, " ").encode())
        if SPACE in piece.lstrip(SPACE):
            raise ValueError("pieces must not span two words")
    matched.sort()
    order = np.unique([score for score, _, _ in matched], return_inverse=True)[1]
    ranks = {piece: rank for (_, _, piece), rank in zip(matched, order.tolist(), strict=True)}
    inner = {part for piece, rank in ranks.items() for i in range(1, len(piece)) for part in (piece[:i], piece[i:]) if ranks.get(part, -1) > rank}
    alone = np.array([piece in inner for piece in ranks]) | (np.bincount(order)[order] > 1)
    return Vocabulary(pieces, [*ranks], np.array([i for _, i, _ in matched], np.int32), order, alone, byte_ids)


def _packed(codes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """The first ``width`` codes of every row as one number that sorts like them."""
    packed = np.zeros(len(codes), np.uint64)
    for column in range(width):
        packed = packed << np.uint64(bits) | codes[:, column].astype(np.uint64)
    return packed


def occurrences(codes: np.ndarray, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, piece)``: where each of the ``pieces`` stands in ``codes``.

    Both hold code points, 0 for none. The suffixes of ``codes`` are sorted by as many of
    their first characters as fit a number; the fewer different ones there are, the more.
    Binary search finds each piece's range. What a longer piece has beyond that is compared
    with the text in its range.
    """
    met = np.zeros(_CODES, bool)
    met[codes] = True
    met[0] = False
    dense = np.where(met, np.cumsum(met), 0)
    bits = int(dense.max()).bit_length()
    width = min(64 // max(bits, 1), pieces.shape[1])
    padded = np.concatenate((dense[codes], np.zeros(width, np.int64)))
    keys = _packed(np.lib.stride_tricks.sliding_window_view(padded, width)[: len(codes)], bits, width)
    suffixes = np.argsort(keys)
    keys = keys[suffixes]

    possible = np.flatnonzero((met[pieces] | (pieces == 0)).all(axis=1))
    pieces, lengths = pieces[possible], lengths[possible]
    first = _packed(dense[pieces], bits, width)
    open_bits = np.uint64(bits) * (width - np.minimum(lengths, width)).astype(np.uint64)
    low = np.searchsorted(keys, first)
    high = np.searchsorted(keys, first | (np.uint64(1) << open_bits) - np.uint64(1), "right")
    found = np.repeat(np.arange(len(low)), high - low)
    start = suffixes[np.arange(len(found)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]

    whole = lengths[found] <= width
    longer = np.flatnonzero(~whole)
    padded = np.concatenate((codes, np.zeros(pieces.shape[1], codes.dtype)))
    columns = np.arange(width, pieces.shape[1])
    rest = pieces[found[longer], width:]
    whole[longer] = ((padded[start[longer][:, None] + columns] == rest) | (rest == 0)).all(axis=1)
    return start[whole], possible[found[whole]]


def _relax(n: int, start: np.ndarray, stop: np.ndarray, piece: np.ndarray, order: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """The piece that begins at each position, -1 for a character without one, -2 for none.

    Each round takes the best edges over two present pieces, in every part of the text
    that no edge leads out of. Of equal edges that overlap, the leftmost goes first and
    every second one with it, unless merging one may open a better edge.
    """
    chosen = np.full(n, -1)
    single = stop - start == 1
    chosen[start[single]] = piece[single]
    start, stop, piece, order, alone = (x[~single] for x in (start, stop, piece, order, alone))
    covered = np.bincount(start + 1, minlength=n + 1) - np.bincount(stop, minlength=n + 1)
    part = np.cumsum(np.cumsum(covered) == 0)[start]
    by_rank = np.lexsort((start, part << 20 | order))
    start, stop, piece, part, order, alone = (x[by_rank] for x in (start, stop, piece, part, order, alone))
    begins = np.ones(n + 1, bool)
    while len(start):
        number = np.cumsum(begins)
        at = number[start]
        ready = np.flatnonzero(number[stop] - at == 2)
        if not len(ready):
            break
        leads = np.diff(part[ready], prepend=-1) != 0
        leader = np.maximum.accumulate(np.where(leads, np.arange(len(ready)), 0))
        equal = leads | (order[ready] == order[ready[leader]]) & ~alone[ready]
        best = ready[equal]
        chained = (np.diff(at[best], prepend=-2) == 1) & ~leads[equal]
        head = np.maximum.accumulate(np.where(chained, 0, np.arange(len(best))))
        best = best[(np.arange(len(best)) - head) % 2 == 0]
        middle = np.flatnonzero(begins)[at[best]]
        begins[middle], chosen[middle] = False, -2
        chosen[start[best]] = piece[best]
        alive = begins[start] & begins[stop] & (number[stop] - at > 1)
        alive[best] = False
        start, stop, piece, part, order, alone = (x[alive] for x in (start, stop, piece, part, order, alone))
    return chosen


class Encoder:
    """Encodes texts; keeps the pieces of the words it met last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}
        self.lengths = np.array([len(p) for p in vocabulary.texts])
        self.table = np.zeros((len(self.lengths), self.lengths.max()), np.int32)
        for row, piece in zip(self.table, vocabulary.texts, strict=True):
            row[: len(piece)] = [ord(c) for c in piece]

    def _index(self, words: list[str]) -> None:
        joined = "\0".join(words) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)
        start, found = occurrences(codes, self.table, self.lengths)
        chosen = _relax(len(codes), start, start + self.lengths[found], *(x[found] for x in (self.vocabulary.ids, self.vocabulary.order, self.vocabulary.alone)))
        stops = np.cumsum([len(w) + 1 for w in words]) - 1
        missing = np.diff(np.cumsum(chosen == -1)[stops], prepend=0) > 1
        ids, ends = chosen[chosen >= 0].astype(np.int32).tobytes(), (4 * np.cumsum(chosen >= 0)[stops]).tolist()
        self.known.update(zip(words, (ids[i:j] for i, j in zip([0, *ends], ends, strict=False)), strict=True))
        for k in np.flatnonzero(missing):
            self.known[words[k]] = self._with_bytes(words[k], chosen[stops[k] - len(words[k]) : stops[k]])

    def _with_bytes(self, word: str, ids: np.ndarray) -> bytes:
        parts = [self.vocabulary.byte_ids[list(c.encode())] if i == -1 else [i] for c, i in zip(word, ids, strict=True) if i != -2]
        return np.concatenate(parts).astype(np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = dict.fromkeys(w for words in split for w in words if w not in self.known)
        if sum(map(len, chain(self.known, new))) > _CACHED_CHARS:
            # The words of this batch stay, and with them the frequent ones.
            self.known = {w: self.known[w] for w in chain.from_iterable(split) if w in self.known}
        batch, size = [], 0
        for word in new:
            batch.append(word)
            size += len(word) + 1
            if size >= _INDEX_CHARS:
                self._index(batch)
                batch, size = [], 0
        if batch:
            self._index(batch)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the text by ``pieces``, the ids of its whole text, and add ``n_pieces``.

    Null and empty texts have no pieces. Characters outside the vocabulary become
    the pieces of their bytes. The marker U+2581 counts as a space. A text may be of any
    length, also a single very long word. All rows stay.
    """
    documents = documents.drop("pieces", "n_pieces")
    rest = [f for f in documents.schema.fields if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "pieces array<int>, n_pieces bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)  # for this task alone, so that an idle worker holds no words
        for whole in batches:
            for first, _, ends in byte_slices(whole.column(text), _SLICE_BYTES):
                batch = whole.slice(first, len(ends) - 1)
                ids = encoder.encode(batch.column(text).to_pylist())
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                columns = [*(batch.column(f.name) for f in rest), lists, pa.array(np.diff(ends))]
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in rest), "pieces", "n_pieces"])

    return documents.mapInArrow(run, schema)


def _texts(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The texts of lists of piece ids; ``table`` has the bytes of each piece."""
    joined = table.take(ids.flatten())
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[ends]
    filled = np.diff(offsets) > 0
    data = np.delete(np.frombuffer(joined.buffers()[2] or b"", np.uint8), offsets[:-1][filled])  # a text begins with a space of its own
    offsets = offsets - np.concatenate(([0], np.cumsum(filled)))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces") -> DataFrame:
    """Add the ``text`` that the ids stand for; the inverse of :func:`encode_texts`.

    No pieces, or null, give an empty text. Bytes that aren't UTF-8 become U+FFFD.
    """
    rest = [f for f in encoded.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(vocabulary.pieces, pa.large_binary())
        for whole in batches:
            for first in range(0, len(whole), _ROWS):
                batch = whole.slice(first, _ROWS)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), _texts(batch.column(pieces), table)], names=[*(f.name for f in rest), "text"])

    return encoded.mapInArrow(run, schema)
