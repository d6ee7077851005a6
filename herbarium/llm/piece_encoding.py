"""Exact merge-type (BPE) encoding of texts into SentencePiece ids, and back.

A merge-type tokenizer joins the best-scored pair of neighbours again and again.  The
same ids are found here without a queue of pairs: an Aho-Corasick automaton lists the
pieces that start at each position, the longest is tried first, and a piece may follow
another only if merging the text of both again leaves exactly these two.  A sequence in
which all neighbours are compatible is the encoding, and no text has two.  So a position
from which no piece continues is never worth a second visit; a bitfield remembers it.

The model file is read once where the job is started and travels with the tasks (it holds
the vocabulary and nothing of the data).  Normalization, such as marking spaces, and the
decoding use the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from herbarium.llm.frames import with_source

SPACE = "▁"  # how pieces write a space
MEMORY = 1 << 17  # words remembered by each worker, twice, and an eighth of the piece pairs
ROWS = 256  # rows whose ids or texts a worker holds at once

_NEVER = float("-inf")


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _separate_groups(pieces: Iterable[str]) -> list[str]:
    """Characters that stand together in some piece are in one group; merges never join two groups."""
    groups: list[frozenset[str]] = []
    for characters in {frozenset(piece) - {SPACE} for piece in pieces}:
        if len(characters) > 1:
            met = [group for group in groups if not group.isdisjoint(characters)]
            groups = [group for group in groups if group.isdisjoint(characters)] + [characters.union(*met)]
    return ["".join(sorted(group)) for group in sorted(groups, key=len, reverse=True)]


class _WordMemory(dict[str, bytes]):
    """Packed ids of the words met lately; words in use move on when the memory is full."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class PieceEncoder:
    """Encodes single texts with the vocabulary of a merge-type SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = _library(model)
        size = self.library.get_piece_size()
        special = [self.library.is_unknown, self.library.is_control, self.library.is_byte, self.library.is_unused]
        self.pieces = {i: self.library.id_to_piece(i) for i in range(size) if not any(test(i) for test in special)}
        self.scores = {piece: self.library.get_score(i) for i, piece in self.pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.library.unk_id()
        # Where no piece has a space after another character, merges never cross the start of a word.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces.values())
        parts = [f"[^{SPACE}]+"]
        if self.bytes[0] != self.unknown:  # else unknown characters side by side share one id
            groups = [re.escape(group) for group in _separate_groups(self.pieces.values())]
            parts = [*(f"[{group}]+" for group in groups), f"[^{SPACE}{''.join(groups)}]+"]
        self.words = re.compile(".+" if crossing else f"{SPACE}*(?:{'|'.join(parts)})|{SPACE}+", re.DOTALL)
        self.merges: dict[int, list[tuple[float, str, str]]] = {}
        self.known_words = _WordMemory(lambda word: np.array(self._word(word), np.int32).tobytes())
        self.known_pairs: dict[int, bool] = {}  # by left << 32 | right
        # Merging can never leave the other pieces.
        known = {piece: i for i, piece in self.pieces.items() if self._merged(i)[-1][1] == piece}
        self.lengths = {i: len(piece) for piece, i in known.items()}
        self.shorter = {
            i: next((known[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in known), None)
            for piece, i in known.items()
        }
        self.automaton = ahocorasick.Automaton()
        for piece, i in known.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def packed(self, text: str) -> bytes:
        """The ids as 32-bit integers one after another."""
        return b"".join(map(self.known_words.__getitem__, self.words.findall(self.library.normalize(text))))

    def _merged(self, piece: int) -> list[tuple[float, str, str]]:
        """What merging the piece's own text does: (next merge's score, first part, last part) at each step.

        The last entry has no next merge; its first part is the whole piece if merging can produce it.
        """
        steps = self.merges.get(piece)
        if steps is None:
            parts, steps = list(self.pieces[piece]), []
            while True:
                best = max(
                    ((self.scores.get(parts[k] + parts[k + 1], _NEVER), -k) for k in range(len(parts) - 1)),
                    default=(_NEVER, 0),
                )
                steps.append((best[0], parts[0], parts[-1]))
                if best[0] == _NEVER:
                    break
                k = -best[1]
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.merges[piece] = steps
        return steps

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces leaves them apart, for pairs not known yet.

        Each side merges on its own as long as nothing joins across the border, so the two
        recorded histories are replayed together, best score first and the left one on ties.
        """
        ours, theirs = self._merged(left), self._merged(right)
        a = b = 0
        while True:
            here, there = ours[a][0], theirs[b][0]
            across = self.scores.get(ours[a][2] + theirs[b][1], _NEVER)
            if across > here and across >= there and across != _NEVER:
                answer = False
                break
            if here == there == _NEVER:
                answer = True
                break
            if here >= there:
                a += 1
            else:
                b += 1
        if len(self.known_pairs) >= 8 * MEMORY:
            self.known_pairs.clear()
        self.known_pairs[left << 32 | right] = answer
        return answer

    def _word(self, word: str) -> tuple[int, ...]:
        shorter, pairs, compatible = self.shorter, self.known_pairs, self._compatible
        failed = bytearray(len(word) // 8 + 1)
        # The path holds each position with the piece before it and the piece taken there.  Beside a
        # character that no piece has, taken as None, anything may stand.
        path: list[tuple[int, int | None, int | None]] = []
        at, last = 0, None
        while at < len(word):
            # The longest pieces one after another, as far as they fit together.
            for end, (length, piece) in self.automaton.iter_long(word, at):
                end += 1
                while at < end - length:
                    path.append((at, last, None))
                    at, last = at + 1, None
                if failed[end >> 3] >> (end & 7) & 1:
                    break
                fits = last is None or pairs.get(last << 32 | piece)
                if not (compatible(last, piece) if fits is None else fits):
                    break
                path.append((at, last, piece))
                at, last = end, piece
            else:
                path += [(at, last, None), *((k, None, None) for k in range(at + 1, len(word)))] if at < len(word) else []
                break
            # Then the next shorter piece that fits, here or further back.
            while True:
                piece = shorter[piece]
                if piece is None:
                    failed[at >> 3] |= 1 << (at & 7)
                    at, last, piece = path.pop()
                    continue
                end = at + self.lengths[piece]
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                fits = last is None or pairs.get(last << 32 | piece)
                if compatible(last, piece) if fits is None else fits:
                    path.append((at, last, piece))
                    at, last = end, piece
                    break
        taken = tuple([piece for _, _, piece in path])
        if None not in taken:
            return taken
        ids: list[int] = []
        for at, _, piece in path:
            if piece is not None:
                ids.append(piece)
            elif self.bytes[0] != self.unknown:
                ids.extend(self.bytes[b] for b in word[at].encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return tuple(ids)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that a worker never holds the results of a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)  # built once in each Python worker


def encode_pieces(texts: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The frame with one more column: the piece ids of each whole text, without begin or end ids.

    NULL and empty texts have no ids.  Every row is encoded on its own, so repeated rows,
    ties and empty tables need no rule.  A column already named like ``ids`` is replaced.
    """
    model = Path(model_path).read_bytes()
    rows, fields, source = with_source(texts, text, ids)
    schema = T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _small(batches):
            rows = [encoder.packed(t.as_py() or "") for t in batch.column(source)]
            bounds = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([source]).columns, found], names=names)

    return rows.mapInArrow(encode, schema)


def _id_lists(column: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each row (NULL: none), without an Arrow object for every id."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    at = 0
    for length in column.value_lengths().fill_null(0).to_pylist():
        yield ids[at : at + length].tolist()
        at += length


def decode_pieces(encoded: DataFrame, model_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The frame with its column of piece ids replaced by the text they stand for (NULL: empty)."""
    model = Path(model_path).read_bytes()
    rows, fields, source = with_source(encoded, ids, ids, text)
    schema = T.StructType([*fields, T.StructField(text, T.StringType())])
    names = schema.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(model)
        for batch in _small(batches):
            texts = pa.array([library.decode(row) or "" for row in _id_lists(batch.column(source))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([source]).columns, texts], names=names)

    return rows.mapInArrow(decode, schema)
