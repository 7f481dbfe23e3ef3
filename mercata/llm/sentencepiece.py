"""Encode and decode text with the BPE vocabulary of a SentencePiece model.

The encoding is the one that merging gives, found without merging the text:
two pieces may stand side by side if merging their joined characters yields
these two pieces again, and a text has one sequence in which all neighbours may.
The encoder takes the longest piece at each position, steps back to a shorter
one where neighbours do not fit, and remembers positions from which it had to
step back. Its time is linear in the text, also for very long words.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"  # stands for a space in pieces
CACHED_WORDS = 150_000
CACHED_WORD_CHARS = 64
NEVER = float("inf")  # rank of two pieces that do not merge


class Pieces:
    """The vocabulary of a SentencePiece BPE model with byte fallback.

    Models that normalise text, or hold pieces with a blank after another
    character, are refused: their encodings could differ.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        normal = {library.id_to_piece(i): i for i in ids if i not in special and not library.is_byte(i)}
        if library.unk_id() in self.bytes or any(re.search(f"[^{BLANK}]{BLANK}", p) for p in normal):
            raise ValueError("the model has no byte fallback, or pieces that span words")
        sample = "  ﬁ É  x "
        if library.decode(library.encode(sample)) != sample:
            raise ValueError("the model normalises text")
        self.packed = {piece: _packed([i]) for piece, i in normal.items()}
        self.priority = {piece: -library.get_score(i) for piece, i in normal.items()}
        self.matches = ahocorasick.Automaton()
        for piece in normal:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in normal), None) for p in normal}
        self.texts = [b""] * len(ids)
        for piece, i in normal.items():
            self.texts[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.bytes):
            self.texts[i] = bytes([b])
        self.texts[library.unk_id()] = " ⁇ ".encode()
        self.fit = lru_cache(200_000)(self._fit)
        self.words = _Words(self)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short ``text`` by merging neighbours, best score first, then leftmost."""
        parts, rank = list(text), self.priority.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fit(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def split(self, text: str) -> list[str]:
        """Pieces of ``text`` (blanks already replaced) by backtracking."""
        longest = list(text)  # a character outside the vocabulary stands for itself
        for end, (back, piece) in self.matches.iter(text):
            longest[end - back] = piece
        size, fit, shorter = len(text), self.fit, self.shorter.get
        failed = None  # a bit for each position that no sequence can end at
        chosen: list[str] = []
        at, piece = 0, longest[0]
        while True:
            end = at + len(piece)
            if (failed is None or not failed[end >> 3] >> (end & 7) & 1) and (not at or fit(chosen[-1], piece)):
                chosen.append(piece)
                if end == size:
                    return chosen
                at, piece = end, longest[end]
                continue
            while (less := shorter(piece)) is None:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at -= len(piece)
            piece = less

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` between the begin and end ids, as little-endian 32-bit integers."""
        body = b"".join(map(self.words.__getitem__, _WORDS(BLANK + text.replace(" ", BLANK)))) if text else b""
        return _packed([self.begin]) + body + _packed([self.end])

    def decode(self, ids: bytes) -> str:
        """Text of packed ``ids``: the space that encoding put before the text is left out."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.texts.__getitem__, numbers))
        return text.removeprefix(b" ").decode(errors="replace")


_WORDS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+").findall


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class _Words(dict):
    """Packed ids by word. No merge crosses the start of a word, so each is encoded on its own.

    When the words fill their room they become the ``older`` ones, from which
    those still in use come back: common words are never encoded again.
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces
        self.older: dict[str, bytes] = {}

    def _encoded(self, word: str) -> bytes:
        packed, found = self.pieces.packed, self.pieces.split(word)
        try:
            return b"".join([packed[piece] for piece in found])
        except KeyError:  # characters outside the vocabulary are spelt in bytes
            return b"".join([packed.get(piece) or _packed([self.pieces.bytes[b] for b in piece.encode()]) for piece in found])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encoded(word)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(2)
def _pieces(model: bytes) -> Pieces:
    """The vocabulary, which serves all batches of a Python worker."""
    return Pieces(model)


def encode(text: Column, model_file: str) -> Column:
    """Token ids of ``text`` as binary: little-endian unsigned 32-bit integers.

    A null or empty text gives the begin and end ids alone. ``model_file`` is
    read where the query is built; the tasks get its bytes.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        return pa.array([pieces.encode(t or "") for t in texts.to_pylist()], pa.binary())

    # otherwise Spark would encode anew for each use of the column
    return ids.asNondeterministic()(text)


def decode(ids: Column, model_file: str) -> Column:
    """Text of token ids packed as by ``encode``; null ids give an empty text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def text(packed: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        return pa.array([pieces.decode(p or b"") for p in packed.to_pylist()], pa.string())

    return text(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """Token ``ids`` as by ``encode``, and the ``text`` that they decode to, as one struct.

    One function does both, so a task needs one Python worker and one vocabulary.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        ids = [pieces.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())], ["ids", "text"])

    # otherwise Spark would encode anew for each use of the column
    return both.asNondeterministic()(text)
