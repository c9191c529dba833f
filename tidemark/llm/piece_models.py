"""SentencePiece vocabularies and Viterbi segmentation of text into pieces."""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick

# Piece types and model types of the SentencePiece file format, and its penalty for an unknown character.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
UNKNOWN_PENALTY = 10.0

SPACE = "▁"

# Caches are cleared at this many entries to bound per-task memory.
MAX_CACHE_ENTRIES = 600_000


class Cache(dict):
    """Size-bounded memoization cache for `compute`, keyed by argument."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. `serialized` holds the raw model file, including its normalization rules."""

    serialized: bytes
    kind: int
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_space: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a `.model` file. Raises ValueError for user-defined or unused pieces and word or character models."""
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            serialized,
            kind=trainer_spec.get(3, UNIGRAM),
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=tuple(entry.get(3, NORMAL) for entry in entries),
            adds_space=bool(normalizer_spec.get(3, True)),
        )
        if model.kind not in (UNIGRAM, BPE) or set(model.types) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(f"{path} is not a unigram or BPE model of ordinary pieces")
        return model

    def chunk_pattern(self) -> re.Pattern:
        """Return a regex for the smallest chunks that no piece crosses, so each can be segmented independently."""
        normal_pieces = [
            piece
            for piece, piece_type in zip(self.pieces, self.types)
            if piece_type == NORMAL
        ]
        if any(SPACE in piece.lstrip(SPACE) for piece in normal_pieces):
            return re.compile("(?s).+")
        letter, punctuation = "[A-Za-zß-öø-ÿ]", "[!#-&*,.:;?]"
        if BYTE not in self.types or any(
            re.search(f"{letter}{punctuation}|\n", piece) for piece in normal_pieces
        ):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(
            f"{SPACE}*+(?:{letter}++(?={punctuation})|[^{SPACE}\n]+)|{SPACE}+|\n"
        )


class Segmenter:
    """Segments normalized text into pieces in a single pass.

    An Aho-Corasick automaton reports every piece ending at a position via its output links, and each match relaxes
    the best score at that position. This is sufficient for unigram models. BPE scores are merge ranks, so maximizing
    their sum would not reproduce the encoding used in training. However, the BPE encoding is the only path on which
    every adjacent pair of pieces is stable under merging, so those transitions score 0 and all others are disallowed.
    """

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.pieces, model.scores, model.types)))
        self._ids = {
            piece: piece_id
            for piece_id, (piece, _, piece_type) in vocab
            if piece_type == NORMAL
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._bytes = {
            int(piece[3:5], 16): piece_id
            for piece_id, (piece, _, piece_type) in vocab
            if piece_type == BYTE
        }
        self._unknown = model.types.index(UNKNOWN)
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._may_follow = Cache(
            self._stay_apart if model.kind == BPE else lambda _: True
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if model.kind == BPE else score)
            )
        self._automaton.make_automaton()
        self._letters = frozenset(piece for piece in self._ids if len(piece) == 1)

    def ids(self, text: str) -> list[int]:
        """Encode `text` as piece ids. Unknown characters use byte fallback if available, else one unknown id per run."""
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        is_valid_transition = self._may_follow
        for last_pos, (piece, length, score) in self._matches(text):
            end = last_pos + 1
            path_score = best_scores[end - length] + score
            if (
                path_score > best_scores[end]
                and is_valid_transition[last_pieces[end - length], piece]
            ):
                best_scores[end], last_pieces[end] = path_score, piece

        reversed_ids, end = [], len(text)
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids:
                reversed_ids.append(self._ids[piece])
            elif self._bytes:
                reversed_ids += [self._bytes[byte] for byte in reversed(piece.encode())]
            elif reversed_ids[-1:] != [self._unknown]:
                reversed_ids.append(self._unknown)
        return reversed_ids[::-1]

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[str, int, float]]]:
        """Return piece matches by end position, longest first. Each out-of-vocabulary character is its own match."""
        matches = self._automaton.iter(text)
        if self._letters.issuperset(text):
            return matches
        unknown_matches = [
            (pos, (char, 1, self._unknown_score))
            for pos, char in enumerate(text)
            if char not in self._letters
        ]
        return iter(sorted([*matches, *unknown_matches], key=lambda match: match[0]))

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE-merging the pair's characters (best score first, then leftmost) reproduces the pair."""
        symbols = list("".join(pair))
        scores = self._scores
        while merge_scores := [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]:
            if (best_score := max(merge_scores)) == -math.inf:
                break
            pos = merge_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == [piece for piece in pair if piece]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
