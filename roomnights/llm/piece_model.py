"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers.Tokenizer``."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_CROSS_WORD_PATTERN = re.compile(
    rf"[^{WORD_BOUNDARY_MARKER}\s][{WORD_BOUNDARY_MARKER}\n]|[A-Za-z][.,]"
)


class PieceType(IntEnum):
    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialised model. Raise ``ValueError`` if the converted tokenizer could not reproduce its output."""
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        if not pieces or trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("Only models that mark the start of a word are supported.")
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported.")
        return cls(
            pieces=pieces,
            is_unigram=trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            collapse_spaces=bool(normalizer_spec.get(_COLLAPSE_SPACES, True)),
        )

    @property
    def encodes_word_by_word(self) -> bool:
        """Whether words can be encoded independently: neither normalisation nor any piece crosses a word boundary."""
        is_lossless = (
            self.byte_fallback and not self.character_map and not self.collapse_spaces
        )
        return is_lossless and not any(
            _CROSS_WORD_PATTERN.search(piece.text) for piece in self.pieces
        )

    def tokenizer(self, inside_text: bool = False) -> Tokenizer:
        """Build the equivalent ``Tokenizer``. If ``inside_text`` is set, no word boundary marker is prepended."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapse_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), ""),
            ]
        if self.dummy_prefix and not inside_text:
            steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        return [self._surface(piece) for piece in self.pieces]

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self.unknown_surface
            case PieceType.BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
        return piece.text.replace(WORD_BOUNDARY_MARKER, " ").encode()

    def _unigram(self) -> models.Unigram:
        """Build a unigram model in which only normal pieces match input text.

        Byte pieces get a prohibitively low score. Control and unknown pieces are prefixed with a space, which never
        occurs in pre-tokenised input.
        """
        penalty_score = 10 * min(piece.score for piece in self.pieces) - 100
        vocabulary = [
            (
                f" {text}" if kind in (PieceType.CONTROL, PieceType.UNKNOWN) else text,
                penalty_score if kind == PieceType.BYTE else score,
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model with merges ranked by the score of the merged piece.

        SentencePiece breaks ties by taking the leftmost merge, so merges with a longer left part rank first.
        """
        normal_scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = [
            (text[:i], text[i:]) for text in normal_scores for i in range(1, len(text))
        ]
        merges = [
            (left, right)
            for left, right in splits
            if left in normal_scores and right in normal_scores
        ]
        merges.sort(key=lambda merge: (-normal_scores["".join(merge)], -len(merge[0])))
        vocabulary = {
            piece.text: token_id for token_id, piece in enumerate(self.pieces)
        }
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)


def disable_dummy_prefix(model_proto: bytes) -> bytes:
    """Return the serialised model with its dummy prefix disabled. Appended protobuf fields override earlier values."""
    normalizer_override = bytes([_DUMMY_PREFIX << 3, False])
    return (
        model_proto
        + bytes([_NORMALISER << 3 | 2, len(normalizer_override)])
        + normalizer_override
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for varints, raw bytes otherwise."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type in (1, 2, 5):
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        else:
            raise ValueError("The file is not a protocol buffer.")
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, position + i + 1
    raise ValueError("The file is not a protocol buffer.")
