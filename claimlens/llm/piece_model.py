"""Reader for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from claimlens.errors import SettingsError

WORD_BOUNDARY_MARKER = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _MARK_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADD_PREFIX, _TRIM_WHITE_SPACE = 2, 3, 4


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with the options needed for encoding and decoding."""

    serialized: bytes
    algorithm: int
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_surface: str
    drops_first_mark: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a unigram or BPE model, rejecting options that would produce incorrect encodings."""
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            serialized,
            algorithm=trainer.get(_MODEL_KIND, UNIGRAM),
            pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=[entry.get(_PIECE_KIND, NORMAL) for entry in entries],
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            drops_first_mark=any(
                normalizer.get(n, 1) for n in (_ADD_PREFIX, _TRIM_WHITE_SPACE)
            ),
        )
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or {USER_DEFINED, UNUSED} & set(model.kinds)
            or trainer.get(_MARK_AS_SUFFIX)
            or denormalizer.get(_CHARACTER_MAP)
        ):
            raise SettingsError(
                f"{path} must be a unigram or BPE model without user-defined or unused pieces,"
                " suffix marks or denormalization"
            )
        return model

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given kind."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
        return special_surfaces.get(
            kind, piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size
