"""Load byte-level BPE vocabularies and convert them to SentencePiece models."""

import base64
import codecs
import os
import struct
from dataclasses import dataclass
from pathlib import Path

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Map each byte to a printable character so that SentencePiece never sees whitespace or invalid UTF-8.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Enum values from the SentencePiece model format.
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model whose ids below ``size`` are the ranks of a byte-level BPE vocabulary."""

    model: bytes
    size: int


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a file with one base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the vocabulary, or set TOKENIZER_DIR")
    entries = (
        line.split() for line in Path(directory, name).read_bytes().splitlines() if line
    )
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a SentencePiece model directly from token ranks, without training.

    SentencePiece merges the adjacent pair whose combined piece has the highest score, leftmost first. Using the
    negative rank as the score and disabling all normalisation makes this equivalent to byte-level BPE.
    """
    tokens = sorted(ranks, key=ranks.get)
    if (
        sorted(ranks.values()) != list(range(len(ranks)))
        or sum(len(token) == 1 for token in tokens) != 256
    ):
        raise ValueError(
            "a vocabulary needs every single byte, and ranks that count from 0 without gaps"
        )
    pieces = [
        _encode_protobuf_message({1: to_letters(token).encode(), 2: -float(rank)})
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_protobuf_message({1: b"<unk>", 3: _UNKNOWN_PIECE}))
    trainer_spec = _encode_protobuf_message({3: _BPE_MODEL, 4: len(pieces)})
    # Fields 3 to 5 disable the dummy prefix space, whitespace collapsing and whitespace escaping.
    normaliser_spec = _encode_protobuf_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    model = b"".join(
        _encode_protobuf_message({1: piece}) for piece in pieces
    ) + _encode_protobuf_message({2: trainer_spec, 3: normaliser_spec})
    return Vocabulary(model, len(tokens))


def to_letters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_TO_CHAR)[0]


def piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_protobuf_message(fields: dict[int, int | float | bytes]) -> bytes:
    """Encode values, keyed by field number, in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
