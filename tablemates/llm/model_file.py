"""Read and modify the fields of a SentencePiece model file that the library's processor does not expose."""

import struct
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

# Field numbers and enum values of the file's protocol buffer schema.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_SCORE_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM = 1
_BPE = 2
_ORDINARY = 1
_USER_DEFINED = 4
_VARINT, _DOUBLE, _SIZED, _FLOAT = 0, 1, 2, 5
_FIXED_BYTES = {_DOUBLE: 8, _FLOAT: 4}


class ModelMetadata(NamedTuple):
    """The model type (BPE or unigram) and the ids of its normal and user-defined pieces."""

    is_bpe: bool
    ordinary_ids: list[int]
    user_ids: list[int]


def parse_model_metadata(model: bytes) -> ModelMetadata:
    """Parse the metadata of a serialized model. Raises ``ValueError`` for word and character models."""
    types = {_PIECE_FIELD: [], _TRAINER_FIELD: [_UNIGRAM]}
    for field_number, message in _fields(model):
        if field_number in types:
            types[field_number].append(dict(_fields(message)).get(_TYPE_FIELD, 1))
    if (model_type := types[_TRAINER_FIELD][-1]) not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models have a lattice of pieces")
    ids = (
        [i for i, piece_type in enumerate(types[_PIECE_FIELD]) if piece_type == target]
        for target in (_ORDINARY, _USER_DEFINED)
    )
    return ModelMetadata(model_type == _BPE, *ids)


def with_unigram_scores(model: bytes, scores: Mapping[int, float]) -> bytes:
    """Return a serialized unigram model with the same pieces, ids and normalisation, and the given ``scores`` by id."""
    piece_ids, chunks = count(), []
    for field_number, message in _fields(model):
        # Protobuf keeps the last value of a duplicated scalar field, so appending overrides it.
        if (
            field_number == _PIECE_FIELD
            and (score := scores.get(next(piece_ids))) is not None
        ):
            message += struct.pack("<Bf", _SCORE_FIELD << 3 | _FLOAT, score)
        elif field_number == _TRAINER_FIELD:
            message += bytes([_TYPE_FIELD << 3 | _VARINT, _UNIGRAM])
        chunks += [
            _encode_varint(field_number << 3 | _SIZED),
            _encode_varint(len(message)),
            message,
        ]
    return b"".join(chunks)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _decode_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _decode_varint(message, offset)
        else:
            size, offset = (
                _decode_varint(message, offset)
                if tag & 7 == _SIZED
                else (_FIXED_BYTES[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _decode_varint(message: bytes, offset: int) -> tuple[int, int]:
    if (byte := message[offset]) < 128:
        return byte, offset + 1
    high_bits, offset = _decode_varint(message, offset + 1)
    return high_bits << 7 | byte & 127, offset


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
