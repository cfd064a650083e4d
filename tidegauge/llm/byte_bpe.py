"""Byte-level BPE tokenizer built from a ranks file and backed by SentencePiece.

Byte-level BPE and SentencePiece both merge the highest-priority adjacent pair, leftmost first. A
SentencePiece model therefore makes the same merges if its pieces are the vocabulary's tokens, with
one character per byte and the negated rank as score. The model is built without any training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from tidegauge.llm.arrays import (
    ArrayFunction,
    to_binary_array,
    to_byte_buffer,
    map_slices,
)
from tidegauge.llm.tokenizing import (
    ID_TYPE,
    sanitize_text,
    make_text_encoder,
    make_word_encoder,
)

# The standard pre-tokenization pattern for byte-level BPE.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b. SentencePiece treats none of these specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL = 2
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece ``model``, whose piece ids are the ranks, and a split pattern."""

    model: bytes
    pattern: str = WORD_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = WORD_PATTERN
    ) -> ByteBpe:
        """Build the model from a token-to-rank mapping. Ranks need not be contiguous."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            _serialize_model([by_rank.get(rank) for rank in range(max(by_rank) + 1)]),
            pattern,
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = WORD_PATTERN) -> ByteBpe:
        """Build the model from a ``.tiktoken`` file with a base64 token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return cls.from_ranks(ranks, pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, packed as little-endian unsigned 32-bit integers.

        Null and empty texts produce no ids, there are no special tokens, and invalid UTF-8 is read
        as U+FFFD. Rows are encoded independently, so duplicate rows and other columns have no
        effect, and empty input produces empty output.
        """
        return map_slices(sanitize_text(text), self._encoder, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null is treated as empty; an unknown id raises an error."""
        return map_slices(coalesce(ids, lit(b"")), self._decoder, "binary")

    def _encoder(self) -> ArrayFunction:
        model = SentencePieceProcessor(model_proto=self.model)
        piece_to_ids = {piece: [rank] for rank, piece in enumerate(_get_pieces(model))}
        splitter = regex.compile(self.pattern)

        def encode(texts: list[str]) -> list[list[int]]:
            pretokenized = [
                [
                    _token_to_piece(match[0].encode())
                    for match in splitter.finditer(text)
                ]
                for text in texts
            ]
            # A pre-token in the vocabulary maps directly to its id, even if no merges produce it.
            oov_words = list(
                {
                    word
                    for words in pretokenized
                    for word in words
                    if word not in piece_to_ids
                }
            )
            oov_to_ids = dict(zip(oov_words, model.encode(oov_words, num_threads=1)))
            return [
                [
                    rank
                    for word in words
                    for rank in piece_to_ids.get(word) or oov_to_ids[word]
                ]
                for words in pretokenized
            ]

        text_encoder = make_text_encoder(encode)
        return (
            make_word_encoder(text_encoder)
            if self.pattern == WORD_PATTERN
            else text_encoder
        )

    def _decoder(self) -> ArrayFunction:
        pieces = _get_pieces(SentencePieceProcessor(model_proto=self.model))
        vocabulary = pa.array(
            [_piece_to_token(piece) for piece in pieces], pa.large_binary()
        )

        def decode(ids: pa.Array) -> pa.BinaryArray:
            data, offsets = to_byte_buffer(ids)
            tokens = vocabulary.take(data.view(ID_TYPE))
            if tokens.null_count:
                raise ValueError("an id has no token in this vocabulary")
            token_bytes, token_offsets = to_byte_buffer(tokens)
            return to_binary_array(
                token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
            )

        return decode


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes | None:
    """Invert :func:`_token_to_piece`, returning None for a placeholder piece."""
    return None if piece.isascii() else piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _get_pieces(model: SentencePieceProcessor) -> list[str]:
    return model.id_to_piece(list(range(model.get_piece_size())))


def _serialize_model(tokens: Sequence[bytes | None]) -> bytes:
    """Serialise a BPE model with normalisation disabled. The required unknown piece comes last."""
    pieces = [
        (
            _encode_message(
                _PIECE_FIELDS, piece=_token_to_piece(token).encode(), score=-float(rank)
            )
            if token
            else _encode_message(
                _PIECE_FIELDS, piece=b"<unused%d>" % rank, type=_CONTROL_PIECE
            )
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE))
    trainer = _encode_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    encoded_pieces = b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return encoded_pieces + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: bytes | float | int
) -> bytes:
    """Encode fields in the protobuf wire format."""
    encoded = b""
    for name, value in fields.items():
        if isinstance(value, bytes):
            wire_type = 2
            payload = _encode_varint(len(value)) + value
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            wire_type, payload = 0, _encode_varint(value)
        encoded += _encode_varint(field_numbers[name] << 3 | wire_type) + payload
    return encoded


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
