"""Tokenize texts into a binary column of token ids (little-endian unsigned 32-bit integers).

Byte-level BPE never merges across the space before a word, so a task encodes each distinct word
once and assembles its texts from the results.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidegauge.llm.arrays import (
    ArrayFunction,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    iter_slices,
)
from tidegauge.llm.frames import text_or_empty

ID_TYPE = np.dtype("<u4")

# Limits for the per-task word cache: maximum number of entries and maximum word size in bytes.
CACHED_WORDS = 600_000
CACHED_WORD_BYTES = 32

# Batch size per tokenizer call, since tokenizer libraries allocate a large object per string.
STRINGS_PER_CALL = 256

# Words concatenated per string. The per-string overhead costs as much as encoding a word.
WORDS_PER_STRING = 100

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_IS_NON_WHITESPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

Encoder = Callable[[list[str]], Iterable[list[int]]]


class EncodedBatch(NamedTuple):
    """Document ids, per-document token counts and concatenated token ids for one batch."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as tokenizers require."""
    return make_valid_utf8(text_or_empty(text))


def make_text_encoder(encode: Encoder) -> ArrayFunction:
    """Build a function that tokenizes texts by passing each one to ``encode`` unchanged."""

    def encode_texts(texts: pa.Array) -> pa.BinaryArray:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(strings), STRINGS_PER_CALL)
        id_lists = [
            ids
            for i in batch_starts
            for ids in encode(strings[i : i + STRINGS_PER_CALL])
        ]
        offsets = lengths_to_offsets([len(ids) for ids in id_lists])
        return to_binary_array(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets
        )

    return encode_texts


def make_word_encoder(encode_words: ArrayFunction) -> ArrayFunction:
    """Build a function that tokenizes texts word by word and caches the results.

    Only valid for encodings that never merge across the space before a word.
    """
    cache: dict[bytes, bytes] = {}

    def encode_texts(texts: pa.Array) -> pa.BinaryArray:
        data, offsets = to_byte_buffer(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        token_ids = list(map(cache.get, unique_words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        encoded = encode_words(
            words.dictionary.take(pa.array(cache_misses, pa.int64()))
        )
        for i, ids in zip(cache_misses, encoded.to_numpy(zero_copy_only=False)):
            token_ids[i] = ids
            if len(cache) < CACHED_WORDS and len(unique_words[i]) <= CACHED_WORD_BYTES:
                cache[unique_words[i]] = ids

        id_buffer, word_offsets = to_byte_buffer(
            pa.array(token_ids, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(
            id_buffer, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    return encode_texts


def load_tokenizer(path: str) -> Callable[[], ArrayFunction]:
    """Read a ``tokenizers`` JSON file on the driver and return an encoder factory for tasks.

    The encoder adds no special tokens and does not pad or truncate. Special token strings in the
    input are encoded as ordinary text.
    """
    config_json = Path(path).read_text(encoding="utf-8")
    config, token_byte_lengths = json.loads(config_json), None
    if _is_plain_byte_level_bpe(config):
        vocabulary = config["model"]["vocab"]
        token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_byte_lengths[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def build_encoder() -> ArrayFunction:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode(strings: list[str]) -> list[list[int]]:
            encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        text_encoder = make_text_encoder(encode)
        return (
            text_encoder
            if token_byte_lengths is None
            else make_word_encoder(
                _make_batched_word_encoder(text_encoder, token_byte_lengths)
            )
        )

    return build_encoder


def encode_documents(
    batches: Iterator[pa.RecordBatch],
    encoder_factory: Callable[[], ArrayFunction],
    eos_id: int,
) -> Iterator[EncodedBatch]:
    """Tokenize a task's ``id`` and ``text`` rows in slices, appending ``eos_id`` to each text."""
    encode = None
    for batch in batches:
        encode = encode or encoder_factory()
        for chunk in iter_slices(batch["text"]):
            data, offsets = to_byte_buffer(encode(batch["text"][chunk]))
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
            # Copy the document ids, because a slice would keep the whole batch in memory.
            yield EncodedBatch(
                pa.concat_arrays([batch["id"][chunk]]), np.diff(offsets) + 1, ids
            )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space that precedes a visible character. The mask includes the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[data[1:]]
    return mask


def _make_batched_word_encoder(
    encode_texts: ArrayFunction, token_byte_lengths: np.ndarray
) -> ArrayFunction:
    """Build an encoder that concatenates words, then splits their ids using token byte lengths."""

    def encode_words(words: pa.Array) -> pa.BinaryArray:
        data, offsets = to_byte_buffer(words)
        is_continuation = _word_boundary_mask(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        is_continuation[::WORDS_PER_STRING] = False
        ids = to_byte_buffer(
            encode_texts(to_binary_array(data, offsets[~is_continuation]))
        )[0].view(ID_TYPE)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        )

    return encode_words


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, whose tokens cover every input byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(token["special"] for token in config.get("added_tokens", []))
    )
