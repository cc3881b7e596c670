"""Tokenize documents into chunks of token ids with a byte-level BPE tokenizer from `tokenizers`.

These tokenizers never merge across the start of a whitespace run, so texts are split into words at
those positions and each worker caches the encoding of each word. This is several times faster than
encoding whole texts and produces the same ids.
"""

import json
import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerflow.llm.blocks import (
    lengths_to_offsets,
    byte_view,
    bytes_to_binary_array,
    hash_strings,
    iter_blocks,
    is_ascii_whitespace,
)
from ledgerflow.llm.corpus import limit_arrow_batch_size, null_to_empty, share

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CACHE_WORDS = 2**20
_CACHE_SLOTS = 2**22
_BYTES_PER_ENTRY = 20
_WORDS_PER_CALL = 256


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has it"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into chunks of `max_tokens`.

    A document's first chunk may be shorter. Returns `doc_id`, `piece` (the chunk index), `start`,
    `length` and `ids` (packed little-endian 32-bit integers). Null text is treated as empty, and
    special token strings are encoded as ordinary text. Every row is tokenized regardless of its id.
    The tokenizer file is read on the driver and broadcast to the workers. If `order` is given, its
    value for each document is copied to that document's chunks as the `order` column.
    """
    encoder = WordEncoder(
        Path(tokenizer_path or get_default_tokenizer_path()).read_text("utf-8")
    )
    broadcast_encoder = share(docs.sparkSession, encoder)
    passthrough_columns = [] if order is None else [order.alias("order")]
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        *passthrough_columns
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(
            _tokenize_batches,
            encoder=broadcast_encoder,
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        StructType(
            [*StructType.fromDDL(_PIECE_SCHEMA), *texts.drop("doc_id", "text").schema]
        ),
    )


class WordEncoder:
    """A tokenizer with a bounded word cache. Cache hits are verified by comparing the word's bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
        ):
            raise ValueError(
                "need a byte-level tokenizer without normalizer or prefix space"
            )
        self._definition = definition
        self._words = self._ids = self._entry_of_slot = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_ascii_whitespace(data[1:]) & _is_non_whitespace_char_end(data)[:-1]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = bytes_to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = byte_view(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        if self._words is None:
            self._words, self._ids = _BinaryPool(), _BinaryPool()
            self._entry_of_slot = np.zeros(_CACHE_SLOTS, np.int32)
        slots = hash_strings(words) % _CACHE_SLOTS
        entries = self._entry_of_slot[slots]
        cached_ids = self._ids.items.take(entries)
        misses = np.flatnonzero(pc.not_equal(self._words.items.take(entries), words))
        if not len(misses):
            return cached_ids

        new_words = words.take(misses)
        new_indices = np.arange(len(misses))
        new_ids = self._encode_words(new_words)
        first_entry = len(self._words.items)
        if self._words.add(new_words) and self._ids.add(new_ids):
            self._entry_of_slot[slots[misses]] = first_entry + new_indices
        else:
            self._words = self._ids = None
        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + new_indices
        return pa.concat_arrays([cached_ids, new_ids]).take(result_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, joining them only where the tokenizer is guaranteed to split."""
        data, offsets = byte_view(words)
        inner_offsets = offsets[1:-1]
        can_join = (
            is_ascii_whitespace(data[inner_offsets])
            & _is_non_whitespace_char_end(data)[inner_offsets - 1]
        )
        can_join[::_WORDS_PER_CALL] = False
        joined_words = bytes_to_binary_array(
            data, np.concatenate([[0], inner_offsets[~can_join], offsets[-1:]])
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in joined_words.to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the vocabulary does not cover every byte")
        first_token_indices = np.searchsorted(token_offsets, offsets)
        return bytes_to_binary_array(
            ids.view(np.uint8), ID_TYPE.itemsize * first_token_indices
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


class _BinaryPool:
    """Binary values in preallocated buffers, so appends never reallocate. Item 0 is empty."""

    def __init__(self):
        self._data = np.zeros(_CACHE_WORDS * _BYTES_PER_ENTRY, np.uint8)
        self._bounds = np.zeros(_CACHE_WORDS + 1, np.int64)
        self._count = 1

    @property
    def items(self) -> pa.Array:
        return bytes_to_binary_array(self._data, self._bounds[: self._count + 1])

    def add(self, items: pa.Array) -> bool:
        """Append `items` if they fit, and return whether they were added."""
        data, offsets = byte_view(items)
        start = self._bounds[self._count]
        new_count = self._count + len(items)
        if new_count >= len(self._bounds) or start + len(data) > len(self._data):
            return False
        self._data[start : start + len(data)] = data
        self._bounds[self._count : new_count + 1], self._count = (
            start + offsets,
            new_count,
        )
        return True


def _is_non_whitespace_char_end(data: np.ndarray) -> np.ndarray:
    """Flag bytes known to end a non-whitespace character: visible ASCII or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return is_visible


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, "text"):
        ids, offsets = encoder.value.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(block)), chunk_counts)
        chunk_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(chunk_counts)[row_indices]
        )
        ends = (
            token_counts[row_indices]
            - (chunk_counts[row_indices] - 1 - chunk_indices) * max_tokens
        )
        lengths = np.minimum(ends, max_tokens)
        packed_ids = bytes_to_binary_array(
            ids.view(np.uint8), ID_TYPE.itemsize * lengths_to_offsets(lengths)
        )
        passthrough = block.drop_columns(["doc_id", "text"]).take(row_indices)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": packed_ids.cast(pa.binary()),
                **dict(zip(passthrough.column_names, passthrough.columns)),
            }
        )
