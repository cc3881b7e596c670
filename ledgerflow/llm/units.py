"""Units for measuring repeated substrings: bytes or words.

A unit defines how Spark slices a text and how a task encodes texts as symbols. The `hashes` of
two distinct values may collide, but their symbol IDs within one `alphabet` are always unique.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import Symbolizer
from ledgerflow.llm.blocks import TokenizedBlock, byte_view, word_hashes
from ledgerflow.llm.corpus import split_words


class ByteUnit:
    """Treats a binary column as a sequence of bytes."""

    symbol_type = np.uint16
    hashes = staticmethod(byte_view)

    def split(self, content: Column) -> Column:
        return content

    def piece(self, units: Column, start: Column, length: Column) -> Column:
        return F.substring(units, start + 1, length)

    def alphabet(self) -> Symbolizer:
        return byte_view


class WordUnit:
    """Treats a UTF-8 binary column as a sequence of words, ignoring whitespace differences."""

    symbol_type = np.uint32
    hashes = staticmethod(word_hashes)

    def split(self, content: Column) -> Column:
        return split_words(content.cast("string"))

    def piece(self, units: Column, start: Column, length: Column) -> Column:
        return F.array_join(F.slice(units, start + 1, length), " ").cast("binary")

    def alphabet(self) -> Symbolizer:
        """Return an encoder that maps each distinct word to an ID that is stable across blocks.

        IDs are assigned in shuffled order within each block. In order of appearance, consecutive
        new words would form an ascending run, and induced sorting takes one step per symbol of
        such a run.
        """
        word_to_id, rng = {}, np.random.default_rng(0)

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = TokenizedBlock(texts)
            order = rng.permutation(len(words.spellings))
            unique_words = (
                words.spellings.view(pa.large_binary()).take(order).to_pylist()
            )
            symbol_ids = np.empty(len(order), self.symbol_type)
            symbol_ids[order] = [
                word_to_id.setdefault(w, len(word_to_id)) for w in unique_words
            ]
            return symbol_ids[words.ids], words.firsts

        return encode


Unit = ByteUnit | WordUnit
