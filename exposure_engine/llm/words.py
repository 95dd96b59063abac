"""Words of Arrow text columns as integer codes, a bounded slice of rows at a time.

Tasks that look at every word of a corpus would spend their time on Python
strings. Here Arrow splits a slice of texts and encodes its words, so that
Python handles each distinct word once and numpy does the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# Odd multipliers that mix hashes of neighbouring words.
MIX_LEFT = np.uint64(0x9E3779B97F4A7C15)
MIX_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of some texts in order: ``vocabulary[code]`` is the word, ``row`` the text it stands in."""

    code: np.ndarray
    row: np.ndarray
    vocabulary: pa.Array
    per_row: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary, the same in every process."""
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def split_words(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space; null texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    encoded = lists.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        keep = code != empty
        code, row = code[keep], row[keep]
    return Words(code, row, encoded.dictionary, np.bincount(row, minlength=len(texts)))


def split_marks(texts: pa.Array) -> Words:
    """Like ``split_words``, with runs of ASCII punctuation as words of their own."""
    return split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), r"([!-/:-@\[-`{-~]+)", r" \1 "))


def follows(words: Words) -> np.ndarray:
    """For each word but the first, whether the one before stands in the same text."""
    return words.row[1:] == words.row[:-1]


def distinct_pairs(row: np.ndarray, bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, bucket) pairs, ordered."""
    both = np.unique(row.astype(np.int64) * buckets + bucket)
    return both // buckets, both % buckets
