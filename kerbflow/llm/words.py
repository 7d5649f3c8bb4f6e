"""Vectorised tokenization of text batches into 64-bit hashes of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbflow.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_value_counts,
)

SPACE = 0x20

_LOWER_CASE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in _LOWER_CASE
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in _LOWER_CASE
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this many bytes use a vectorised hash, 8 bytes per step; the rest are hashed singly.
_USUAL_BYTES = 48


class Words(NamedTuple):
    """Word spans in ``data``. Text i has the words from ``offsets[i]`` up to ``offsets[i+1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the hashes of each text's words, in order."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        starts, remaining = self.starts, self.lengths

        def read_block() -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

        hashes = mix64(remaining.astype(np.uint64) * GOLDEN_RATIO_64 ^ read_block())
        pending = np.arange(len(starts))
        for _ in range(8, _USUAL_BYTES, 8):
            active = np.flatnonzero(remaining > 8)
            pending, starts, remaining = (
                pending[active],
                starts[active] + 8,
                remaining[active] - 8,
            )
            hashes[pending] = mix64(hashes[pending] ^ read_block())
        for index in pending[remaining > 8]:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[index]]
            )
        return Ragged(hashes, self.offsets)


def to_utf8_buffer(
    texts: pa.Array | pa.ChunkedArray, terminator: str = ""
) -> tuple[bytes, np.ndarray]:
    """Return a buffer of the texts, each followed by ``terminator``, and offsets. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    separator = pa.scalar(terminator, pa.large_string())
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(texts)], texts), separator
    )
    data = joined[0].as_buffer().to_pybytes() + terminator.encode()
    return data, sizes_to_offsets(
        pc.binary_length(texts).to_numpy() + len(terminator.encode())
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercasing A-Z."""
    return _tokenize(texts, _WHITESPACE_TO_SPACE)


def tokenize_search_terms(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and punctuation, lowercasing A-Z."""
    return _tokenize(texts, _PUNCTUATION_TO_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split into lowercase runs of Unicode letters, marks and digits."""
    return tokenize_search_terms(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )


def shingle_sets(words: Words, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-gram hashes. A shorter text is one shingle."""
    hashes = words.hashes()
    padding = width - 1
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], padding), 0)
    n_windows = max(len(padded) - padding, 0)
    window_hashes = padded[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[shift : shift + n_windows]
    sizes = np.maximum(hashes.sizes - padding, np.minimum(hashes.sizes, 1))
    starts = hashes.offsets[:-1] + padding * np.arange(hashes.n_rows)
    return row_value_counts(
        Ragged(
            mix64(window_hashes[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)
        )
    )[0]


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    data, offsets = to_utf8_buffer(texts, " ")
    data = data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
