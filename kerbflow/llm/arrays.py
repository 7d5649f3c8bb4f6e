"""NumPy helpers for the rows that one task holds."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFILTER_BITS = 20


class Ragged(NamedTuple):
    """Rows of different lengths, end to end: row i is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def n_rows(self) -> int:
        """The number of rows, empty ones included."""
        return len(self.offsets) - 1

    def row(self, number: int) -> np.ndarray:
        """One row's values."""
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def at(self, places: np.ndarray) -> "Ragged":
        """The same rows with only the values at some rising places."""
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Some rows, in the given order."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        """Rows of 64-bit values as ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each row starts, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - offsets[:-1], sizes)
    numbers += np.arange(offsets[-1])
    return numbers


def make_row_copier(rows: Ragged) -> Callable[[np.ndarray], Ragged]:
    """``rows.take``, but copying each row as one block of bytes."""
    kind = rows.values.dtype
    buffers = [
        None,
        pa.py_buffer(rows.offsets * kind.itemsize),
        pa.py_buffer(rows.values),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), rows.n_rows, buffers)

    def take(numbers: np.ndarray) -> Ragged:
        _, offsets, data = blocks.take(numbers).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(numbers) + 1) // kind.itemsize
        return Ragged(np.frombuffer(data, kind, offsets[-1]), offsets)

    return take


def run_starts(rows: Ragged) -> np.ndarray:
    """The places of the values that open a row or differ from the value before."""
    opens = np.ones(len(rows.values) + 1, bool)
    opens[1:-1] = rows.values[1:] != rows.values[:-1]
    opens[rows.offsets] = True
    return np.flatnonzero(opens[:-1])


def row_value_counts(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Each row's distinct values in rising order, and how often the row holds each."""
    ordered = Ragged(rows.values.copy(), rows.offsets)
    for start, end in pairwise(rows.offsets.tolist()):
        ordered.values[start:end].sort()
    firsts = run_starts(ordered)
    return ordered.at(firsts), np.diff(firsts, append=len(rows.values))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key among sorted keys, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.searchsorted(keys[:-1], wanted)
    return np.where(keys[places] == wanted, values[places], 0)


def build_hash_prefilter(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the places of all of these 64-bit hashes, and of a few others."""
    passes = np.zeros(1 << _PREFILTER_BITS, bool)
    passes[hashes >> (64 - _PREFILTER_BITS)] = True
    return lambda tried: np.flatnonzero(
        passes.take((tried >> (64 - _PREFILTER_BITS)).view(np.int64))
    )


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers, compressed byte plane by byte plane so that leading zeros cost nothing."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that were given to ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()
