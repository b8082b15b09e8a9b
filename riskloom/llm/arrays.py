"""Ragged arrays and hashing for code inside tasks.

A ragged array is a flat array of values and ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_STRING_BYTES = 128
_EMPTY_SLOT = -1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of a ragged array; zero for an empty row."""
    kind = np.result_type(values, np.int64)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=kind)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def unpack_rows(
    blobs: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Non-null strings or binary values as a ragged array of numbers."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of each row of a ragged array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of non-null lists, and the offsets of the lists among them."""
    return lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space, and the offsets of each text among them."""
    parts, offsets = flatten(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(filled), lengths_to_offsets(filled)[offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a bijection of unsigned 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Short ones are fed eight bytes at a time, all together."""
    data, offsets = unpack_rows(strings)
    lengths = np.diff(offsets)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])

    eight_from = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    rows = np.flatnonzero(lengths <= _SHORT_STRING_BYTES)
    at, left = offsets[rows], lengths[rows]
    while len(rows):
        hashes[rows] = mix64(
            hashes[rows] ^ (eight_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = np.flatnonzero(left > 8)
        rows = rows[longer]
        at = at[longer] + 8
        left = left[longer] - 8
    return hashes


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of non-negative 32-bit numbers."""
    return (left.astype(np.int64) << 32) | right


class VectorizedHashTable:
    """A linear-probing hash table over distinct non-negative int64 keys, read a whole array at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = (4 * len(keys) + 1).bit_length()
        homes = self._homes(keys)
        order = np.argsort(homes)
        place = np.arange(len(keys))
        # In order of home slot, each key takes its home or the slot after its predecessor's.
        slots = np.maximum.accumulate(homes[order] - place) + place
        size = max(2**self._bits, slots.max(initial=0)) + 2
        self._keys = np.full(size, _EMPTY_SLOT)
        self._values = np.full(size, missing, values.dtype)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._homes(keys)
        held = self._keys[slots]
        searching = np.flatnonzero((held != keys) & (held != _EMPTY_SLOT))
        while len(searching):
            slots[searching] += 1
            held = self._keys[slots[searching]]
            searching = searching[(held != keys[searching]) & (held != _EMPTY_SLOT)]
        return self._values[slots]
