"""A compact, read-only map from 128-bit hashes to counts, built on a minimal perfect hash.

The hash function follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017): at each level, collision-free keys set their bit and colliding keys go to the next level.
A key's index is the rank of its bit (the number of set bits before it). This uses about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import mix64, lengths_to_offsets

MAX_COUNT = 2**32 - 1
_BITS_PER_KEY = 2
_FIELD_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
}


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).view(np.int64)


class PerfectHash:
    """Minimal perfect hash that maps n distinct keys (rows of two uint64 values) to the indices 0 to n - 1."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits).astype(np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, bitmaps = [], []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            slots = _hash_to_slots(keys, len(sizes), size)
            has_single_key = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            bitmaps.append(np.packbits(has_single_key, bitorder="little"))
            keys = keys[~has_single_key[slots]]
        return cls(np.array(sizes, np.int64), np.frombuffer(b"".join(bitmaps), "<u8"))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).view(np.uint64)
            found = (prefix_bits >> 63) == 1
            indices[pending[found]] = (
                self._set_before[word[found]] + np.bitwise_count(prefix_bits[found]) - 1
            )
            pending = pending[~found]
            level_start = level_start + size
        return indices


@dataclass(frozen=True)
class CountShard:
    """Map from keys to counts. The second half of each key is stored as a fingerprint to detect unknown keys."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountShard":
        perfect_hash = PerfectHash.build(keys)
        order = np.argsort(perfect_hash.index(keys))
        return cls(perfect_hash, keys[order, 1], np.minimum(counts[order], MAX_COUNT))

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's count, capped at ``MAX_COUNT``, or zero if the key is not in the shard."""
        indices = self.function.index(keys)
        counts = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(indices >= 0)
        matches = candidates[
            self.fingerprints[indices[candidates]] == keys[candidates, 1]
        ]
        counts[matches] = self.counts[indices[matches]]
        return counts

    def to_fields(self) -> dict[str, bytes]:
        arrays = (
            self.function.level_sizes,
            self.function.bits,
            self.fingerprints,
            self.counts,
        )
        return {
            name: values.astype(dtype).tobytes()
            for (name, dtype), values in zip(_FIELD_TYPES.items(), arrays)
        }

    @classmethod
    def from_fields(cls, fields: dict) -> "CountShard":
        sizes, bits, fingerprints, counts = (
            np.frombuffer(fields[name], dtype) for name, dtype in _FIELD_TYPES.items()
        )
        return cls(PerfectHash(sizes, bits), fingerprints, counts)
