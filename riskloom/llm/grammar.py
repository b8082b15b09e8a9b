"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 2000), with random access.

Frequent adjacent pairs are iteratively replaced with new symbols. Each iteration replaces many
pairs at once. Where two overlap, the more frequent one takes priority, as in sequential Re-Pair.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import (
    VectorizedHashTable,
    mix64,
    lengths_to_offsets,
    pack_pair_keys,
    run_offsets,
)

# Storing a rule costs as much as three symbols: its two parts and a length.
MIN_RULE_OCCURRENCES = 4
# Stop when an iteration shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A grammar where symbol ``n_terminals + i`` represents the pair ``rules[i]`` and expands to ``lengths[i]`` ids."""

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        sequence = ids.astype(np.int32)
        n_terminals = int(ids.max(initial=0)) + 1
        rules = np.empty((0, 2), np.int32)
        lengths = np.ones(n_terminals, np.int64)
        while len(sequence) >= 2 * MIN_RULE_OCCURRENCES:
            pairs, positions, rule_indices = _choose_replacements(sequence)
            sequence[positions] = len(lengths) + rule_indices
            sequence = np.delete(sequence, positions + 1)
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(positions) < MIN_GAIN * len(sequence):
                break
        return cls(n_terminals, rules, lengths[n_terminals:], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        lengths = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        if not 0 <= start <= stop <= offsets[-1]:
            raise IndexError(f"{start}:{stop} is not within {offsets[-1]} ids")
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:end]
        pos = offsets[first:end] - start
        ids = np.empty(stop - start, "<u4")
        while len(symbols):
            is_terminal = symbols < self.n_terminals
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[pos[terminals]] = symbols[terminals]
            (left, right), pos = (
                self.rules.take(symbols[nonterminals] - self.n_terminals, axis=0).T,
                pos[nonterminals],
            )
            right_pos = pos + lengths[left]
            in_range = np.concatenate([right_pos > 0, right_pos < len(ids)])
            symbols = np.concatenate([left, right])[in_range]
            pos = np.concatenate([pos, right_pos])[in_range]
        return ids

    def to_fields(self) -> dict:
        """Serialize the grammar as its terminal count and three bit-packed arrays."""
        arrays = {
            "rules": self.rules.ravel(),
            "lengths": self.lengths,
            "sequence": self.sequence,
        }
        return {"n_terminals": self.n_terminals} | {
            name: _pack_bits(values) for name, values in arrays.items()
        }

    @classmethod
    def from_fields(cls, fields: dict) -> "Grammar":
        rules, lengths, sequence = (
            _unpack_bits(fields[name]) for name in ("rules", "lengths", "sequence")
        )
        return cls(fields["n_terminals"], rules.reshape(-1, 2), lengths, sequence)


def _choose_replacements(
    sequence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one iteration's new rules, the non-overlapping positions to replace, and the rule index for each."""
    keys = pack_pair_keys(sequence[:-1], sequence[1:])
    sorted_keys = np.sort(keys)
    key_offsets = run_offsets(sorted_keys)
    counts = np.diff(key_offsets)
    frequent = np.flatnonzero(counts >= MIN_RULE_OCCURRENCES)
    candidates = sorted_keys[key_offsets[frequent]]
    # Break ties by hash. Breaking them by id would select only one pair from a run of ascending ids.
    candidates = candidates[
        np.lexsort([mix64(candidates.view(np.uint64)), counts[frequent]])
    ]
    priority = VectorizedHashTable(
        candidates, np.arange(len(candidates), dtype=np.int32), -1
    ).get(keys)

    # In a run of one symbol the pair overlaps itself, so skip every second occurrence.
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    runs = run_offsets(repeats - np.arange(len(repeats)))
    priority[
        repeats[
            (np.arange(len(repeats)) - np.repeat(runs[:-1], np.diff(runs))) % 2 == 0
        ]
    ] = -1

    padded_priority = np.pad(priority, 1, constant_values=-1)
    positions = np.flatnonzero(
        (priority > padded_priority[:-2]) & (priority > padded_priority[2:])
    )
    candidate_indices = priority[positions]
    is_selected = (
        np.bincount(candidate_indices, minlength=len(candidates))
        >= MIN_RULE_OCCURRENCES
    )
    selected_keys = candidates[is_selected]
    is_replaced = is_selected[candidate_indices]
    pairs = np.column_stack([selected_keys >> 32, selected_keys & 0xFFFFFFFF]).astype(
        np.int32
    )
    return (
        pairs,
        positions[is_replaced],
        lengths_to_offsets(is_selected)[candidate_indices[is_replaced]],
    )


def _pack_bits(values: np.ndarray) -> bytes:
    """Pack values as a four-byte little-endian count followed by their bit planes, least significant first."""
    planes = (
        np.packbits((values & (1 << bit)) > 0)
        for bit in range(int(values.max(initial=0)).bit_length())
    )
    return b"".join([len(values).to_bytes(4, "little"), *planes])


def _unpack_bits(packed: bytes) -> np.ndarray:
    count = int.from_bytes(packed[:4], "little")
    values = np.zeros(count, np.int32)
    for plane in np.frombuffer(packed, np.uint8, offset=4).reshape(
        -1, max(1, (count + 7) // 8)
    )[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=count)
    return values
