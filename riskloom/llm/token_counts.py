"""Exact token counting without generating token ids.

The tokenizer is compiled into two deterministic transducers. The first, in ``pretokenizer``, finds
piece boundaries by composing the state maps of all chunks in a batch with a parallel prefix scan.
The second consumes a piece's bytes, and each transition emits the number of tokens that byte
finalizes. It resets to its initial state at every piece boundary, so after the scan each piece can
be processed independently.
"""

import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import flatten, row_sums
from riskloom.llm.pretokenizer import compile_pretokenizer
from riskloom.llm.tasks import WordCache, map_texts, cache_per_worker

MAX_TRANSITIONS = 600_000
_NO_MERGE = 2**31


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, using a byte-level BPE ``.json`` file.

    No BOS or EOS token is added. Each occurrence of an added token in a text counts as one token.
    Null and empty texts have zero counts.
    """
    merges, added_tokens = read_byte_bpe(tokenizer_path)
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_tokens, key=len, reverse=True))
    )
    pretokenizer = compile_pretokenizer()
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: WordCache(CountingTransducer(merges).count_all)
    )

    def count_batch(texts: pa.Array) -> dict:
        segments = texts
        offsets = np.arange(len(texts) + 1)
        if added_tokens:
            segments, offsets = flatten(
                pc.split_pattern_regex(texts, added_token_pattern)
            )
        pieces, piece_offsets = pretokenizer.split(segments)
        n_bpe_tokens = row_sums(
            get_counter()(pieces).to_numpy(), piece_offsets[offsets]
        )
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": n_bpe_tokens + np.diff(offsets) - 1,
        }

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")


def read_byte_bpe(path: str | Path) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Read the merges in rank order and the added tokens. Reject tokenizers the transducers do not support."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pretokenizer_spec = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = [
        spec["normalizer"],
        pretokenizer_spec.get("add_prefix_space"),
        not pretokenizer_spec.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (model["type"], pretokenizer_spec.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes visible Latin-1 bytes as themselves and the rest as consecutive code points from U+0100.
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    codepoint_to_byte = dict(enumerate(remapped_bytes, 0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(codepoint_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in added_tokens]


class CountingTransducer:
    """A deterministic transducer from bytes to BPE token counts.

    A state holds the bytes read since the last stable token boundary, one that no further input can
    change. There are too many states to enumerate, so transitions are compiled on first use, as in a
    regex engine's lazy DFA, and the transition table is cleared when it is full.
    """

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._unfinished = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._boundaries = lru_cache(max_transitions // 8)(self._merge)
        self._start_afresh()

    def _start_afresh(self) -> None:
        # Transition table: [byte][state] -> (next state, tokens emitted, tokens pending if the piece ends here).
        self._moves: list[dict[bytes, tuple[bytes, int, int]]] = [
            {} for _ in range(256)
        ]
        self._targets: dict[tuple, tuple] = {}
        self._n_transitions = 0

    def count_all(self, pieces: pa.BinaryArray) -> pa.Int64Array:
        return pa.array(
            map(self.count, pieces.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def count(self, piece: bytes) -> int:
        state, total, pending = b"", 0, 0
        for byte in piece:
            state, emitted, pending = self._moves[byte].get(state) or self._compile(
                state, byte
            )
            total += emitted
        return total + pending

    def _compile(self, state: bytes, byte: int) -> tuple[bytes, int, int]:
        """Compile and cache a transition that emits the token count up to the last stable boundary.

        For any further input, a token starts either at the end of the buffer or at a suffix that is a
        prefix of a longer token. The bytes before that point are merged independently of the rest.
        """
        buffer = state + bytes([byte])
        stable_boundaries = boundaries = self._boundaries(buffer)
        for start in range(len(buffer)):
            if stable_boundaries > 1 and buffer[start:] in self._unfinished:
                stable_boundaries &= self._boundaries(buffer[:start])
        transition = (
            buffer[stable_boundaries.bit_length() - 1 :],
            stable_boundaries.bit_count() - 1,
            (boundaries ^ stable_boundaries).bit_count(),
        )
        if self._n_transitions == self._max_transitions:
            self._start_afresh()
        self._moves[byte][state] = transition = self._targets.setdefault(
            transition, transition
        )
        self._n_transitions += 1
        return transition

    def _merge(self, text: bytes) -> int:
        """Apply BPE merges to a short text and return a bitmask of its token boundaries, including both ends."""
        parts = [text[i : i + 1] for i in range(len(text))]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), _NO_MERGE)
        boundaries = 1
        for part in reversed(parts):
            boundaries = boundaries << len(part) | 1
        return boundaries
