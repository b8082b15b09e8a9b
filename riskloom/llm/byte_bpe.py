"""Vectorized byte-level BPE on padded matrices. Each iteration merges one pair per piece.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    VectorizedHashTable,
    lengths_to_offsets,
    pack_rows,
    pack_pair_keys,
    concat_ranges,
    unpack_rows,
)
from riskloom.llm.documents import doc_id
from riskloom.llm.pretokenizer import Pretokenizer, compile_pretokenizer
from riskloom.llm.tasks import (
    WordCache,
    map_texts,
    cache_per_worker,
    split_batches_by_size,
)
from riskloom.llm.vocabulary import read_ranked_tokens

# The cost per row is quadratic in the matrix width, so longer pieces are merged with a heap.
BUCKET_WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
# Sentinel used both to pad rows of ids and as the rank of pairs that cannot be merged.
_NO_RANK = 2**31 - 1


def encode_documents(
    docs: DataFrame, ranks_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each full text with a ``.tiktoken`` rank file, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Special token strings are treated as ordinary text. Null and empty texts produce no ids.
    ``round_trip`` adds the ``decoded`` column of ``decode_documents`` without a second Python worker per task.
    """
    tokens = read_ranked_tokens(ranks_path)
    pretokenizer = compile_pretokenizer()
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: MatrixEncoder(tokens, pretokenizer)
    )

    def encode(texts: pa.Array) -> dict:
        ids, offsets = get_encoder().encode(texts)
        columns = {"n_tokens": np.diff(offsets), "token_ids": pack_rows(ids, offsets)}
        if round_trip:
            columns["decoded"] = _decode(columns["token_ids"], get_encoder().tokens)
        return columns

    return map_texts(
        docs,
        encode,
        "n_tokens long, token_ids binary" + (", decoded binary" if round_trip else ""),
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    The bytes may be invalid UTF-8 if the ids were truncated. Null ``token_ids`` are treated as empty.
    An out-of-vocabulary id raises an error.
    """
    tokens = pa.array(read_ranked_tokens(ranks_path), pa.binary())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "token_ids"):
            yield batch.append_column("decoded", _decode(batch["token_ids"], tokens))

    token_ids_df = encoded_df.select(
        doc_id(), F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return token_ids_df.mapInArrow(
        decode, "doc_id long, token_ids binary, decoded binary"
    )


def _decode(token_ids: pa.BinaryArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids, offsets = unpack_rows(token_ids, "<u4")
    data, token_offsets = unpack_rows(tokens.take(ids))
    return pack_rows(data, token_offsets[offsets])


class MatrixEncoder:
    """Batch BPE encoder. A pair's rank is the id of the token formed by concatenating its bytes."""

    def __init__(self, tokens: list[bytes], pretokenizer: Pretokenizer):
        self.tokens = pa.array(tokens, pa.binary())
        self._pretokenizer = pretokenizer
        self._ids = vocab = {token: rank for rank, token in enumerate(tokens) if token}
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in vocab.items()
            for pos in range(1, len(token))
        )
        merges = [
            (vocab[left], vocab[right], rank)
            for left, right, rank in splits
            if left in vocab and right in vocab
        ]
        left_ids, right_ids, ranks = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = VectorizedHashTable(
            pack_pair_keys(left_ids, right_ids), ranks, _NO_RANK
        )
        self._memo = WordCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flat token ids and per-text offsets."""
        pieces, offsets = self._pretokenizer.split(texts)
        ids, piece_offsets = unpack_rows(self._memo(pieces), "<u4")
        return ids, piece_offsets[offsets]

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = unpack_rows(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Write each piece's ids starting at its byte offset. Unused slots remain padding.
        ids = np.full(len(data), _NO_RANK, "<i4")
        ids[starts] = pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        is_multi_token = ids[starts] == _NO_RANK
        buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            rows = np.flatnonzero(is_multi_token & (buckets == bucket))
            positions = concat_ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
            matrix[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_matrix(matrix)[valid_mask]
        for row in np.flatnonzero(is_multi_token & (buckets == len(BUCKET_WIDTHS))):
            merged_ids = self._merge_long_piece(pieces[row].as_py())
            ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids
        is_token = ids != _NO_RANK
        return pack_rows(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(pack_pair_keys(left, right).ravel()).reshape(left.shape)

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row until none remain. Each iteration drops finished rows and one column."""
        result = np.full_like(ids, _NO_RANK)
        source_rows = np.arange(len(ids))
        # A trailing padding column gives the last id a right neighbour and, via index -1, the first a left one.
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=_NO_RANK)
        ranks = self._rank(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            width, pos = ids.shape[1], ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(ids)), pos]
            active = merged_ids != _NO_RANK
            result[source_rows[~active], : width - 1] = ids[~active, :-1]

            keep_mask = active[:, None] & (np.arange(width) != pos[:, None] + 1)
            ids = ids[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)
            source_rows = source_rows[active]
            pos = pos[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(ids))
            ids[rows, pos] = merged_ids
            ranks[rows, pos] = self._rank(merged_ids, ids[rows, pos + 1])
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], merged_ids)
        return result

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Apply the same merges as ``_merge_matrix``, in the same order, using a heap in O(n log n) time."""
        start_to_end = {start: start + 1 for start in range(len(piece))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in end_to_start and boundary in start_to_end:
                start = end_to_start[boundary]
                end = start_to_end[boundary]
                if (rank := self._ids.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if start_to_end.get(boundary := start_to_end.get(start)) == end:
                del start_to_end[boundary], end_to_start[boundary]
                start_to_end[start], end_to_start[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ids[piece[start:end]] for start, end in start_to_end.items()]
