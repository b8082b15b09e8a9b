"""Boilerplate line removal using a sharded perfect-hash index of line counts.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are identified by
a 128-bit hash, so individual lines are never shuffled or joined.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import flatten, lengths_to_offsets, row_sums, run_offsets
from riskloom.llm.documents import (
    doc_id,
    materialize_with_shuffle_cleanup,
    sanitized_text,
)
from riskloom.llm.perfect_hash import MAX_COUNT, CountShard
from riskloom.llm.tasks import cache_per_worker, split_batches_by_size
from riskloom.operators.skew import join_aggregate

KEYS_PER_SHARD = 500_000
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_KEY = 13
_SHARD_SCHEMA = (
    "shard long, level_sizes binary, bits binary, fingerprints binary, counts binary"
)


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each distinct line, stored as one row of arrays per shard.

    Lines in fewer than ``min_count`` documents (by default, unique lines) are not stored, so their
    probes fail the fingerprint check. One index supports any threshold of at least ``min_count``.
    """

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_count: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_count: int = 2, keys_per_shard: int = KEYS_PER_SHARD
    ) -> "LineIndex":
        """Build the index from all rows. Each row counts as one document, even if its id is null or duplicated."""
        counts = (
            _extract_distinct_line_keys(docs.select(doc_id(), sanitized_text()))
            .groupBy("high", "low")
            .count()
        )
        counts = materialize_with_shuffle_cleanup(
            counts.filter(F.col("count") >= min_count)
        )
        n_keys = counts.count()
        n_shards = n_keys // keys_per_shard + 1
        by_shard = counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
            "shard"
        )
        return cls(
            materialize_with_shuffle_cleanup(
                by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)
            ),
            n_shards,
            n_keys,
            min_count,
        )


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    carry: Sequence[str] = (),
    index: LineIndex | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    probes_per_task: int = 2 * KEYS_PER_SHARD,
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Returns ``doc_id``, the remaining ``text``, the ``carry`` columns, ``n_lines`` (before filtering) and
    ``n_dropped``. Counts come from ``index``, which is built from ``docs`` by default. Blank lines are
    kept. A null or empty text counts as one blank line and is returned empty. A text whose lines are
    all dropped is also returned empty.

    An index of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the texts. A larger index
    stays partitioned and the probes are shuffled to its shards. Both strategies give the same result.
    """
    index = index or LineIndex.build(docs, min(2, min_documents))
    if not max(1, index.min_count) <= min_documents <= MAX_COUNT:
        raise ValueError(
            f"The index cannot tell which lines are in {min_documents} documents"
        )
    texts = docs.select(
        doc_id(), sanitized_text(), F.struct("doc_id", *carry).alias("carried")
    )
    if index.n_keys * _BYTES_PER_KEY <= broadcast_bytes:
        cleaned = _probe_broadcast_index(texts, index, min_documents)
    else:
        cleaned = _probe_partitioned_index(texts, index, min_documents, probes_per_task)
    passthrough_cols = (F.col("carried")[name].alias(name) for name in carry)
    return cleaned.select("doc_id", "text", *passthrough_cols, "n_lines", "n_dropped")


class _LineBatch:
    """The lines of a batch of texts, with the hashes of their keys."""

    def __init__(self, texts: pa.Array):
        self.lines, self.offsets = flatten(
            pc.split_pattern(texts.cast(pa.string()), "\n")
        )
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines)).cast(pa.binary())
        digests = b"".join(
            map(xxhash.xxh3_128_digest, keys.to_numpy(zero_copy_only=False))
        )
        self.hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.has_key = pc.binary_length(keys).to_numpy() > 0

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        retained = pa.ListArray.from_arrays(
            lengths_to_offsets(~drop_mask)[self.offsets], self.lines.filter(~drop_mask)
        )
        return pc.binary_join(retained, "\n")


def _with_document_hash(texts: DataFrame) -> DataFrame:
    # Probe results identify frequent lines by key, so rows with the same "sender" hash can safely share them.
    return texts.withColumn("sender", F.xxhash64("doc_id", "text"))


def _extract_distinct_line_keys(texts: DataFrame) -> DataFrame:
    """Return one row per document and distinct line key: the document hash ``sender`` and both key hash halves."""

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            lines = _LineBatch(batch["text"])
            rows, (high, low) = (
                np.repeat(np.arange(len(batch)), np.diff(lines.offsets)),
                lines.hashes.view(np.int64).T,
            )
            keys = pa.table(
                {
                    "row": rows,
                    "sender": batch["sender"].take(rows),
                    "high": high,
                    "low": low,
                }
            )
            distinct = (
                keys.filter(lines.has_key)
                .group_by(keys.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.drop_columns("row").to_batches()

    return (
        _with_document_hash(texts)
        .select("sender", "text")
        .mapInArrow(extract_keys, "sender long, high long, low long")
    )


def _hashes(keys: pa.Table) -> np.ndarray:
    return np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(keys: pa.Table) -> pa.Table:
    shard = CountShard.build(_hashes(keys), keys["count"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": keys["shard"][0].as_py()} | shard.to_fields()]
    )


def _probe_broadcast_index(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    rows = [row.asDict() for row in index.shards.collect()]
    n_shards = index.n_shards
    get_shards = cache_per_worker(
        texts.sparkSession,
        lambda: {row["shard"]: CountShard.from_fields(row) for row in rows},
    )

    def is_frequent(hashes: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        shard_ids = hashes.view(np.int64)[:, 0] % n_shards
        counts = np.zeros(len(hashes), np.int64)
        order = np.argsort(shard_ids)
        for start, end in pairwise(run_offsets(shard_ids[order])):
            if shard := get_shards().get(shard_ids[order[start]]):
                counts[order[start:end]] = shard.probe(hashes[order[start:end]])
        return counts >= min_documents

    return _filter_lines(texts, is_frequent)


def _probe_partitioned_index(
    texts: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Filter lines against a partitioned index, replicating hot shards to mitigate skew from very common lines."""

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = CountShard.from_fields(shard.to_pylist()[0]).probe(_hashes(probes))
        return probes.select(["sender", "low"]).filter(counts >= min_documents)

    def is_frequent(hashes: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        return np.isin(
            hashes.view(np.int64)[:, 1], batch["frequent"].flatten().to_numpy()
        )

    probes = materialize_with_shuffle_cleanup(
        _extract_distinct_line_keys(texts).withColumn(
            "shard", F.pmod("high", F.lit(index.n_shards))
        )
    )
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / probes_per_task).alias("copies")
    )
    replica_counts = materialize_with_shuffle_cleanup(
        replica_counts.join(index.shards, "shard", "left_semi")
    )
    probes = probes.join(replica_counts, "shard").withColumn(
        "copy", F.pmod("sender", "copies")
    )
    replicas = replica_counts.select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        index.shards.join(replicas, "shard").groupBy("shard", "copy")
    )
    matches = cogrouped.applyInArrow(probe_shard, "sender long, low long")
    frequent_keys = matches.groupBy("sender").agg(
        F.collect_set("low").alias("frequent")
    )
    return _filter_lines(
        join_aggregate(_with_document_hash(texts), frequent_keys, "sender"), is_frequent
    )


def _filter_lines(
    texts: DataFrame, is_frequent: Callable[[np.ndarray, pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            lines = _LineBatch(batch["text"])
            drop_mask = is_frequent(lines.hashes, batch)
            columns = {
                "doc_id": batch["doc_id"],
                "text": lines.without(drop_mask),
                "carried": batch["carried"],
            }
            counts = {
                "n_lines": np.diff(lines.offsets),
                "n_dropped": row_sums(drop_mask, lines.offsets),
            }
            yield pa.record_batch(columns | counts)

    schema = texts.select("doc_id", "text", "carried").schema
    return texts.mapInArrow(
        filter_batches, schema.add("n_lines", "long").add("n_dropped", "long")
    )
