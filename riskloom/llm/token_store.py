"""Storage for a corpus as one stream of token ids, in grammar-compressed shards that support random access.

The folder contains Parquet files with one row per shard, and ``_manifest.json``, which is written last.
A shard holds complete documents: their ids, their token counts and a ``Grammar`` of their tokens. It
starts at ``offset`` within its partition (``part``), and the manifest records each partition's stream offset.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, pack_rows
from riskloom.llm.batch_encoding import load_tokenizer, text_encoder, word_encoder
from riskloom.llm.documents import doc_id, sanitized_text
from riskloom.llm.grammar import Grammar
from riskloom.llm.tasks import BATCH_BYTES, cache_per_worker, split_batches_by_size
from riskloom.sources.files import AnyPath, Location

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "n_terminals long, rules binary, lengths binary, sequence binary"
)
# Rows are megabytes in size, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class TokenStore:
    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._manifest = self.folder / "_manifest.json"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | Path,
        end_id: int,
        by_word: bool = False,
        shard_bytes: int = BATCH_BYTES,
    ) -> "TokenStore":
        """Encode full texts with a ``tokenizers`` file and store them in ascending ``doc_id`` order.

        ``end_id`` is appended to every document, so it is the only token of a null or empty text. Null ids
        sort first, and rows with duplicate ids are all stored, ordered by text hash. Each shard covers about
        ``shard_bytes`` of text and never splits a document. The write fails if the folder already exists.

        ``by_word`` encodes each distinct word only once. It requires a tokenizer that drops whitespace
        and never merges across whitespace or between a letter and a following full stop or comma.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        make_encoder = word_encoder if by_word else text_encoder
        get_encoder = cache_per_worker(
            self.spark, lambda: make_encoder(load_tokenizer(tokenizer_json))
        )

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            shard_offset = 0
            for batch in split_batches_by_size(batches, "text", shard_bytes):
                token_ids, offsets = get_encoder()(batch["text"])
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
                shard = {
                    "part": [partition_id],
                    "offset": [shard_offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": doc_ids,
                }
                fields = {"doc_tokens": np.diff(offsets) + 1} | Grammar.compress(
                    token_ids
                ).to_fields()
                yield pa.record_batch(
                    shard | {name: [value] for name, value in fields.items()}
                )
                shard_offset += len(token_ids)

        sort_keys = (F.col("doc_id"), F.xxhash64("text"))
        texts = (
            docs.select(doc_id(), sanitized_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        texts.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(str(self.folder))
        # This collects only one row for each task that wrote a file.
        partition_sizes = dict(self._shards().groupBy("part").sum("n_tokens").collect())
        partition_starts = accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
        self._manifest.publish_json(
            {
                "format": "re-pair/1",
                "end_id": end_id,
                "part_starts": list(partition_starts),
            }
        )
        return self

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(str(self.folder))

    def read_documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_ids`` (little-endian uint32)."""
        partition_starts = self._manifest.read_json()["part_starts"]

        def decompress_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_start in _iter_shards_with_offsets(
                batches, partition_starts
            ):
                offsets = lengths_to_offsets(np.array(shard["doc_tokens"]))
                token_ids = Grammar.from_fields(shard).expand(0, shard["n_tokens"])
                doc_columns = {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard_start + offsets[:-1],
                }
                yield pa.record_batch(
                    doc_columns
                    | {
                        "n_tokens": np.diff(offsets),
                        "token_ids": pack_rows(token_ids, offsets),
                    }
                )

        return self._shards().mapInArrow(
            decompress_shards,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read the tokens in ``[start, stop)``, returning ``start`` and ``token_ids`` for each overlapping shard.

        Other partitions are skipped using Parquet statistics, and only the requested ids are decompressed.
        """
        partition_starts = self._manifest.read_json()["part_starts"]

        def decompress_range(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_start in _iter_shards_with_offsets(
                batches, partition_starts
            ):
                local_start = max(start - shard_start, 0)
                local_stop = min(stop - shard_start, shard["n_tokens"])
                if local_start < local_stop:
                    token_ids = Grammar.from_fields(shard).expand(
                        local_start, local_stop
                    )
                    yield pa.record_batch(
                        {
                            "start": [shard_start + local_start],
                            "token_ids": [token_ids.tobytes()],
                        }
                    )

        partition_filter = F.col("part").between(
            bisect_right(partition_starts, start) - 1,
            bisect_left(partition_starts, stop) - 1,
        )
        shards = self._shards().filter(partition_filter).drop("doc_ids", "doc_tokens")
        return shards.mapInArrow(decompress_range, "start long, token_ids binary")


def _iter_shards_with_offsets(
    batches: Iterable[pa.RecordBatch], partition_starts: list[int]
) -> Iterator[tuple[dict, int]]:
    """Yield one shard at a time, with the stream offset of its first token."""
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            yield shard, partition_starts[shard["part"]] + shard["offset"]
