"""Benchmark contamination detection in training documents, using spaced seeds and built-in Spark SQL.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so it tolerates
substitutions there (Ma et al., "PatternHunter", 2002). Seeds shared by a document and a benchmark
item are only candidate matches: each is verified by comparing the surrounding tokens one by one.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.barrier import evaluate_once
from riskloom.llm.documents import doc_id, row_key, sanitized_text
from riskloom.operators.skew import join_aggregate
from riskloom.sources.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The Bloom filter has at most 2**20 rows of two longs, regardless of the benchmark size.
_BLOOM_FILTER_BITS = 20
_BLOOM_FILTER_HASHES = 3


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: wherever the substitutions occur, at least one seed still matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"The masks can miss {self.window} tokens with {self.substitutions} substitutions"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the maximum number of substitutions in ``length`` tokens that still guarantees a seed match.

        The result is capped at ``substitutions``, and is -1 if no mask fits.
        """
        seeds = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            if not all(
                any(seed.isdisjoint(mismatches) for seed in seeds)
                for mismatches in combinations(range(length), count)
            ):
                return count - 1
        return self.substitutions


def flag_contamination(
    docs: DataFrame, benchmark_df: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Flag the documents in which ``find_overlaps`` finds any benchmark text.

    Each row gets ``doc_id``, ``contaminated``, ``n_overlap_tokens``, the minimum matching ``item_id``
    and ``row_key``. Null and empty texts are never flagged, nor is any row when the benchmark is
    empty. Duplicate rows each get the same result.
    """
    covered_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    )
    overlaps_by_row = find_overlaps(docs, benchmark_df, scheme).groupBy("row_key")
    overlaps_by_row = overlaps_by_row.agg(
        F.size(covered_positions).alias("covered"), F.min("item_id").alias("item_id")
    )
    return join_aggregate(
        docs.select(doc_id(), row_key()), overlaps_by_row, "row_key"
    ).select(
        "doc_id",
        F.isnotnull("covered").alias("contaminated"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("n_overlap_tokens"),
        "item_id",
        "row_key",
    )


def find_overlaps(
    docs: DataFrame, benchmark_df: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return each verified window's ``doc_id``, ``item_id``, token range ``start`` to ``end``, and ``row_key``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Tokens are lowercased runs of letters and digits,
    so matching ignores case, punctuation and spacing. An item shorter than the window must match in full,
    with as many substitutions as the masks tolerate at its length. An item shorter than every mask is
    insufficient evidence and never matches. A span shared by several items is attributed to the minimum
    id, and an item with a null id still matches. A window appears once for each seed that found it.
    """
    item_seeds_df = _extract_seeds(
        benchmark_df.select("item_id", sanitized_text()), scheme
    )
    width = F.least("n_tokens", F.lit(scheme.window)).alias("width")
    item_seeds_df = item_seeds_df.groupBy(
        "seed", F.col("around").alias("item_around"), width
    ).agg(F.min("item_id").alias("item_id"))
    item_seeds_df = materialize(item_seeds_df)

    doc_seeds_df = _extract_seeds(
        docs.select(doc_id(), row_key(), sanitized_text()), scheme
    )
    candidates_df = _apply_bloom_filter(doc_seeds_df, item_seeds_df).join(
        item_seeds_df, "seed"
    )
    # Positions outside either text are null, which excludes any window that covers them.
    mismatches = F.zip_with(
        "around",
        "item_around",
        lambda doc_hash, item_hash: (doc_hash != item_hash).cast("int"),
    )
    max_mismatches = F.lit(
        [scheme.tolerance(length) for length in range(scheme.window + 1)]
    )[F.col("width")]

    def is_overlap(shift: Column) -> Column:
        window = F.slice("differing", shift + 1, F.col("width"))
        return F.aggregate(window, F.lit(0), lambda acc, x: acc + x) <= max_mismatches

    shifts = F.filter(F.sequence(F.lit(0), F.lit(scheme.reach)), is_overlap)
    windows_df = candidates_df.withColumn(
        "differing", evaluate_once(mismatches)
    ).withColumn("shift", F.explode(shifts))
    start = F.col("at") - scheme.reach + F.col("shift")
    return windows_df.select(
        "doc_id",
        "item_id",
        start.alias("start"),
        (start + F.col("width")).alias("end"),
        "row_key",
    )


def _extract_seeds(texts_df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return one row per token position and mask, with the ``seed`` and surrounding token hashes (``around``)."""
    tokens, pos = F.col("tokens"), F.col("at")

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = (
            tokens[pos + offset] for offset, bit in enumerate(mask) if bit == "1"
        )
        return F.when(
            pos + len(mask) <= F.size(tokens),
            F.xxhash64(F.lit(mask_index), *seed_tokens),
        )

    hashes = F.transform(
        F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(F.lower(token)),
    )
    null_hash = F.lit(None).cast("long")
    padded = F.concat(
        F.array_repeat(null_hash, scheme.reach),
        tokens,
        F.array_repeat(null_hash, scheme.window),
    )
    return (
        texts_df.withColumn("tokens", evaluate_once(hashes))
        .withColumn("padded", evaluate_once(padded))
        .select("*", F.posexplode(tokens).alias("at", "token"))
        .withColumn(
            "seed",
            F.explode(
                F.array(
                    *(
                        hash_seed(*indexed_mask)
                        for indexed_mask in enumerate(scheme.masks)
                    )
                )
            ),
        )
        .filter(F.isnotnull("seed"))
        .withColumns(
            {
                "around": F.slice("padded", pos + 1, scheme.reach + scheme.window),
                "n_tokens": F.size(tokens),
            }
        )
    )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Prefilter ``probe_df`` before any shuffle, using a blocked Bloom filter of the seeds in ``build_df``."""
    block = F.shiftrightunsigned("seed", 64 - _BLOOM_FILTER_BITS)
    bit_masks = (
        F.expr(f"shiftleft(1L, int(shiftright(seed, {6 * n}) & 63))")
        for n in range(_BLOOM_FILTER_HASHES)
    )
    bits = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_df = build_df.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("bits"))
    return probe_df.join(
        F.broadcast(bloom_df),
        (block == F.col("block")) & (bits.bitwiseAND(F.col("bits")) == bits),
        "semi",
    )
