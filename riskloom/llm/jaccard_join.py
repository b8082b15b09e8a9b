"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

The method follows Bouros et al., "Spatio-textual similarity joins" (2012): sets with the same
prefix and size form a group, pairs of groups are filtered, and only the members of the remaining
pairs are verified. Here identical sets are deduplicated first, and each is assigned to a bucket
(the ``home`` column). Spark pairs buckets by their groups' prefixes and splits them into blocks of
bounded size. A task filters, expands and verifies candidates within a tile (a pair of blocks), so
candidate pairs are never materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import flatten, concat_ranges
from riskloom.llm.documents import (
    NULL_ID_SENTINEL,
    ROW_KEY_TYPE,
    materialize_with_shuffle_cleanup,
)
from riskloom.llm.shingle_profiles import SimilarityConfig, build_shingle_profiles
from riskloom.llm.tasks import BATCH_BYTES
from riskloom.operators.components import connected_components
from riskloom.operators.skew import join_aggregate

BLOCK_SETS = 512
# A set with more shingles than this counts as proportionally more sets when sizing blocks.
_SHINGLES_PER_SET = 1024
_MAX_WORDS_PER_BATCH = 2**18
_EDGE_SCHEMA = f"one {ROW_KEY_TYPE}, other {ROW_KEY_TYPE}"


@dataclass(frozen=True)
class JaccardJoin:
    """Finds near-duplicates in a DataFrame with ``doc_id`` and ``text`` columns.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than
    the shingle size forms one shingle. A null or blank text has an empty set and matches nothing. Every
    row is compared using its own text, even if its id is null or duplicated. The similarity threshold
    is inclusive. Shingles are compared by their 64-bit hashes.
    """

    similarity: SimilarityConfig
    block_sets: int
    profiles: DataFrame
    # Distinct candidate sets. ``node`` identifies each set by its minimum row key.
    sets: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_sets: int = BLOCK_SETS,
        chunk_bytes: int = BATCH_BYTES,
    ) -> "JaccardJoin":
        """Build shingle profiles for all texts. ``block_sets`` and ``chunk_bytes`` affect task size, not results."""
        profiles_df = materialize_with_shuffle_cleanup(
            build_shingle_profiles(docs, similarity, chunk_bytes)
        )
        rows_by_set = profiles_df.filter(F.isnotnull("candidate.home")).groupBy(
            "set_key", "size"
        )
        sets_df = rows_by_set.agg(
            F.min("row_key").alias("node"),
            F.count("*").alias("n_rows"),
            F.first("candidate").alias("candidate"),
        ).select("set_key", "size", "node", "n_rows", "candidate.*")
        return cls(
            similarity,
            block_sets,
            profiles_df,
            materialize_with_shuffle_cleanup(sets_df),
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the minimum id among rows with the same set."""
        joined_df = self.profiles.join(
            self.sets.select("set_key", "node"), "set_key", "left"
        )
        return joined_df.select(
            "doc_id",
            _doc_id_from_key(F.coalesce("node", "row_key")).alias("representative_id"),
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets by representative id: ``doc_id``, ``other_id``, ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids that.
        """

        def emit_pairs(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
        ) -> pa.Table:
            return pa.table(
                {
                    "one": tile["node"].take(left),
                    "other": tile["node"].take(right),
                    "jaccard": jaccard,
                }
            )

        bucket_pairs_df = self._routes(self.sets, self._homes(self.sets))
        pairs_df = self._compare(
            self.sets,
            bucket_pairs_df,
            _all_partner_blocks(),
            emit_pairs,
            f"{_EDGE_SCHEMA}, jaccard double",
        )
        return pairs_df.select(
            _doc_id_from_key(F.col("one")).alias("doc_id"),
            _doc_id_from_key(F.col("other")).alias("other_id"),
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches, including duplicates.

        This runs the same comparisons as ``links``, but each tile emits counts instead of pairs.
        """

        def count_matches(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            match_counts = np.zeros(len(tile), np.int64)
            np.add.at(
                match_counts,
                np.append(left, right),
                tile["n_rows"].to_numpy()[np.append(right, left)],
            )
            return pa.table({"set_key": tile["set_key"], "partners": match_counts})

        bucket_pairs_df = self._routes(self.sets, self._homes(self.sets))
        counts_df = self._compare(
            self.sets,
            bucket_pairs_df,
            _all_partner_blocks(),
            count_matches,
            "set_key binary, partners long",
        )
        counts_df = counts_df.union(self.sets.select("set_key", F.col("n_rows") - 1))
        totals_df = counts_df.groupBy("set_key").agg(F.sum("partners").alias("n_links"))
        return (
            join_aggregate(self.profiles, totals_df, "set_key")
            .select("doc_id", "n_links")
            .fillna(0, ["n_links"])
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``row_key``.

        ``component_id`` is the minimum id in the row's connected component, or null if all its ids are
        null. ``is_first`` marks the one row key of each component that has this id.
        """
        buckets_df = self._homes(self.sets)
        components_df = connected_components(
            self._forest(
                self.sets,
                self._routes(self.sets, buckets_df),
                _spanning_partner_blocks(),
            )
        )
        large_buckets_df = buckets_df.filter("n_blocks > 1")
        if not large_buckets_df.isEmpty():
            extra_edges_df = self._remaining_forest(
                self.sets.join(large_buckets_df, "home", "left_semi"), components_df
            )
            components_df = connected_components(extra_edges_df.union(components_df))
        roots_df = self.sets.join(components_df, "node", "left").select(
            "set_key", F.coalesce("component", "node").alias("root")
        )
        root = F.coalesce("root", "row_key")
        return self.profiles.join(roots_df, "set_key", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            _doc_id_from_key(root).alias("component_id"),
            (root == F.col("row_key")).alias("is_first"),
            "row_key",
        )

    def _remaining_forest(
        self, sets_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Compare all blocks of the large buckets, except those already known to be connected.

        The first pass usually connects a near-duplicate cluster. Each large cluster then moves to its own
        bucket, which is not compared with itself. This keeps the work linear in the cluster size.
        """
        sets_df = sets_df.join(components_df, "node", "left").withColumn(
            "node", F.coalesce("component", "node")
        )
        large_clusters_df = (
            sets_df.groupBy("home", "node")
            .count()
            .filter(F.col("count") > self.block_sets // 8)
        )
        cluster = F.when(F.isnotnull("count"), F.col("node"))
        rebucketed_df = join_aggregate(sets_df, large_clusters_df, ["home", "node"])
        rebucketed_df = materialize_with_shuffle_cleanup(
            rebucketed_df.withColumns(
                {"family": cluster, "home": F.xxhash64("home", cluster)}
            )
        )
        return self._forest(
            rebucketed_df,
            self._routes(rebucketed_df, self._homes(rebucketed_df), F.col("family")),
            _all_partner_blocks(),
        )

    def _homes(self, sets_df: DataFrame) -> DataFrame:
        weight = F.sum(F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1)))
        return materialize_with_shuffle_cleanup(
            sets_df.groupBy("home").agg(
                F.ceil(weight / self.block_sets).alias("n_blocks")
            )
        )

    def _routes(
        self, sets_df: DataFrame, buckets_df: DataFrame, cluster: Column | None = None
    ) -> DataFrame:
        """Return the bucket pairs (``home``, ``partner``) whose groups may match, including self-pairs."""
        cluster = (F.lit(None) if cluster is None else cluster).alias("family")
        groups_df = sets_df.select("home", cluster, "size", "n_indexed", "prefix")
        postings = groups_df.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        postings = postings.groupBy(
            "shingle",
            "home",
            "family",
            (F.col("place") < F.col("n_indexed")).alias("indexed"),
        )
        postings = postings.agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        candidates_df = (
            postings.alias("larger")
            .join(postings.alias("smaller"), "shingle")
            .filter(f"""smaller.indexed AND smaller.least <= larger.most
            AND {denominator} * smaller.most >= {numerator} * larger.least
            AND (larger.family = smaller.family) IS NOT TRUE""")
        )
        symmetric_pairs_expr = "stack(2, larger.home, smaller.home, smaller.home, larger.home) AS (home, partner)"
        bucket_pairs_df = candidates_df.selectExpr(symmetric_pairs_expr).distinct()
        return bucket_pairs_df.join(
            buckets_df.toDF("partner", "partner_blocks"), "partner"
        ).join(buckets_df, "home")

    def _forest(
        self, sets_df: DataFrame, bucket_pairs_df: DataFrame, partner_blocks: Column
    ) -> DataFrame:
        """Return a spanning forest of each tile's similar pairs, with at most one edge per set and tile."""

        def emit_spanning_edges(
            tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            roots = _label_connected_components(len(tile), left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(tile)))
            return pa.table(
                {
                    "one": tile["node"].take(roots[non_roots]),
                    "other": tile["node"].take(non_roots),
                }
            )

        return self._compare(
            sets_df, bucket_pairs_df, partner_blocks, emit_spanning_edges, _EDGE_SCHEMA
        )

    def _compare(
        self,
        sets_df: DataFrame,
        bucket_pairs_df: DataFrame,
        partner_blocks: Column,
        build_output: Callable,
        schema: str,
    ) -> DataFrame:
        """Compare each block with its ``partner_blocks`` and apply ``build_output`` to each tile's similar pairs."""
        threshold = self.similarity.threshold

        def process_tile(tile: pa.Table) -> pa.Table:
            ids, hashes = tile["node"].combine_chunks().flatten()
            tile = tile.take(np.lexsort([hashes.to_numpy(), ids.to_numpy()]))
            return build_output(tile, *_find_similar_pairs_in_tile(tile, threshold))

        assignments_df = sets_df.select("set_key", "home").join(
            materialize_with_shuffle_cleanup(bucket_pairs_df), "home"
        )
        # Join and replicate the shingles by set key to avoid skew: a hot block is spread across tasks.
        replicated_df = (
            assignments_df.join(sets_df.drop("home"), "set_key")
            .withColumn("number", F.pmod(F.xxhash64("set_key"), "n_blocks"))
            .withColumn("partner_number", F.explode(partner_blocks))
        )
        block_key = F.xxhash64("home", "number")
        partner_block_key = F.xxhash64("partner", "partner_number")
        tiles_df = replicated_df.select(
            F.least(block_key, partner_block_key).alias("first_block"),
            F.greatest(block_key, partner_block_key).alias("second_block"),
            block_key.alias("block"),
            *("set_key", "node", "n_rows", "size", "group_key", "n_indexed"),
            F.size("prefix").alias("n_prefix"),
            F.concat("prefix", "rest").alias("shingles"),
        )
        return tiles_df.groupBy("first_block", "second_block").applyInArrow(
            process_tile, schema
        )


def _doc_id_from_key(key: Column) -> Column:
    return F.nullif(key["id"], F.lit(NULL_ID_SENTINEL))


def _all_partner_blocks() -> Column:
    return F.sequence(F.lit(0), F.col("partner_blocks") - 1)


def _spanning_partner_blocks() -> Column:
    """Select partner blocks so that a linear number of tiles connects all blocks.

    Blocks of different buckets are paired round-robin. Within a bucket, each block is paired with itself
    and its neighbours in a binary tree. If either side has a single block, all tiles are selected.
    """
    block_index = F.col("number")
    n_partner_blocks = F.col("partner_blocks")
    tree_indices = F.array(
        F.floor((block_index - 1) / 2),
        block_index,
        2 * block_index + 1,
        2 * block_index + 2,
    )
    same_bucket_blocks = F.filter(
        tree_indices, lambda index: index.between(0, n_partner_blocks - 1)
    )
    round_robin = F.sequence(
        block_index % n_partner_blocks, n_partner_blocks - 1, "n_blocks"
    )
    return F.when(F.col("home") == F.col("partner"), same_bucket_blocks).otherwise(
        round_robin
    )


def _find_similar_pairs_in_tile(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of each pair in the tile that meets the threshold.

    If the tile has two different blocks, only cross-block pairs are considered.
    """
    sizes, n_prefix, n_indexed, block = (
        tile[name].to_numpy() for name in ("size", "n_prefix", "n_indexed", "block")
    )
    shingles, offsets = flatten(tile["shingles"].combine_chunks())
    codes = shingles.dictionary_encode().indices.to_numpy()
    starts = offsets[:-1]
    groups = tile["group_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    first_rows = np.unique(groups, return_index=True)[1]
    numerator, denominator = threshold.as_integer_ratio()

    size = sizes[first_rows]
    group_candidates = (size <= size[:, None]) & (
        denominator * size >= numerator * size[:, None]
    )
    probe_prefixes, index_prefixes = (
        _build_bitsets(codes, starts[first_rows], lengths[first_rows])
        for lengths in (n_prefix, n_indexed)
    )
    larger, smaller = np.nonzero(group_candidates)
    group_candidates[larger, smaller] = (
        _compute_intersection_sizes(probe_prefixes, larger, index_prefixes, smaller) > 0
    )

    candidates = np.triu((group_candidates | group_candidates.T)[groups][:, groups], 1)
    if tile["first_block"][0] != tile["second_block"][0]:
        candidates &= block != block[:, None]
    left, right = np.nonzero(candidates)
    bitsets = _build_bitsets(codes, starts, np.diff(offsets))
    intersection_sizes = _compute_intersection_sizes(bitsets, left, bitsets, right)
    union_sizes = sizes[left] + sizes[right] - intersection_sizes
    is_similar = denominator * intersection_sizes >= numerator * union_sizes
    return (
        left[is_similar],
        right[is_similar],
        intersection_sizes[is_similar] / union_sizes[is_similar],
    )


def _build_bitsets(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a bitset (a row of 64-bit words) for each slice of ``codes``. Codes in a slice must be distinct."""
    width = int(codes.max()) // 64 + 1
    words, bits = np.divmod(codes[concat_ranges(starts, lengths)], 64)
    bitsets = np.zeros(len(starts) * width, np.uint64)
    np.add.at(
        bitsets,
        np.repeat(np.arange(len(starts)) * width, lengths) + words,
        np.uint64(1) << bits.astype(np.uint64),
    )
    return bitsets.reshape(-1, width)


def _compute_intersection_sizes(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left_rows), np.int64)
    batch_size = _MAX_WORDS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(counts), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[left_rows[batch]] & right[right_rows[batch]]
        ).sum(axis=1)
    return counts


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
