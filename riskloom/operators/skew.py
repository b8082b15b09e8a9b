"""Window and join helpers that stay parallel under data skew.

A window processes each group in a single task. ``Ordering`` samples the group sizes first and uses
a plain window if none is skewed. Otherwise it range-partitions the skewed groups into slices, runs
the window per slice and carries each slice's totals forward into later slices. Sampling only
determines the slice boundaries: any boundaries give the same, exact result.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskloom.functions.barrier import evaluate_once
from riskloom.functions.json_text import UTC_TIMESTAMP_OPTIONS

SALT_COLUMN = "_share"
SLICE_ROWS_SETTING = "spark.riskloom.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
# Caps the slice count to bound the broadcast size. At the cap, slices grow beyond the configured row limit.
MAX_SLICES = 32_768
# More random keys than this hit nearly every row group, so an IN filter would not skip any data.
MAX_LISTED_KEYS = 500
MAX_LOOKUP_BYTES = 96 * 2**20
# Per-row memory overhead of a broadcast table, excluding string data.
_LOOKUP_ROW_BYTES = 80
_SAMPLES_PER_OVERSIZED_GROUP = 32
_SAMPLES_PER_BOUNDARY = 8
_SLICES_PER_CORE = 8
# Salt buckets are smaller than a slice because several may hash to the same task.
_SALTS_PER_SLICE = 8
# Maximum number of 64-bit words in the ``split_by_key_hashes`` bitmap.
_BITMAP_WORDS = 2**19
_SEED = 17
_GLOBAL_GROUP_HASH = 0


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group may have in one task before it is split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _group_hash(keys: Sequence[str]) -> Column:
    # Hash collisions are harmless: they only cause a small group to be treated as skewed.
    return F.xxhash64(*keys) if keys else F.lit(_GLOBAL_GROUP_HASH).cast("long")


def is_in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row belongs to one of the groups found by ``find_skewed_groups``."""
    return _group_hash(keys).isin(*hashes)


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Use a small sample to find groups above the slice row limit, and return their estimated sizes by key hash."""
    max_rows = get_max_slice_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_OVERSIZED_GROUP / max_rows)
    group_sizes = (
        rows.sample(fraction, _SEED)
        .groupBy(_group_hash(keys))
        .agg((F.count("*") / fraction).alias("size"))
    )
    return dict(
        group_sizes.filter(F.col("size") > max_rows)
        .orderBy(F.desc("size"))
        .limit(MAX_SLICES)
        .collect()
    )


def salt_skewed_join(
    rows: DataFrame, key: str, lookup: DataFrame, lookup_key: str
) -> tuple[DataFrame, DataFrame]:
    """If any key is skewed, add ``SALT_COLUMN`` to both sides of a join for use as an extra join key.

    Rows with a skewed key are spread over salts starting at 1, and the lookup row is replicated for
    each salt. All other keys get salt 0, so a window after the join still needs no shuffle.
    """
    if not (group_sizes := find_skewed_groups(rows, [key])):
        return rows, lookup
    num_salts = int(
        _SALTS_PER_SLICE
        * max(group_sizes.values())
        / get_max_slice_rows(rows.sparkSession)
    )
    salt = F.when(
        is_in_groups([key], group_sizes), F.spark_partition_id() % num_salts + 1
    ).otherwise(0)
    max_salt = F.when(is_in_groups([lookup_key], group_sizes), num_salts).otherwise(0)
    return rows.withColumn(SALT_COLUMN, salt), lookup.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
    )


def get_salt_columns(rows: DataFrame) -> list[str]:
    """Return the extra join key added by ``salt_skewed_join``, if any."""
    return [SALT_COLUMN] if SALT_COLUMN in rows.columns else []


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, keeping the join eligible for skew optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but
    an aggregate is already partitioned by its key. A null-safe join condition forces another shuffle.
    """
    key_aliases = {
        key: f"_summary_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    aliased = aggregate.filter(
        reduce(and_, map(F.isnotnull, key_aliases))
    ).withColumnsRenamed(key_aliases)
    return rows.join(
        aliased, [F.equal_null(*pair) for pair in key_aliases.items()], how
    ).drop(*key_aliases.values())


def filter_by_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value appears in ``keys``, a single-column DataFrame.

    A left outer or anti join can only broadcast its right side. Prefiltering a large table with this
    semi join lets Spark process a small batch without shuffling the table. A subsequent regular join
    on the same column can still split a hot key.
    """
    return join_aggregate(table, keys.toDF(column).distinct(), column, "left_semi")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of strings if its estimated size is at most ``MAX_LOOKUP_BYTES``."""
    size_bytes = lookup.agg(
        F.sum(F.octet_length(F.concat_ws("", *lookup.columns)) + _LOOKUP_ROW_BYTES)
    ).first()[0]
    return F.broadcast(lookup) if (size_bytes or 0) <= MAX_LOOKUP_BYTES else lookup


def split_by_key_hashes(
    table: DataFrame, column: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into possible matches on ``column`` and definite non-matches.

    ``hashes`` has one column, the ``xxhash64`` of the keys. Only a bounded-size bitmap is broadcast,
    so false positives increase with the number of keys. Callers must follow up with an exact check.
    """

    def get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)), bit_mask

    word_index, bit_mask = get_word_and_mask(F.col("hash"))
    bitmap = (
        hashes.toDF("hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = get_word_and_mask(F.xxhash64(column))
    joined = table.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return joined.filter(is_set).select(*table.columns), joined.filter(~is_set).select(
        *table.columns
    )


class KeyFilter:
    """Pushes a small batch's keys down to a scan, enabling data skipping via statistics and Bloom filters.

    The filter has no false negatives, but matches every row for a large batch, so a join must follow.
    """

    def __init__(self, keys: DataFrame):
        key_values = [
            key for (key,) in keys.dropna().limit(MAX_LISTED_KEYS + 1).collect()
        ]
        self._keys = (
            sorted(set(key_values)) if len(key_values) <= MAX_LISTED_KEYS else None
        )

    def admits(self, column: str) -> Column:
        return F.lit(True) if self._keys is None else F.col(column).isin(self._keys)


def lookup_by_keys(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Like ``filter_by_keys``, with predicate pushdown for small key sets. The keys are read twice."""
    return filter_by_keys(table.filter(KeyFilter(keys).admits(column)), column, keys)


def filter_new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique key is not yet in ``existing``, which may be much larger.

    Keys mostly increase over time, so filtering on the incoming key range lets the scan skip older files.
    """
    in_range = existing.filter(
        F.col(key).between(rows.agg(F.min(key)).scalar(), rows.agg(F.max(key)).scalar())
    )
    return rows.join(
        in_range.select(key).join(rows, key, "left_semi"), key, "left_anti"
    )


@dataclass(frozen=True)
class Ordering:
    """A skew-aware window partitioned by ``keys`` and ascending by ``order``, which must be unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Key hashes of the groups to split, and the slice boundaries in ascending order.
    groups: tuple[int, ...] = ()
    cuts: tuple[dict, ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Choose slice boundaries by sampling ``rows``, which may be a cheaper input with the same distribution.

        Without keys, the whole table is a single group and is always split.
        """
        if not keys:
            return cls.of_whole_table(rows, order, rows.count())
        return cls.cutting(find_skewed_groups(rows, keys), rows, keys, order)

    @classmethod
    def of_whole_table(
        cls, rows: DataFrame, order: Sequence[str], row_count: int
    ) -> "Ordering":
        return cls.cutting({_GLOBAL_GROUP_HASH: row_count}, rows, [], order)

    @classmethod
    def cutting(
        cls,
        group_sizes: Mapping[int, float],
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
    ) -> "Ordering":
        """Like ``of``, but use precomputed group sizes from ``find_skewed_groups``."""
        spark = rows.sparkSession
        total_rows = int(sum(group_sizes.values()))
        if not total_rows:
            return cls(tuple(keys), tuple(order))

        ordering = cls(tuple(keys), tuple(order), tuple(group_sizes))
        min_slices = _SLICES_PER_CORE * spark.sparkContext.defaultParallelism
        sample_size = _SAMPLES_PER_BOUNDARY * min(
            MAX_SLICES, max(min_slices, total_rows // get_max_slice_rows(spark))
        )
        sample = (
            rows.sample(min(1.0, sample_size / total_rows), _SEED + 1)
            .select(ordering._position().alias("at"))
            .dropna()
        )
        sorted_sample = F.sort_array(F.collect_list("at"))
        boundaries = F.filter(
            sorted_sample,
            lambda _, i: i % _SAMPLES_PER_BOUNDARY == _SAMPLES_PER_BOUNDARY - 1,
        )
        # Serialize to JSON so that boundaries of any column type can be embedded in a query plan as literals.
        boundaries_json = (
            sample.limit(2 * sample_size)
            .agg(F.to_json(boundaries, UTC_TIMESTAMP_OPTIONS))
            .first()[0]
        )
        return replace(ordering, cuts=tuple(json.loads(boundaries_json)))

    @property
    def is_cut(self) -> bool:
        return bool(self.groups)

    def _position(self) -> Column:
        sort_key = F.struct(_group_hash(self.keys).alias("_group"), *self.order)
        return F.when(is_in_groups(self.keys, self.groups), sort_key)

    def with_slice(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a slice id that is non-decreasing in each group's sort order, or null if the group is not split."""
        if not self.is_cut:
            return rows.withColumn(output_col, F.lit(None).cast("int"))
        rows = rows.withColumns({"_position": self._position(), output_col: F.lit(0)})
        sort_key = F.col("_position")
        slice_id = F.col(output_col)
        boundaries_type = ArrayType(rows.schema["_position"].dataType)

        # Binary search over the boundaries; each step determines one more bit of the slice id.
        for step in (2**bit for bit in reversed(range(len(self.cuts).bit_length()))):
            midpoints = F.from_json(
                F.lit(json.dumps(self.cuts[step - 1 :: 2 * step])), boundaries_type
            )
            rows = rows.withColumn(
                output_col,
                2 * slice_id
                + F.when(F.get(midpoints, slice_id) <= sort_key, 1).otherwise(0),
            )
        return rows.withColumn(
            output_col, evaluate_once(F.when(sort_key.isNotNull(), slice_id))
        ).drop("_position")

    def rows_at(self, rows: DataFrame, positions: Sequence[int]) -> DataFrame:
        """Return the rows at the given zero-based positions of a whole-table ordering, with a ``position`` column.

        All slices are counted, but only those containing a requested row are sorted.
        """
        sliced = self.with_slice(rows, "_slice")
        slice_offsets, start = {}, 0
        for slice_id, size in sorted(sliced.groupBy("_slice").count().collect()):
            if any(start <= position < start + size for position in positions):
                slice_offsets[slice_id] = start
            start += size
        slice_offset = F.coalesce(
            *(
                F.when(F.col("_slice") == n, offset)
                for n, offset in slice_offsets.items()
            )
        )
        index_in_slice = (
            F.row_number().over(Window.partitionBy("_slice").orderBy(*self.order)) - 1
        )
        indexed = sliced.filter(slice_offset.isNotNull()).withColumn(
            "position", slice_offset.cast("long") + index_in_slice
        )
        return indexed.filter(F.col("position").isin(*positions)).drop("_slice")

    def running(
        self,
        rows: DataFrame,
        total: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running totals and previous-value columns. The input is read twice if any group is split.

        ``total`` maps each output column to a non-null expression, summed up to and including the current row.
        ``previous`` maps each output column to an expression whose last non-null value before the row is taken.
        """
        total, previous = total or {}, previous or {}
        if not self.is_cut:
            return rows.withColumns(
                _build_running_columns(self.keys, self.order, total, previous)
            )

        sliced = self.with_slice(rows, "_slice")
        partition_cols = (*self.keys, "_slice")
        sort_key = F.struct(*self.order)
        slice_aggregates = (
            sliced.filter(F.col("_slice").isNotNull())
            .groupBy(*partition_cols)
            .agg(
                *(F.sum(value).alias(name) for name, value in total.items()),
                *(
                    F.max_by(v, F.when(v.isNotNull(), sort_key)).alias(name)
                    for name, v in previous.items()
                ),
            )
        )
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_by_slice = slice_aggregates.select(
            F.struct(*partition_cols).alias("_part"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in total),
                *(
                    F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                    for name in previous
                ),
            ).alias("_carried"),
        )
        carryover = F.col("_carried")
        return (
            # Lead with a hash: Spark sorts faster when the first sort column distinguishes rows, unlike a hot key.
            sliced.withColumn("_lead", F.xxhash64(*partition_cols))
            .withColumns(
                _build_running_columns(
                    ("_lead", *partition_cols), self.order, total, previous
                )
            )
            .join(
                F.broadcast(carryover_by_slice),
                F.struct(*partition_cols) == F.col("_part"),
                "left",
            )
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(carryover[name], F.lit(0))
                    for name in total
                }
                | {name: F.coalesce(name, carryover[name]) for name in previous}
            )
            .drop("_slice", "_lead", "_part", "_carried")
        )


def _build_running_columns(
    keys: Sequence[str],
    order: Sequence[str],
    total: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.sum(value).over(cumulative_window) for name, value in total.items()
    } | {
        name: F.last(value, ignorenulls=True).over(preceding_window)
        for name, value in previous.items()
    }
