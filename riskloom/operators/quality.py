"""Validation and data quality reports for raw payment history."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.barrier import evaluate_once
from riskloom.functions.clock import utc_date
from riskloom.functions.totals import count_by_value
from riskloom.operators.skew import (
    join_aggregate,
    filter_by_keys,
    find_skewed_groups,
    get_salt_columns,
    split_by_key_hashes,
    get_max_slice_rows,
)
from riskloom.schemas import CURRENCIES, TRANSACTION_COLUMNS
from riskloom.sources.scratch import materialize

# Quarantine reasons in priority order. A row gets the first one that applies.
QUARANTINE_REASONS = (
    "duplicate_transaction",
    "invalid_amount",
    "unsupported_currency",
    "unknown_account",
    "unknown_merchant",
    "malformed_record",
)
REFERENCE_REASONS = ("unknown_account", "unknown_merchant")

# Rank rows with the same id by event time, then by content, so deduplication is independent of input order.
DEDUP_ORDER = (
    "event_time",
    *(name for name in TRANSACTION_COLUMNS if name not in ("id", "event_time")),
)


def _content_violations() -> dict[str, Column]:
    return {
        "invalid_amount": F.col("amount") <= 0,
        "unsupported_currency": ~F.col("currency").isin(*CURRENCIES),
        "malformed_record": reduce(
            or_, (F.isnull(name) for name in TRANSACTION_COLUMNS)
        ),
    }


def flag_duplicates(
    transactions: DataFrame, order: Sequence[str] = DEDUP_ORDER, *, sifted: bool = False
) -> DataFrame:
    """Add ``is_duplicate``, true for all but the first row per id. Null ids are never duplicates.

    If an id has too many rows for one task, rows are first ranked within each input partition,
    and only each partition's top-ranked row per id is then ranked globally.

    With ``sifted``, id hashes are counted first as a prefilter, so only candidate duplicates are
    shuffled. This costs an extra scan of the input but pays off for wide rows.
    """
    if not sifted:
        return _flag_duplicates_with_salting(
            transactions, order, crowded=bool(find_skewed_groups(transactions, ["id"]))
        )
    # Column pruning can change what the parser recovers from a malformed line, so read every column.
    full_rows = transactions.select(evaluate_once(F.struct("*")).alias("row"))
    duplicate_hashes = materialize(
        full_rows.groupBy(F.xxhash64("row.id").alias("hash"))
        .count()
        .filter(F.col("count") > 1)
    )
    is_skewed = not duplicate_hashes.filter(
        F.col("count") > get_max_slice_rows(transactions.sparkSession)
    ).isEmpty()
    candidates, unique = split_by_key_hashes(
        transactions, "id", duplicate_hashes.select("hash")
    )
    return _flag_duplicates_with_salting(candidates, order, crowded=is_skewed).union(
        unique.withColumn("is_duplicate", F.lit(False))
    )


def _flag_duplicates_with_salting(
    transactions: DataFrame, order: Sequence[str], *, crowded: bool
) -> DataFrame:
    def is_duplicate(*extra_keys: Column | str) -> Column:
        rank = F.row_number().over(
            Window.partitionBy("id", *extra_keys).orderBy(*order)
        )
        return F.col("id").isNotNull() & (rank > 1)

    if not crowded:
        return transactions.withColumn("is_duplicate", is_duplicate())
    skip_global_rank = F.col("_beaten") | F.col("id").isNull()
    return (
        transactions.withColumn("_salt", F.spark_partition_id())
        .withColumn("_beaten", is_duplicate("_salt"))
        .withColumn(
            "is_duplicate",
            F.col("_beaten") | is_duplicate(F.when(skip_global_rank, F.col("_salt"))),
        )
        .drop("_salt", "_beaten")
    )


def join_reference_tables(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the merchant's ``risk_tier`` and the account's ``home_country``, or null if unmatched.

    Accounts are joined last so that a downstream window partitioned by account can reuse the shuffle.
    """
    merchant_tiers = merchants.select(F.col("id").alias("merchant_id"), "risk_tier")
    account_countries = accounts.select(
        F.col("id").alias("account_id"), *get_salt_columns(accounts), "home_country"
    )
    joined = transactions.join(merchant_tiers, "merchant_id", "left").join(
        account_countries, ["account_id", *get_salt_columns(accounts)], "left"
    )
    return joined.select(*transactions.columns, "risk_tier", "home_country")


def filter_references_for_batch(
    batch: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter accounts and merchants to those the batch references, reducing the shuffle for small batches."""
    return filter_by_keys(accounts, "id", batch.select("account_id")), filter_by_keys(
        merchants, "id", batch.select("merchant_id")
    )


def has_known_references() -> Column:
    """Return whether ``join_reference_tables`` matched both the account and the merchant."""
    return F.col("home_country").isNotNull() & F.col("risk_tier").isNotNull()


def assign_quarantine_reasons(
    flagged: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Replace ``is_duplicate`` with the first applicable ``quarantine_reason``, keeping the reference columns."""
    violations = _content_violations() | {
        "duplicate_transaction": F.col("is_duplicate"),
        "unknown_account": F.col("home_country").isNull(),
        "unknown_merchant": F.col("risk_tier").isNull(),
    }
    reason = F.coalesce(
        *(F.when(violations[name], name) for name in QUARANTINE_REASONS)
    )
    enriched = join_reference_tables(flagged, accounts, merchants)
    return enriched.withColumn("quarantine_reason", reason).drop("is_duplicate")


def quality_rules(
    transactions: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    *,
    sifted: bool = False,
) -> DataFrame:
    """Return every row with its ``quarantine_reason``, which is null for valid rows.

    Duplicates are flagged before validation, so later rows for an id are rejected even if the
    first is invalid. See ``flag_duplicates`` for ``sifted``.
    """
    return assign_quarantine_reasons(
        flag_duplicates(transactions, sifted=sifted), accounts, merchants
    )


def split_valid_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows with only the source columns and quarantined rows with their reasons."""
    reason = F.col("quarantine_reason")
    return (
        checked.filter(reason.isNull()).select(*TRANSACTION_COLUMNS),
        checked.filter(reason.isNotNull()).select(*TRANSACTION_COLUMNS, reason),
    )


def filter_valid_transactions(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return only the rows that pass ``quality_rules``, with ``risk_tier`` and ``home_country``.

    Spark also applies the ``rank == 1`` filter before the shuffle, so each task emits at most one
    row per id regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*DEDUP_ORDER))
    deduplicated = (
        transactions.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
    )
    well_formed = deduplicated.filter(~reduce(or_, _content_violations().values()))
    return join_reference_tables(well_formed, accounts, merchants).filter(
        has_known_references()
    )


def recheck_quarantine(
    quarantine: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Revalidate rows quarantined for an unknown reference, adding ``old_reason``, ``new_reason`` and ``released``.

    These rows have already passed deduplication, so the rest of the history is not needed.
    """
    candidates = quarantine.filter(
        F.col("quarantine_reason").isin(*REFERENCE_REASONS)
    ).select(
        *TRANSACTION_COLUMNS,
        F.col("quarantine_reason").alias("old_reason"),
        F.lit(False).alias("is_duplicate"),
    )
    return assign_quarantine_reasons(candidates, accounts, merchants).select(
        *TRANSACTION_COLUMNS,
        "old_reason",
        F.col("quarantine_reason").alias("new_reason"),
        F.col("quarantine_reason").isNull().alias("released"),
    )


def compute_quality_counts(checked: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count processed, fraudulent and rejected rows, with rejections broken down by reason."""
    is_valid = F.col("quarantine_reason").isNull()
    return checked.groupBy(*group_cols).agg(
        F.count("*").alias("total_count"),
        F.count_if(is_valid).alias("processed_count"),
        F.count_if(is_valid & F.col("is_fraud")).alias("fraud_count"),
        F.count_if(~is_valid).alias("rejected_count"),
        *count_by_value("quarantine_reason", QUARANTINE_REASONS),
    )


def compute_daily_quality_counts(checked: DataFrame) -> DataFrame:
    return compute_quality_counts(checked, utc_date("event_time").alias("event_date"))


def build_duplicate_id_report(transactions: DataFrame) -> DataFrame:
    """Report the row count, distinct version count and conflicting columns for each duplicated id."""
    duplicate_ids = (
        transactions.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    versions = (
        join_aggregate(transactions, duplicate_ids, "id", "inner")
        .groupBy(*TRANSACTION_COLUMNS)
        .count()
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy("id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.array_compact(
            F.array(*map(get_name_if_conflicting, TRANSACTION_COLUMNS[1:]))
        ).alias("differing_columns"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def find_unknown_references(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Find account and merchant ids that appear in payments but are missing from the reference tables."""

    def find_unmatched(entity: str, reference_table: DataFrame) -> DataFrame:
        return (
            transactions.select(
                F.col(f"{entity}_id").alias("reference_id"), "id", "event_time"
            )
            .filter(F.col("reference_id").isNotNull())
            .join(
                reference_table.select(F.col("id").alias("reference_id")),
                "reference_id",
                "left_anti",
            )
            .withColumn("entity", F.lit(entity))
        )

    unmatched = find_unmatched("account", accounts).unionByName(
        find_unmatched("merchant", merchants)
    )
    return unmatched.groupBy("entity", "reference_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("transaction_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
