"""Data quality, integrity and fingerprint queries for raw and stored data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import fingerprint, quality
from riskloom.plans.loading import load_report, load_store
from riskloom.plans.reference import upsert_reference_data
from riskloom.plans.validation import audit_store, replay_quarantine, validate_history
from riskloom.queries.reference import DELIVERED_FIELDS_SQL, MERGED_REFERENCE_SQL
from riskloom.queries.workspace import (
    STORE_TIME,
    create_scratch_snapshot,
    create_scratch_store,
)
from riskloom.sources import deliveries
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.store import Store
from riskloom.sources.tables import read_history, read_table


def scan_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction JSON lines with a fixed schema, keeping malformed lines flagged as ``corrupt``."""
    return deliveries.scan_transaction_lines(
        read_table(spark, folder, "snapshot_lines")
    ).drop("line")


DELIVERED_PAYMENTS_SQL = rf"""
WITH objects AS (
    SELECT line_id, map(list(key), list(text)) AS f,
        max(instant) FILTER (key = 'event_time') AS event_time,
        max(try_cast(text AS decimal(18,2))) FILTER (
            key = 'amount' AND (type = 'DOUBLE' OR regexp_full_match(text, '-?\d+(\.\d+)?'))) AS amount,
        max(text = 'true') FILTER (key = 'is_fraud' AND type = 'BOOLEAN') AS is_fraud
    FROM ({DELIVERED_FIELDS_SQL}) GROUP BY line_id
)
SELECT line_id, NOT (json_valid(line) AND ltrim(line) LIKE '{{%') AS corrupt,
    f['id'] AS id, f['account_id'] AS account_id, f['merchant_id'] AS merchant_id, event_time, amount,
    f['currency'] AS currency, f['channel'] AS channel, f['country'] AS country, f['region'] AS region,
    f['device_id'] AS device_id, f['ip_hash'] AS ip_hash, is_fraud, f['scenario'] AS scenario
FROM snapshot_lines LEFT JOIN objects USING (line_id)
WHERE file_name = 'transactions.jsonl' AND regexp_matches(line, '[^ \t]')
"""


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw transactions and return both valid and quarantined rows, with any quarantine reason."""
    store = create_scratch_store(spark, folder)
    validate_history(store)
    return store.read("valid_transactions").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )


QUARANTINE_REASONS_SQL = """
SELECT *, CASE
    WHEN id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY
        event_time NULLS FIRST, account_id NULLS FIRST, merchant_id NULLS FIRST, amount NULLS FIRST,
        currency NULLS FIRST, channel NULLS FIRST, country NULLS FIRST, region NULLS FIRST,
        device_id NULLS FIRST, ip_hash NULLS FIRST, is_fraud NULLS FIRST, scenario NULLS FIRST
    ) > 1 THEN 'duplicate_transaction'
    WHEN amount <= 0 THEN 'invalid_amount'
    WHEN currency NOT IN ('USD', 'GBP', 'CAD', 'EUR') THEN 'unsupported_currency'
    WHEN NOT EXISTS (FROM accounts a WHERE a.id = account_id) THEN 'unknown_account'
    WHEN NOT EXISTS (FROM merchants m WHERE m.id = merchant_id) THEN 'unknown_merchant'
    WHEN id || currency || channel || country || region || device_id || ip_hash || scenario IS NULL
        OR event_time IS NULL OR amount IS NULL OR is_fraud IS NULL THEN 'malformed_record'
END AS quarantine_reason
FROM raw_transactions
"""
VALID_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (quarantine_reason) FROM ({QUARANTINE_REASONS_SQL}) WHERE quarantine_reason IS NULL
"""


def daily_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed, fraudulent and rejected transactions per day, with rejections broken down by reason."""
    return quality.compute_daily_quality_counts(
        quality.quality_rules(*read_history(spark, folder))
    )


DAILY_QUALITY_SQL = f"""
SELECT timezone('UTC', event_time)::date AS event_date, count(*) AS total_count,
    count(*) FILTER (quarantine_reason IS NULL) AS processed_count,
    count(*) FILTER (quarantine_reason IS NULL AND is_fraud) AS fraud_count,
    count(quarantine_reason) AS rejected_count,
    count(*) FILTER (quarantine_reason = 'duplicate_transaction') AS duplicate_transaction,
    count(*) FILTER (quarantine_reason = 'invalid_amount') AS invalid_amount,
    count(*) FILTER (quarantine_reason = 'unsupported_currency') AS unsupported_currency,
    count(*) FILTER (quarantine_reason = 'unknown_account') AS unknown_account,
    count(*) FILTER (quarantine_reason = 'unknown_merchant') AS unknown_merchant,
    count(*) FILTER (quarantine_reason = 'malformed_record') AS malformed_record
FROM ({QUARANTINE_REASONS_SQL}) GROUP BY 1
"""


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate transaction IDs, distinguishing exact duplicates from conflicting records."""
    return quality.build_duplicate_id_report(
        read_table(spark, folder, "raw_transactions")
    )


DUPLICATE_IDS_SQL = """
WITH spread AS (
    SELECT id, count(*) AS copies, count(DISTINCT t) AS versions,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time,
        list(to_json(t)) AS rows
    FROM raw_transactions t WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
)
SELECT id, copies, versions,
    [name FOR name IN json_keys(rows[1])
        IF len(list_distinct([coalesce((r -> name)::varchar, 'null') FOR r IN rows])) > 1] AS differing_columns,
    first_event_time, last_event_time
FROM spread
"""


def unknown_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find account and merchant IDs that appear in transactions but not in the reference tables."""
    return quality.find_unknown_references(*read_history(spark, folder))


UNKNOWN_REFERENCES_SQL = """
SELECT entity, reference_id, count(*) AS row_count, count(DISTINCT id) AS transaction_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (
    SELECT 'account' AS entity, account_id AS reference_id, id, event_time
    FROM raw_transactions WHERE account_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT 'merchant', merchant_id, id, event_time
    FROM raw_transactions WHERE merchant_id NOT IN (SELECT id FROM merchants)
) WHERE reference_id IS NOT NULL GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new reference data, then revalidate transactions quarantined for an unknown account or merchant."""
    store = create_scratch_store(spark, folder)
    validate_history(store)
    upsert_reference_data(store, store.read("snapshot_lines"), STORE_TIME)
    return replay_quarantine(store)


RECHECKED_QUARANTINE_SQL = f"""
WITH merged AS ({MERGED_REFERENCE_SQL})
SELECT * EXCLUDE (quarantine_reason), quarantine_reason AS old_reason, CASE
    WHEN NOT EXISTS (FROM merged m WHERE m.entity = 'account' AND m.id = account_id) THEN 'unknown_account'
    WHEN NOT EXISTS (FROM merged m WHERE m.entity = 'merchant' AND m.id = merchant_id) THEN 'unknown_merchant'
    WHEN id || currency || channel || country || region || device_id || ip_hash || scenario IS NULL
        OR event_time IS NULL OR amount IS NULL OR is_fraud IS NULL THEN 'malformed_record'
END AS new_reason
FROM ({QUARANTINE_REASONS_SQL}) WHERE quarantine_reason IN ('unknown_account', 'unknown_merchant')
"""
RELEASED_QUARANTINE_SQL = (
    f"SELECT *, new_reason IS NULL AS released FROM ({RECHECKED_QUARANTINE_SQL})"
)


def content_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the content fingerprint of the raw transactions."""
    return fingerprint.content_fingerprint(
        read_table(spark, folder, "raw_transactions")
    )


SNAPSHOT_DIGESTS_SQL = """
WITH lines AS (
    SELECT 'transactions' AS dataset, to_json(struct_pack(
        account_id, amount := amount::varchar, channel, country, currency, device_id,
        event_time := strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%fZ'),
        id, ip_hash, is_fraud, merchant_id, region, scenario))::varchar AS line
    FROM raw_transactions
    UNION ALL
    SELECT 'accounts', to_json(struct_pack(external_ref, home_country, home_region, id,
        opened_at := strftime(timezone('UTC', opened_at), '%Y-%m-%dT%H:%M:%S.%fZ'), segment))
    FROM accounts
    UNION ALL
    SELECT 'merchants', to_json(struct_pack(category_code, country, external_ref, id, region, risk_tier)) FROM merchants
), digests AS (
    SELECT dataset, count(*) AS row_count, min(sha256(line)) AS min_hash, max(sha256(line)) AS max_hash,
        sum(('0x' || sha256(line)[1:15])::bigint)::decimal(38,0) AS hash_sum
    FROM lines GROUP BY dataset
)
SELECT *, sha256(printf('["%s", "%s", "%s", %d]', min_hash, max_hash, hash_sum::varchar, row_count)) AS fingerprint
FROM digests
"""
HISTORY_FINGERPRINT_SQL = f"SELECT * EXCLUDE (dataset) FROM ({SNAPSHOT_DIGESTS_SQL}) WHERE dataset = 'transactions'"


def snapshot_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export accounts, merchants and transactions as a JSON Lines snapshot and return its manifest."""
    return create_scratch_snapshot(spark, folder).manifest_rows()


SNAPSHOT_MANIFEST_SQL = f"""
WITH digests AS ({SNAPSHOT_DIGESTS_SQL})
SELECT dataset, row_count, fingerprint, '1.0.0' AS schema_version, (
    SELECT sha256('[' || string_agg(printf('{{"dataset": "%s", "fingerprint": "%s", "row_count": %d}}',
        dataset, fingerprint, row_count), ', ' ORDER BY dataset) || ']') FROM digests
) AS snapshot_id
FROM digests
"""


def audit_store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the store's unique, not-null, foreign key and single-active-model constraints."""
    return audit_store(
        create_scratch_store(spark, folder), create_scratch_folder(spark, "audit")
    )


INTEGRITY_SQL = """
WITH cells(table_name, column_name, parent, is_unique, items) AS (
    SELECT 'accounts', 'id', NULL, true, list(id) FROM accounts
    UNION ALL SELECT 'accounts', 'external_ref', NULL, true, list(external_ref) FROM accounts
    UNION ALL SELECT 'merchants', 'id', NULL, true, list(id) FROM merchants
    UNION ALL SELECT 'merchants', 'external_ref', NULL, true, list(external_ref) FROM merchants
    UNION ALL SELECT 'stored_transactions', 'id', NULL, true, list(id) FROM stored_transactions
    UNION ALL SELECT 'stored_transactions', 'account_id', 'accounts', false, list(account_id) FROM stored_transactions
    UNION ALL
    SELECT 'stored_transactions', 'merchant_id', 'merchants', false, list(merchant_id) FROM stored_transactions
    UNION ALL SELECT 'model_versions', 'id', NULL, true, list(id) FROM model_versions
    UNION ALL SELECT 'model_versions', 'version', NULL, true, list(version) FROM model_versions
    UNION ALL SELECT 'fraud_scores', 'id', NULL, true, list(id) FROM fraud_scores
    UNION ALL
    SELECT 'fraud_scores', 'transaction_id', 'stored_transactions', true, list(transaction_id) FROM fraud_scores
    UNION ALL
    SELECT 'fraud_scores', 'model_version_id', 'model_versions', false, list(model_version_id) FROM fraud_scores
    UNION ALL SELECT 'alerts', 'id', NULL, true, list(id) FROM alerts
    UNION ALL SELECT 'alerts', 'fraud_score_id', 'fraud_scores', true, list(fraud_score_id) FROM alerts
    UNION ALL SELECT 'review_decisions', 'id', NULL, true, list(id) FROM review_decisions
    UNION ALL SELECT 'review_decisions', 'alert_id', 'alerts', false, list(alert_id) FROM review_decisions
    UNION ALL SELECT 'alert_history', 'id', NULL, true, list(id) FROM alert_history
    UNION ALL SELECT 'alert_history', 'alert_id', 'alerts', false, list(alert_id) FROM alert_history
    UNION ALL
    SELECT 'alert_history', 'review_decision_id', 'review_decisions', false, list(review_decision_id) FROM alert_history
), entries AS (
    SELECT table_name, column_name, unnest(items) AS value FROM cells
)
SELECT table_name, column_name, 'unique' AS rule,
    coalesce(list_count(items) - len(list_distinct(items)), 0) AS violations
FROM cells WHERE is_unique
UNION ALL
SELECT table_name, column_name, 'not_null', coalesce(len(items) - list_count(items), 0)
FROM cells WHERE column_name <> 'review_decision_id'
UNION ALL
SELECT table_name, column_name, 'reference', (
    SELECT count(value) FROM entries e WHERE (e.table_name, e.column_name) = (c.table_name, c.column_name)
    AND NOT EXISTS (FROM entries p WHERE p.table_name = c.parent AND p.column_name = 'id' AND p.value = e.value)
) FROM cells c WHERE parent IS NOT NULL
UNION ALL
SELECT 'model_versions', 'status', 'one_active', greatest(count(*) - 1, 0) FROM model_versions WHERE status = 'active'
"""


def store_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the operational tables with constraint checks and report whether each row was loaded, or why not."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    load_store(store, folder)
    return load_report(store)
