"""Reference data, tokenization and redaction queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import normalize_utc
from riskloom.operators import privacy, reference
from riskloom.plans.reference import upsert_reference_data
from riskloom.queries.workspace import STORE_TIME, create_scratch_store
from riskloom.sources.tables import read_table, read_tables

SALT = 20260727


def reference_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming reference data and return all accounts and merchants with their change type."""
    store = create_scratch_store(spark, folder)
    changes = upsert_reference_data(store, store.read("snapshot_lines"), STORE_TIME)
    merged_dfs = (
        store.read(table).join(df.select("id", "change"), "id", "left")
        for table, df in changes.items()
    )
    entities_df = reference.as_entities(*merged_dfs).fillna("unchanged", ["change"])
    return entities_df.select(
        *entities_df.drop("created_at", "change").columns, "created_at", "change"
    )


# Extract the fields of each input JSON object, parsing timestamps where possible. Duplicate keys keep the last value.
DELIVERED_FIELDS_SQL = r"""
WITH fields AS (
    SELECT line_id, file_name, field.key, field.type, field.value ->> '$' AS text
    FROM snapshot_lines, json_each(CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END) field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
)
SELECT *, CASE
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS timestamptz)
END AS instant
FROM fields
"""

MERGED_REFERENCE_SQL = f"""
WITH lines AS (
    SELECT line_id, if(file_name = 'accounts.jsonl', 'account', 'merchant') AS entity,
        map(list(key), list(text)) AS f, max(instant) FILTER (key = 'opened_at') AS opened_at
    FROM ({DELIVERED_FIELDS_SQL})
    WHERE file_name IN ('accounts.jsonl', 'merchants.jsonl') AND type = 'VARCHAR' AND text <> ''
    GROUP BY ALL
), usable AS (
    SELECT line_id, entity, f['id'] AS id, f['external_ref'] AS external_ref, f['home_country'] AS country,
        f['home_region'] AS region, opened_at, f['segment'] AS segment, NULL AS category_code, NULL AS risk_tier
    FROM lines WHERE entity = 'account' AND opened_at IS NOT NULL AND f['segment'] IN ('consumer', 'small_business')
    UNION ALL
    SELECT line_id, entity, f['id'], f['external_ref'], f['country'], f['region'], NULL, NULL,
        f['category_code'], f['risk_tier']
    FROM lines
    WHERE entity = 'merchant' AND f['category_code'] IS NOT NULL AND f['risk_tier'] IN ('low', 'medium', 'high')
), versions AS (
    SELECT *, NULL AS created_at FROM usable WHERE id || external_ref || country || region IS NOT NULL
    UNION ALL
    SELECT NULL, 'account', id, external_ref, home_country, home_region, opened_at, segment, NULL, NULL, created_at
    FROM accounts
    UNION ALL
    SELECT NULL, 'merchant', id, external_ref, country, region, NULL, NULL, category_code, risk_tier, created_at
    FROM merchants
), merged AS (
    SELECT entity, id, max(created_at) AS stored_at,
        list(struct_pack(external_ref, country, region, opened_at, segment, category_code, risk_tier)
            ORDER BY line_id NULLS FIRST) AS states
    FROM versions GROUP BY ALL
)
SELECT entity, id, unnest(states[-1]), coalesce(stored_at, timestamptz '2025-09-01 00:00:00Z') AS created_at,
    CASE WHEN stored_at IS NULL THEN 'inserted'
        WHEN states[1] IS DISTINCT FROM states[-1] THEN 'updated' ELSE 'unchanged' END AS change
FROM merged
"""


def stable_reference_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a deterministic UUIDv5 for every account and merchant."""
    return reference.stable_reference_ids(
        *read_tables(spark, folder, "accounts", "merchants")
    )


STABLE_IDS_SQL = """
WITH names AS (
    SELECT 'account' AS entity, id, external_ref FROM accounts
    UNION ALL SELECT 'merchant', id, external_ref FROM merchants
), hashed AS (
    SELECT *, sha1(unhex('d4c1c96bf9ba49f08207c7ae103c64ea') || encode(entity || ':' || external_ref)) AS h FROM names
)
SELECT entity, id, printf('%s-%s-5%s-%x%s-%s',
    h[1:8], h[9:12], h[14:16], ('0x' || h[17])::int % 4 + 8, h[18:20], h[21:32]) AS stable_id
FROM hashed
"""


def device_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Replace device IDs in the raw transactions with salted hash tokens."""
    tokenized_df = privacy.tokenize_devices(
        read_table(spark, folder, "raw_transactions"), SALT
    )
    return tokenized_df.select("id", "account_id", "event_time", "device_token")


DEVICE_TOKENS_SQL = """
SELECT id, account_id, event_time, sha256('20260727:' || device_id) AS device_token FROM raw_transactions
"""


def redact_request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Redact secrets from request bodies for logging and archiving."""
    return privacy.redact_bodies(
        read_table(spark, folder, "score_requests").select("request_id", "body")
    )


def redact_service_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Redact secrets from structured logs, including nested fields, and normalize ``logged_at`` to UTC."""
    logs_df = read_table(spark, folder, "service_logs")
    return privacy.redact_fields(
        logs_df.withColumn("logged_at", normalize_utc(logs_df["logged_at"]))
    )
