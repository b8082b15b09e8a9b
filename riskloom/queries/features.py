"""Queries for the feature dataset, its splits, and patterns in payment history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.functions.clock import TimeRange
from riskloom.operators import patterns, splits
from riskloom.operators.features import check_feature_parity, build_features_from_raw
from riskloom.operators.quality import filter_valid_transactions
from riskloom.plans.features import merge_delivery
from riskloom.queries.quality import DELIVERED_PAYMENTS_SQL, VALID_PAYMENTS_SQL
from riskloom.queries.workspace import create_scratch_dataset
from riskloom.sources.tables import read_history, read_table, read_tables

DST_CHANGE_WEEK = TimeRange(
    datetime.fromisoformat("2025-03-08T00:00:00-05:00"),
    datetime.fromisoformat("2025-03-15T00:00:00-04:00"),
)
FEATURE_LIST = ", ".join(FEATURE_NAMES)


def feature_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full feature dataset from a snapshot of the tables and return the written rows."""
    features = create_scratch_dataset(spark, folder).read()
    return features.select(
        "id",
        "account_id",
        "event_time",
        "is_fraud",
        "event_date",
        "feature_version",
        *FEATURE_NAMES,
    )


TRAINING_FEATURES_SQL = f"""
WITH timed AS (
    SELECT *, floor(epoch_us(event_time) / 1e6)::bigint AS tick, timezone('UTC', event_time) AS utc
    FROM ({VALID_PAYMENTS_SQL})
), history AS (
    SELECT *,
        count(*) OVER (account RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS recent,
        avg(amount) OVER (account RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS mean
    FROM timed WINDOW account AS (PARTITION BY account_id ORDER BY tick)
)
SELECT h.id, account_id, event_time, is_fraud, utc::date AS event_date, '1.0.0' AS feature_version,
    h.amount::double AS amount,
    round(sin(2 * pi() * hour(utc) / 24), 9) AS hour_sin, round(cos(2 * pi() * hour(utc) / 24), 9) AS hour_cos,
    recent AS account_tx_count_1h, coalesce(mean, 0) AS account_avg_amount_30d,
    coalesce(h.amount / mean, 1) AS amount_to_avg_ratio, (h.country <> home_country)::bigint AS country_mismatch,
    MAP {{'low': 0.1, 'medium': 0.5, 'high': 0.9}}[risk_tier]::double AS merchant_risk_score
FROM history h JOIN accounts a ON a.id = account_id JOIN merchants m ON m.id = merchant_id
"""


def read_feature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Read one week of the stored dataset as model inputs, scanning only that week's date partitions."""
    features = create_scratch_dataset(spark, folder).read(DST_CHANGE_WEEK)
    return features.select(
        "id", "event_time", "event_date", "is_fraud", "feature_version", *FEATURE_NAMES
    )


FEATURE_WEEK_SQL = f"""
SELECT id, event_time, event_date, is_fraud, feature_version, {FEATURE_LIST} FROM ({TRAINING_FEATURES_SQL})
WHERE event_time >= timestamptz '2025-03-08 05:00:00Z' AND event_time < timestamptz '2025-03-15 04:00:00Z'
"""


def late_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after merging a delivery of new, late-arriving and redelivered payments."""
    dataset = create_scratch_dataset(spark, folder)
    merge_delivery(dataset, read_table(spark, folder, "snapshot_lines"))
    return dataset.read().select("id", "event_date", *FEATURE_NAMES)


MERGED_FEATURES_SQL = f"""
WITH both_sources AS (
    FROM raw_transactions
    UNION ALL SELECT * EXCLUDE (line_id, corrupt) FROM ({DELIVERED_PAYMENTS_SQL}) WHERE NOT corrupt
)
SELECT id, event_date, {FEATURE_LIST} FROM (WITH raw_transactions AS (FROM both_sources) FROM ({TRAINING_FEATURES_SQL}))
"""


def feature_parity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure training-serving feature skew on the stored payments."""
    return check_feature_parity(read_table(spark, folder, "stored_transactions"))


FEATURE_PARITY_SQL = """
WITH payments AS (
    SELECT *, epoch_us(event_time) AS us, floor(us / 1e6) AS tick, timezone('UTC', event_time) AS utc
    FROM stored_transactions
), both_ways AS (
    SELECT p.id, p.amount, 2 * pi() * hour(p.utc) / 24 AS whole,
        2 * pi() * (hour(p.utc) + minute(p.utc) / 60) / 24 AS fine,
        count(*) FILTER (p.tick - h.tick BETWEEN 1 AND 3600) AS batch_count,
        coalesce(avg(h.amount) FILTER (p.tick - h.tick BETWEEN 1 AND 2592000), 0) AS batch_mean,
        count(*) FILTER (
            p.us - h.us BETWEEN 1 AND 3600e6 AND (h.ingested_at, h.id) < (p.ingested_at, p.id)) AS online_count,
        coalesce(avg(h.amount) FILTER (
            p.us - h.us BETWEEN 1 AND 2592000e6 AND (h.ingested_at, h.id) < (p.ingested_at, p.id)), 0) AS online_mean
    FROM payments p JOIN payments h USING (account_id) GROUP BY ALL
), differences AS (
    UNPIVOT (
        SELECT sin(whole) - sin(fine) AS hour_sin, cos(whole) - cos(fine) AS hour_cos,
            batch_count - online_count AS account_tx_count_1h, batch_mean - online_mean AS account_avg_amount_30d,
            if(batch_mean > 0, amount / batch_mean, 1) - if(online_mean > 0, amount / online_mean, 1)
                AS amount_to_avg_ratio
        FROM both_ways
    ) ON COLUMNS(*) INTO NAME feature VALUE gap
)
SELECT feature, count(*) AS row_count, count(*) FILTER (abs(gap) > 1e-6) AS mismatch_count,
    max(abs(gap)) AS max_difference, avg(abs(gap)) AS mean_difference
FROM differences GROUP BY feature
"""


def most_unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 valid payments with the highest ratio of amount to the account's 30-day average."""
    return patterns.find_top_amount_outliers(
        build_features_from_raw(*read_history(spark, folder))
    )


MOST_UNUSUAL_SQL = f"""
SELECT id, row_number() OVER (ORDER BY round(amount_to_avg_ratio, 6) DESC, id)::int AS position,
    account_id, event_time, amount, account_avg_amount_30d, amount_to_avg_ratio
FROM ({TRAINING_FEATURES_SQL}) QUALIFY position <= 50
"""


def velocity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of three or more valid payments on one account, with gaps of at most five minutes."""
    raw, accounts, merchants = read_history(spark, folder)
    return patterns.find_velocity_bursts(
        filter_valid_transactions(raw, accounts, merchants), spread_like=raw
    )


VELOCITY_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(event_time) AS us, us - lag(us) OVER (PARTITION BY account_id ORDER BY us, id) AS gap
    FROM ({VALID_PAYMENTS_SQL})
), runs AS (
    SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY account_id ORDER BY event_time, id) AS run FROM gaps
)
SELECT account_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS transaction_count,
    count(DISTINCT merchant_id) AS merchant_count, count(*) FILTER (is_fraud) AS fraud_count,
    sum(amount)::decimal(28,2) AS total_amount
FROM runs GROUP BY account_id, run HAVING count(*) >= 3
"""


def lookalike_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate charges: matching stored payments with different ids, at most two minutes apart."""
    return patterns.find_suspected_duplicate_payments(
        read_table(spark, folder, "stored_transactions")
    )


DUPLICATE_CHARGES_SQL = """
SELECT id AS transaction_id, lag(id) OVER alike AS previous_id, account_id, amount,
    epoch_us(event_time) - lag(epoch_us(event_time)) OVER alike AS gap_micros,
    device_id = lag(device_id) OVER alike AS same_device
FROM stored_transactions
WINDOW alike AS (PARTITION BY account_id, merchant_id, currency, amount ORDER BY event_time, id)
QUALIFY gap_micros <= 120e6
"""


def shared_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's shared-device group (connected component) and its count of accounts with known fraud."""
    return patterns.find_shared_device_groups(
        *read_tables(spark, folder, "raw_transactions", "accounts")
    )


DEVICE_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, device_id FROM raw_transactions
    WHERE device_id <> '' AND account_id IN (SELECT id FROM accounts)
), reached(account_id, other) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT r.account_id, b.account_id FROM reached r JOIN uses a ON a.account_id = other JOIN uses b USING (device_id)
), grouped AS (
    SELECT account_id, min(other) AS group_id,
        account_id IN (SELECT account_id FROM raw_transactions WHERE is_fraud) AS has_fraud
    FROM reached GROUP BY account_id
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (has_fraud) OVER (PARTITION BY group_id) AS fraud_account_count
FROM grouped
"""


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid payment its exact chronological position and its split: train, validation or test."""
    return splits.chronological_split(
        filter_valid_transactions(*read_history(spark, folder)).select(
            "id", "event_time"
        )
    )


SPLIT_POSITIONS_SQL = f"""
SELECT id, event_time, row_number() OVER (ORDER BY event_time, id) - 1 AS position, CASE
    WHEN position < floor(count(*) OVER () * 0.7::double) THEN 'train'
    WHEN position < floor(count(*) OVER () * 0.85::double) THEN 'validation' ELSE 'test' END AS split
FROM ({VALID_PAYMENTS_SQL})
"""
SPLIT_FEATURES_SQL = f"SELECT f.*, split FROM ({TRAINING_FEATURES_SQL}) f JOIN ({SPLIT_POSITIONS_SQL}) USING (id)"


def split_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time bounds and label counts of the splits, and the class weights used for training."""
    valid_payments = filter_valid_transactions(*read_history(spark, folder)).select(
        "id", "event_time", "is_fraud"
    )
    return splits.class_weights(splits.with_split(valid_payments))


CLASS_WEIGHTS_SQL = f"""
WITH counts AS (
    SELECT split, is_fraud, count(id) AS row_count,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM (SELECT split, unnest([true, false]) AS is_fraud FROM unnest(['train', 'validation', 'test']) s(split))
    LEFT JOIN ({SPLIT_FEATURES_SQL}) USING (split, is_fraud) GROUP BY ALL
), train AS (
    SELECT *, sum(row_count) OVER () AS size FROM counts WHERE split = 'train'
)
SELECT counts.*,
    CASE train.is_fraud WHEN false THEN 1
        WHEN true THEN greatest(1, (size - train.row_count) / greatest(1, train.row_count)) END AS tree_weight,
    size / nullif(2 * train.row_count, 0) AS balanced_weight
FROM counts LEFT JOIN train USING (split, is_fraud)
"""


def feature_shift_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's distribution drift (PSI) from the train split to the validation and test splits."""
    features = build_features_from_raw(*read_history(spark, folder)).select(
        "id", "event_time", *FEATURE_NAMES
    )
    return splits.feature_shift(splits.with_split(features))


FEATURE_SHIFT_SQL = f"""
WITH cells AS (
    SELECT split, feature, raw::varchar::decimal(38,6)::double AS value
    FROM (UNPIVOT ({SPLIT_FEATURES_SQL}) ON {FEATURE_LIST} INTO NAME feature VALUE raw)
), deciles AS (
    SELECT feature, list_distinct([sorted[ceil(k * len(sorted) / 10)::int] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE split = 'train' GROUP BY feature)
), bins AS (
    SELECT feature, later, len(edges) + 1 AS bin_count, len([e FOR e IN edges IF e < value]) AS bin,
        count(*) FILTER (split = 'train') AS trained, count(*) FILTER (split = later) AS seen
    FROM cells JOIN deciles USING (feature), unnest(['validation', 'test']) l(later) GROUP BY 1, 2, 3, 4
), shares AS (
    SELECT *, greatest(trained / sum(trained) OVER whole, 0.0001) AS t,
        greatest(seen / sum(seen) OVER whole, 0.0001) AS s
    FROM bins WINDOW whole AS (PARTITION BY feature, later)
)
SELECT feature, later AS split, bin_count::int AS bin_count, sum(seen)::bigint AS value_count,
    sum((s - t) * ln(s / t)) AS psi
FROM shares GROUP BY ALL
"""
