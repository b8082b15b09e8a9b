"""Seeded synthetic data with injected fraud, for demos and load tests.

Each random value is a hash of the seed, field name and row number, so rows can be generated in
parallel and are deterministic regardless of partition count or task retries.
"""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import Decimal
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import SECONDS_PER_DAY
from riskloom.functions.identity import derive_id, device_token
from riskloom.schemas import CHANNELS, MONEY, TRANSACTION_COLUMNS

# The UUID namespace, value lists and distributions of generated rows.
NAMESPACE = UUID("d8f330e8-906c-4c9b-b24e-f1faf5ab5c61")
LOCATIONS = (("US", "NY"), ("GB", "LND"), ("CA", "ON"), ("DE", "BE"))
COUNTRIES, REGIONS = zip(*LOCATIONS)
CATEGORY_CODES = ("5411", "5812", "5732", "7995")
WEIGHTED_RISK_TIERS = ("low", "low", "medium", "high")
SMALL_BUSINESS_SHARE = 0.15
FIRST_OPENING = datetime(2020, 1, 1, tzinfo=UTC)
OPENING_DAYS = 1000
FIRST_PAYMENT = datetime(2025, 1, 1, tzinfo=UTC)
SECONDS_APART = 53
LOG_AMOUNT_MEAN, LOG_AMOUNT_DEVIATION = 3.5, 0.8
PAYMENTS_PER_ACCOUNT = 20
PAYMENTS_PER_MERCHANT = 200
# Injected fraud scenarios in order of precedence, as name: (row interval, amount).
SCENARIOS = {
    "high_value_cross_border": (97, Decimal("2500.00")),
    "rapid_velocity": (89, Decimal("650.00")),
}


def _random_int(upper_bound: int, seed: int, field: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{field}"), "number"), F.lit(upper_bound))


def _random_uniform(seed: int, field: str) -> Column:
    """Return a uniform random value in the open interval (0, 1)."""
    return (_random_int(2**52, seed, field) + 0.5) / 2**52


def _random_choice(values: Sequence[str], seed: int, field: str) -> Column:
    return F.get(
        F.array(*map(F.lit, values)), _random_int(len(values), seed, field).cast("int")
    )


def _generate_id(entity_type: str, seed: int) -> Column:
    return derive_id(f"{entity_type}:{seed}", F.col("number"), NAMESPACE).alias("id")


def generate_accounts(spark: SparkSession, seed: int, num_rows: int) -> DataFrame:
    opened_at_seconds = (
        int(FIRST_OPENING.timestamp())
        + _random_int(OPENING_DAYS, seed, "opened") * SECONDS_PER_DAY
    )
    is_business = _random_uniform(seed, "segment") < SMALL_BUSINESS_SHARE
    range_df = spark.range(num_rows).toDF("number")
    return range_df.select(
        _generate_id("account", seed),
        F.format_string("ACC-%06d", "number").alias("external_ref"),
        _random_choice(COUNTRIES, seed, "home").alias("home_country"),
        _random_choice(REGIONS, seed, "home").alias("home_region"),
        F.timestamp_seconds(opened_at_seconds).alias("opened_at"),
        F.when(is_business, "small_business").otherwise("consumer").alias("segment"),
        "number",
    )


def generate_merchants(spark: SparkSession, seed: int, num_rows: int) -> DataFrame:
    range_df = spark.range(num_rows).toDF("number")
    return range_df.select(
        _generate_id("merchant", seed),
        F.format_string("MER-%05d", "number").alias("external_ref"),
        _random_choice(CATEGORY_CODES, seed, "category").alias("category_code"),
        _random_choice(COUNTRIES, seed, "site").alias("country"),
        _random_choice(REGIONS, seed, "site").alias("region"),
        _random_choice(WEIGHTED_RISK_TIERS, seed, "tier").alias("risk_tier"),
        "number",
    )


def generate_transactions(
    seed: int, num_rows: int, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Generate labelled payments. ``accounts`` and ``merchants`` each need a zero-based ``number`` column."""
    account_count = accounts.count()
    merchant_count = merchants.count()
    standard_normal = F.sqrt(-2 * F.log(_random_uniform(seed, "radius"))) * F.cos(
        2 * math.pi * _random_uniform(seed, "angle")
    )
    device_id = F.format_string(
        "device-%06d", _random_int(max(10, account_count // 2), seed, "device")
    )
    range_df = accounts.sparkSession.range(num_rows).toDF("number")
    payers = accounts.selectExpr("number AS payer", "id AS account_id", "home_country")
    payees = merchants.selectExpr(
        "number AS payee", "id AS merchant_id", "country", "region"
    )
    payments = (
        range_df.join(
            payers, _random_int(account_count, seed, "account") == F.col("payer")
        )
        .join(payees, _random_int(merchant_count, seed, "merchant") == F.col("payee"))
        .select(
            "*",
            _generate_id("transaction", seed),
            F.timestamp_seconds(
                int(FIRST_PAYMENT.timestamp()) + F.col("number") * SECONDS_APART
            ).alias("event_time"),
            F.exp(LOG_AMOUNT_MEAN + LOG_AMOUNT_DEVIATION * standard_normal)
            .cast(MONEY)
            .alias("amount"),
            F.lit("USD").alias("currency"),
            _random_choice(CHANNELS, seed, "channel").alias("channel"),
            device_id.alias("device_id"),
            device_token(seed, device_id).alias("ip_hash"),
        )
    )
    return inject_fraud_scenarios(payments).select(*TRANSACTION_COLUMNS)


def inject_fraud_scenarios(payments: DataFrame) -> DataFrame:
    """Apply labelled fraud scenarios to payments at fixed intervals of the ``number`` column."""
    conditions = {
        name: F.col("number") % interval == 0
        for name, (interval, _) in SCENARIOS.items()
    }
    scenario = F.coalesce(
        *(F.when(conditions[name], name) for name in SCENARIOS), F.lit("normal")
    )
    fraud_amounts = (
        F.when(conditions[name], amount) for name, (_, amount) in SCENARIOS.items()
    )
    foreign_country = F.when(F.col("home_country") == "GB", "US").otherwise("GB")
    return payments.withColumns(
        {
            "amount": F.coalesce(*fraud_amounts, "amount"),
            "country": F.when(
                conditions["high_value_cross_border"], foreign_country
            ).otherwise(F.col("country")),
            "is_fraud": scenario != "normal",
            "scenario": scenario,
        }
    )


def generate_history(
    spark: SparkSession, seed: int, num_payments: int
) -> list[DataFrame]:
    """Generate payments, accounts and merchants, scaling the dimension tables with ``num_payments``."""
    accounts = generate_accounts(
        spark, seed, max(100, num_payments // PAYMENTS_PER_ACCOUNT)
    )
    merchants = generate_merchants(
        spark, seed, max(25, num_payments // PAYMENTS_PER_MERCHANT)
    )
    return [
        generate_transactions(seed, num_payments, accounts, merchants),
        accounts,
        merchants,
    ]
