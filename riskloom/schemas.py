"""Explicit table schemas and allowed categorical values. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.feature_spec import FEATURE_NAMES

SCHEMA_VERSION = "1.0.0"

# Allowed values for categorical columns.
CURRENCIES = ("USD", "GBP", "CAD", "EUR")
CHANNELS = ("card_present", "ecommerce", "wallet", "atm")
SEGMENTS = ("consumer", "small_business")
RISK_TIERS = ("low", "medium", "high")
RISK_BANDS = ("low", "medium", "high", "critical")
ALERT_STATUSES = ("open", "in_review", "closed")
OUTCOMES = ("confirmed_fraud", "legitimate", "needs_review")

TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()
COUNT = LongType()
NUMBER = DoubleType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PROBABILITY = DecimalType(8, 7)


def build_struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNT = build_struct(
    id=TEXT,
    external_ref=TEXT,
    home_country=TEXT,
    home_region=TEXT,
    opened_at=TIME,
    segment=TEXT,
)
MERCHANT = build_struct(
    id=TEXT,
    external_ref=TEXT,
    category_code=TEXT,
    country=TEXT,
    region=TEXT,
    risk_tier=TEXT,
)
PAYMENT = build_struct(
    id=TEXT,
    account_id=TEXT,
    merchant_id=TEXT,
    event_time=TIME,
    amount=MONEY,
    currency=TEXT,
    channel=TEXT,
    country=TEXT,
    region=TEXT,
    device_id=TEXT,
    ip_hash=TEXT,
)
TRANSACTION = build_struct(PAYMENT, is_fraud=FLAG, scenario=TEXT)
PAYMENT_COLUMNS = tuple(PAYMENT.names)
TRANSACTION_COLUMNS = tuple(TRANSACTION.names)

FEATURE_VALUES = build_struct(**dict.fromkeys(FEATURE_NAMES, NUMBER))
FEATURE_ROW = build_struct(
    StructType([field for field in TRANSACTION if field.name != "amount"]),
    exact_amount=MONEY,
    **dict.fromkeys(FEATURE_NAMES, NUMBER)
    | {"account_tx_count_1h": COUNT, "country_mismatch": COUNT},
    feature_version=TEXT,
    event_date=DateType(),
)
FACTORS = ArrayType(
    build_struct(feature=TEXT, label=TEXT, direction=TEXT, contribution=NUMBER)
)
METRICS = build_struct(
    precision=NUMBER,
    recall=NUMBER,
    pr_auc=NUMBER,
    true_positive=COUNT,
    false_positive=COUNT,
    true_negative=COUNT,
    false_negative=COUNT,
    alert_volume=COUNT,
)
# String key-value pairs, stored as an array rather than a map because keys may be duplicated or null.
ENTRIES = ArrayType(build_struct(key=TEXT, value=TEXT))
_CARD = build_struct(brand=TEXT, card_number=TEXT, cvv=IntegerType(), pin_verified=FLAG)
_LOGGED_PAYMENT = build_struct(id=TEXT, cents=COUNT, currency=TEXT, card=_CARD)
_CALL = build_struct(
    target=TEXT,
    elapsed_ms=IntegerType(),
    database_url=TEXT,
    secret=build_struct(name=TEXT, password=TEXT),
    options=ENTRIES,
)

TABLES = {
    "accounts": build_struct(ACCOUNT, created_at=TIME),
    "merchants": build_struct(MERCHANT, created_at=TIME),
    "raw_transactions": TRANSACTION,
    "snapshot_lines": build_struct(line_id=COUNT, file_name=TEXT, line=TEXT),
    "score_requests": build_struct(request_id=COUNT, received_at=TIME, body=TEXT),
    "review_commands": build_struct(
        command_id=COUNT,
        received_at=TIME,
        alert_id=TEXT,
        kind=TEXT,
        target_status=TEXT,
        outcome=TEXT,
        note=TEXT,
        actor_ref=TEXT,
    ),
    "stored_transactions": build_struct(
        PAYMENT, failure_code=TEXT, ingested_at=TIME, is_fraud=FLAG
    ),
    "model_versions": build_struct(
        id=TEXT,
        name=TEXT,
        version=TEXT,
        feature_version=TEXT,
        dataset_id=TEXT,
        artifact=TEXT,
        artifact_sha256=TEXT,
        metrics=METRICS,
        threshold=PROBABILITY,
        status=TEXT,
        created_at=TIME,
        activated_at=TIME,
    ),
    "fraud_scores": build_struct(
        id=TEXT,
        transaction_id=TEXT,
        model_version_id=TEXT,
        probability=PROBABILITY,
        threshold=PROBABILITY,
        feature_values=FEATURE_VALUES,
        contributions=ArrayType(NUMBER),
        scored_at=TIME,
    ),
    "alerts": build_struct(
        id=TEXT, fraud_score_id=TEXT, status=TEXT, created_at=TIME, updated_at=TIME
    ),
    "review_decisions": build_struct(
        id=TEXT,
        alert_id=TEXT,
        outcome=TEXT,
        note=TEXT,
        reviewer_ref=TEXT,
        created_at=TIME,
    ),
    "alert_history": build_struct(
        id=TEXT,
        alert_id=TEXT,
        event_type=TEXT,
        from_status=TEXT,
        to_status=TEXT,
        review_decision_id=TEXT,
        actor_ref=TEXT,
        created_at=TIME,
    ),
    "service_logs": build_struct(
        log_id=COUNT,
        logged_at=TimestampNTZType(),
        level=TEXT,
        message=TEXT,
        token=TEXT,
        request=build_struct(
            path=TEXT,
            authorization=ArrayType(TEXT),
            headers=ENTRIES,
            payment=_LOGGED_PAYMENT,
        ),
        calls=ArrayType(_CALL),
        extra=ENTRIES,
    ),
}
OPERATIONAL_TABLES = (
    "accounts",
    "merchants",
    "stored_transactions",
    "model_versions",
    "fraud_scores",
    "alerts",
    "review_decisions",
    "alert_history",
)

# A store holds the input tables plus job output tables. Added columns are null in the initial rows.
# For tables that are upserted, the first column is the upsert key.
STORE_TABLES = TABLES | {
    "stored_transactions": build_struct(
        TABLES["stored_transactions"], status=TEXT, payload_hash=TEXT
    ),
    "fraud_scores": build_struct(
        TABLES["fraud_scores"],
        feature_version=TEXT,
        source_as_of=TIME,
        risk_band=TEXT,
        explanation_status=TEXT,
        factors=FACTORS,
    ),
    "review_decisions": build_struct(TABLES["review_decisions"], command_id=COUNT),
    "alert_history": build_struct(TABLES["alert_history"], command_id=COUNT),
    "request_results": build_struct(
        request_id=COUNT,
        transaction_id=TEXT,
        disposition=TEXT,
        status=TEXT,
        failure_code=TEXT,
        probability=PROBABILITY,
        risk_band=TEXT,
        model_version=TEXT,
        alerted=FLAG,
        errors=ArrayType(TEXT),
    ),
    "command_results": build_struct(
        command_id=COUNT, alert_id=TEXT, kind=TEXT, result=TEXT
    ),
    "rejected_rows": build_struct(
        table_name=TEXT,
        id=TEXT,
        rejection=TEXT,
        column_name=TEXT,
        **{name: TABLES[name] for name in OPERATIONAL_TABLES},
    ),
    "first_lines": build_struct(id=TEXT, line_id=COUNT),
    "unusable_lines": TABLES["snapshot_lines"],
    "valid_transactions": TRANSACTION,
    "quarantine": build_struct(TRANSACTION, quarantine_reason=TEXT),
    "daily_summary": build_struct(
        event_date=DateType(),
        transaction_count=COUNT,
        alert_count=COUNT,
        amount_at_risk=MONEY_TOTAL,
        **dict.fromkeys(OUTCOMES, COUNT),
        unlabeled=COUNT,
    ),
    "daily_series": build_struct(
        event_date=DateType(),
        transaction_count=COUNT,
        **{f"band_{band}": COUNT for band in RISK_BANDS},
        unscored_count=COUNT,
        alert_count=COUNT,
        amount_at_risk=MONEY_TOTAL,
    ),
}
