"""Builders for small test datasets. All values are synthetic."""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.schemas import METRICS, TABLES
from riskloom.sources.store import Store
from riskloom.sources.tables import create_small_dataframe
from tests.comparison import collect_rows

START = datetime(2026, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float = 0, **offset) -> datetime:
    return START + timedelta(seconds=seconds, **offset)


def make_uuid(number: int) -> str:
    return str(UUID(int=0xABCDEF << 104 | number))


ACCOUNT = make_uuid(1001)
MERCHANT = make_uuid(2001)


def account(id=ACCOUNT, **values) -> dict:
    defaults = {
        "home_country": "US",
        "home_region": "NY",
        "opened_at": START,
        "segment": "consumer",
        "created_at": START,
    }
    return {"id": id, "external_ref": f"ref-{id}"} | defaults | values


def merchant(id=MERCHANT, **values) -> dict:
    defaults = {
        "category_code": "5411",
        "country": "US",
        "region": "NY",
        "risk_tier": "low",
        "created_at": START,
    }
    return {"id": id, "external_ref": f"ref-{id}"} | defaults | values


def payment(id, event_time=START, amount="10.00", **values) -> dict:
    """Build a row compatible with both the raw and stored transaction schemas."""
    return {
        "id": id,
        "account_id": ACCOUNT,
        "merchant_id": MERCHANT,
        "event_time": event_time,
        "amount": None if amount is None else Decimal(amount),
        "currency": "USD",
        "channel": "ecommerce",
        "country": "US",
        "region": "NY",
        "device_id": "device-1",
        "ip_hash": "0123456789abcdef",
        "is_fraud": False,
        "scenario": "normal",
        "ingested_at": event_time,
    } | values


def make_request_body(number: int = 1, **values) -> str:
    """Build a valid JSON request body corresponding to ``payment(make_uuid(number))``."""
    return json.dumps(
        {
            "id": make_uuid(number),
            "eventTime": START.isoformat(),
            "accountId": ACCOUNT,
            "merchantId": MERCHANT,
            "amount": "10.00",
            "currency": "USD",
            "channel": "ecommerce",
            "country": "US",
            "region": "NY",
            "deviceId": "device-1",
            "ipHash": "0123456789abcdef",
        }
        | values
    )


def make_requests(*bodies, first: int = 1) -> list[dict]:
    return [
        {"request_id": n, "received_at": timestamp_at(n // 2), "body": body}
        for n, body in enumerate(bodies, first)
    ]


def to_json_line(row: dict) -> str:
    return json.dumps(
        row,
        default=lambda value: (
            value.isoformat() if isinstance(value, datetime) else str(value)
        ),
    )


def lines(*texts, file_name: str = "transactions.jsonl", first: int = 1) -> list[dict]:
    return [
        {"line_id": n, "file_name": file_name, "line": text}
        for n, text in enumerate(texts, first)
    ]


def make_feature_snapshot(**values) -> dict:
    return dict.fromkeys(FEATURE_NAMES, 0.0) | values


def score(id, transaction_id, probability="0.95", **values) -> dict:
    return {
        "id": id,
        "transaction_id": transaction_id,
        "model_version_id": "model-v1",
        "probability": Decimal(probability),
        "threshold": Decimal("0.8"),
        "feature_values": make_feature_snapshot(),
        "scored_at": START,
    } | values


def alert(id, fraud_score_id=None, status="open", created_at=START) -> dict:
    timestamps = {"created_at": created_at, "updated_at": created_at}
    return {
        "id": id,
        "fraud_score_id": fraud_score_id or f"score-of-{id}",
        "status": status,
    } | timestamps


def make_decision(id, alert_id, outcome, created_at=START, note=None) -> dict:
    review_fields = {"outcome": outcome, "note": note, "reviewer_ref": "analyst"}
    return {"id": id, "alert_id": alert_id, "created_at": created_at} | review_fields


def make_event(id, alert_id, event_type, created_at=START, **values) -> dict:
    defaults = {"actor_ref": "analyst", "created_at": created_at}
    return (
        {"id": id, "alert_id": alert_id, "event_type": event_type} | defaults | values
    )


def make_command(number: int, alert_id, kind: str, **values) -> dict:
    defaults = {"actor_ref": "analyst", "received_at": timestamp_at(number)}
    return (
        {"command_id": number, "alert_id": alert_id, "kind": kind} | defaults | values
    )


def make_stump_model(
    split: float = 500.0, left_leaf: float = -3.0, right_leaf: float = 3.0
) -> str:
    """Build the JSON artifact for a decision stump that splits on amount."""
    root = {"feature": "amount", "split": split, "left": 1, "right": 2, "cover": 10}
    return json.dumps(
        {
            "base_margin": 0,
            "trees": [
                [
                    root,
                    {"leaf": left_leaf, "cover": 9},
                    {"leaf": right_leaf, "cover": 1},
                ]
            ],
        }
    )


def model(version="v1", status="active", artifact=make_stump_model(), **values) -> dict:
    return {
        "id": f"model-{version}",
        "name": "trees",
        "version": version,
        "feature_version": "1.0.0",
        "dataset_id": "dataset",
        "artifact": artifact,
        "artifact_sha256": hashlib.sha256((artifact or "").encode()).hexdigest(),
        "metrics": dict.fromkeys(METRICS.names, 1),
        "threshold": Decimal("0.8"),
        "status": status,
        "created_at": START,
        "activated_at": None if status == "candidate" else START,
    } | values


def make_table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, TABLES[name])


def make_history(
    spark: SparkSession, payments, accounts=(account(),), merchants=(merchant(),)
) -> list[DataFrame]:
    rows_by_table = {
        "raw_transactions": payments,
        "accounts": accounts,
        "merchants": merchants,
    }
    return [make_table(spark, name, rows) for name, rows in rows_by_table.items()]


def write_rows(path: Path, name: str, rows) -> None:
    """Write a Parquet file atomically, as streaming file sources require."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name])), staging_path
    )
    staging_path.rename(path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables. Accounts and merchants default to one row each; other tables default to empty."""
    tables = {"accounts": [account()], "merchants": [merchant()]} | tables
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_store(spark: SparkSession, folder: Path, **tables) -> Store:
    return Store.create(
        spark, folder / "store", write_tables(folder / "tables", **tables)
    )


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by``."""
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}
