import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.audit import FOREIGN_KEYS, UNIQUE_COLUMNS
from riskloom.plans.loading import load_report, load_store
from riskloom.plans.validation import audit_store
from riskloom.queries.quality import store_load_job
from riskloom.schemas import OPERATIONAL_TABLES
from riskloom.sources.store import DuplicateScoreError, Store
from tests.builders import (
    ACCOUNT,
    account,
    alert,
    timestamp_at,
    collect_column,
    make_decision,
    make_event,
    model,
    payment,
    score,
    make_table,
    write_tables,
)


def test_rejections_cascade_and_loaded_store_passes_audit(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        accounts=[
            account(),
            account(
                "0 twin", external_ref=f"ref-{ACCOUNT}", created_at=timestamp_at(1)
            ),
        ],
        model_versions=[model("v0"), model("v1"), model("v1", id="model-v1 again")],
        stored_transactions=[
            payment("good", timestamp_at(hours=5)),
            payment("of twin", account_id="0 twin"),
            payment("both", account_id="0 twin", merchant_id="gone"),
        ],
        fraud_scores=[
            score(
                "earliest",
                "good",
                model_version_id="model-v0",
                scored_at=timestamp_at(-1),
            ),
            score("kept", "good"),
            score("second", "good"),
        ],
        alerts=[alert("a", "kept"), alert("b", "second")],
        review_decisions=[make_decision("d", "b", "legitimate")],
        alert_history=[
            make_event("e1", "a", "created"),
            make_event("e2", "a", "decision_recorded", review_decision_id="d"),
        ],
    )
    # Write event_time as timezone-naive to check that it loads correctly in the non-UTC test session.
    payments = pq.read_table(tmp_path / "stored_transactions.parquet")
    naive_timestamps = payments["event_time"].cast(pa.timestamp("us"))
    naive_payments = payments.drop_columns("event_time").append_column(
        "event_time", naive_timestamps
    )
    pq.write_table(naive_payments, tmp_path / "stored_transactions.parquet")

    store = Store(spark, tmp_path / "store")
    for _ in range(2):
        load_store(store, tables_dir)
    report = load_report(store).collect()
    assert (store.version, len(report)) == (1, 17)
    assert {row.id: row[2:] for row in report if row.rejection} == {
        "0 twin": ("duplicate", "external_ref"),
        "model-v0": ("second_active", "status"),
        "model-v1 again": ("duplicate", "version"),
        "of twin": ("rejected_parent", "account_id"),
        "both": ("missing_parent", "merchant_id"),
        "earliest": ("rejected_parent", "model_version_id"),
        "second": ("duplicate", "transaction_id"),
        "b": ("rejected_parent", "fraud_score_id"),
        "d": ("rejected_parent", "alert_id"),
        "e2": ("rejected_parent", "review_decision_id"),
    }
    assert collect_column(store.read("stored_transactions"), "event_time", "id") == [
        timestamp_at(hours=5)
    ]
    assert (
        store.read("rejected_rows").filter("id = 'd'").first().review_decisions.outcome
        == "legitimate"
    )
    assert audit_store(store, tmp_path).filter("violations > 0").isEmpty()

    with pytest.raises(DuplicateScoreError):
        store.commit(
            append={
                "fraud_scores": make_table(
                    spark, "fraud_scores", [score("later", "good")]
                )
            }
        )
    with pytest.raises(ValueError, match="not empty"):
        load_store(store, tmp_path / "other")


def test_store_load_matches_row_by_row_reference(spark, small_tables):
    rejections: dict[str, dict] = {}
    for table in OPERATIONAL_TABLES:
        rows, rejections[table], seen_keys = (
            pq.read_table(f"{small_tables}/{table}.parquet").to_pylist(),
            {},
            set(),
        )
        for row in sorted(
            rows,
            key=lambda row: (
                row.get("created_at") or row.get("scored_at") or 0,
                row["id"],
            ),
        ):
            foreign_keys = [
                (key, rejections[parent])
                for (child, key), parent in FOREIGN_KEYS.items()
                if child == table and row[key] is not None
            ]
            violations = [
                ("missing_parent", key)
                for key, parents in foreign_keys
                if row[key] not in parents
            ]
            violations += [
                ("rejected_parent", key)
                for key, parents in foreign_keys
                if any(parents.get(row[key], ()))
            ]
            if not violations:
                violations = [
                    ("duplicate", key)
                    for key in UNIQUE_COLUMNS[table]
                    if (key, row[key]) in seen_keys
                ]
                seen_keys.update((key, row[key]) for key in UNIQUE_COLUMNS[table])
            rejections[table][row["id"]] = next(iter(violations), (None, None))
    expected = [
        (table, row_id, *rejection)
        for table, table_rejections in rejections.items()
        for row_id, rejection in table_rejections.items()
    ]
    assert sorted(store_load_job(spark, small_tables).collect()) == sorted(expected)
