import random
from itertools import product

import pytest
from riskloom.operators.audit import audit_alert_history, build_audit_timeline
from riskloom.operators.reviews import (
    resolve_status_changes,
    get_latest_decisions,
    build_review_state,
)
from riskloom.plans.validation import audit_store
from riskloom.schemas import ALERT_STATUSES
from tests.builders import (
    START,
    account,
    alert,
    timestamp_at,
    make_command,
    make_decision,
    make_event,
    model,
    payment,
    score,
    make_store,
    make_table,
)
from tests.comparison import collect_rows

ALLOWED_TRANSITIONS = {
    "open": {"in_review", "closed"},
    "in_review": {"open", "closed"},
    "closed": {"open"},
}


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with three payments of 800.00, each with a critical score and an open alert."""
    return make_store(
        spark,
        tmp_path,
        stored_transactions=[payment(f"t{n}", amount="800.00") for n in "123"],
        fraud_scores=[score(f"s{n}", f"t{n}") for n in "123"],
        alerts=[alert(f"a{n}", f"s{n}") for n in "123"],
        alert_history=[
            make_event(f"z{n}", f"a{n}", "created", to_status="open") for n in "123"
        ],
    )


def test_resolve_status_changes_matches_sequential_state_machine(spark, any_group_size):
    targets = (*ALERT_STATUSES, "Closed", None)
    cases = [
        (initial_status, requested_statuses)
        for initial_status in (*ALERT_STATUSES, "archived", None)
        for requested_statuses in product(targets, repeat=3)
    ]
    cases.append(("open", random.Random(2).choices(targets, [1, 4, 1, 8, 8], k=1000)))

    commands, expected = [], []
    for case_id, (status, requested_statuses) in enumerate(cases):
        for target in requested_statuses:
            commands.append(
                make_command(
                    len(commands),
                    str(case_id),
                    "status",
                    target_status=target,
                    received_at=START,
                )
            )
            result = (
                "accepted"
                if target in ALLOWED_TRANSITIONS.get(status, ())
                else "refused" if status else "unknown_alert"
            )
            next_status = target if result == "accepted" else status
            expected.append(
                (
                    result if target in ALERT_STATUSES else "invalid_status",
                    status,
                    next_status,
                )
            )
            status = next_status
    alerts = [
        alert(str(case_id), status=status)
        for case_id, (status, _) in enumerate(cases)
        if status
    ]

    commands_with_duplicates_df = make_table(
        spark, "review_commands", commands + commands[::7]
    )
    resolved_df = resolve_status_changes(
        commands_with_duplicates_df, make_table(spark, "alerts", alerts)
    )
    actual = sorted(
        resolved_df.select(
            "command_id", "result", "status_before", "status_after"
        ).collect()
    )
    assert [row[1:] for row in actual] == expected


def test_get_latest_decisions_returns_one_row_on_timestamp_tie(spark):
    rows = [
        make_decision("d1", "a", "legitimate", note="first"),
        make_decision("d2", "a", "needs_review"),
    ]
    [latest] = collect_rows(
        get_latest_decisions(make_table(spark, "review_decisions", rows))
    )
    assert (
        latest["decision_id"],
        latest["note"],
        latest["decision_count"],
        latest["revised"],
    ) == ("d2", None, 2, True)


def test_audit_store_reports_each_constraint_violation(spark, tmp_path):
    invalid_store = make_store(
        spark,
        tmp_path,
        accounts=[
            account("a", external_ref="same"),
            account("b", external_ref="same"),
            account("b"),
            account(None),
        ],
        model_versions=[model("v1"), model("v2"), model("v3")],
        alert_history=[make_event("e1", "gone", "created")],
    )
    counts = {
        row[:3]: row.violations
        for row in audit_store(invalid_store, tmp_path).collect()
    }
    assert (
        len(counts),
        sum(counts.values()),
        counts["model_versions", "status", "one_active"],
    ) == (40, 6, 2)
    assert {
        row[:4] for row in spark.read.parquet(str(tmp_path / "violations")).collect()
    } == {
        ("accounts", "external_ref", "unique", "b"),
        ("accounts", "id", "unique", "b"),
        ("accounts", "id", "not_null", None),
        ("model_versions", "status", "one_active", "model-v2"),
        ("model_versions", "status", "one_active", "model-v3"),
        ("alert_history", "alert_id", "reference", "e1"),
    }
