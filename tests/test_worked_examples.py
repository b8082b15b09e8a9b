"""Test report queries against hand-computed results on small inputs, covering ties, nulls and boundary values."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from riskloom.queries import alerts, evaluation, features, quality, reporting, scoring
from tests.builders import (
    ACCOUNT,
    alert,
    timestamp_at,
    make_decision,
    make_event,
    merchant,
    model,
    payment,
    score,
    make_feature_snapshot,
    make_stump_model,
    write_tables,
)
from tests.comparison import collect_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        return sorted(
            tuple(row.values())
            for row in collect_rows(query(spark, write_tables(tmp_path, **tables)))
        )

    return run_query


def test_feature_parity_detects_minute_and_subsecond_differences(report):
    payments = [
        payment("a", timestamp_at(minutes=30)),
        payment("b", timestamp_at(0.5, minutes=30), "30.00"),
    ]
    sin_diff, cos_diff = (
        pytest.approx(diff, abs=1e-8)
        for diff in (math.sin(math.pi / 24), 1 - math.cos(math.pi / 24))
    )
    assert report(features.feature_parity_report, stored_transactions=payments) == [
        ("account_avg_amount_30d", 2, 1, 10, 5),
        ("account_tx_count_1h", 2, 1, 1, 0.5),
        ("amount_to_avg_ratio", 2, 1, 2, 1),
        ("hour_cos", 2, 2, cos_diff, cos_diff),
        ("hour_sin", 2, 2, sin_diff, sin_diff),
    ]


def test_feature_shift_uses_training_bin_edges_and_smooths_empty_bins(report):
    amounts = [1, 2] * 7 + [1, 1, 2] + [3, 3, 3]
    payments = [
        payment(str(n), timestamp_at(days=n), str(amount))
        for n, amount in enumerate(amounts)
    ]
    rows = {
        row[:2]: row[2:]
        for row in report(features.feature_shift_by_split, raw_transactions=payments)
    }
    assert rows["amount", "validation"] == (3, 3, pytest.approx(math.log(2) / 6))
    assert rows["amount", "test"] == (
        3,
        3,
        pytest.approx(2 * 0.4999 * math.log(5_000) + 0.9999 * math.log(10_000)),
    )
    assert rows["country_mismatch", "test"] == (2, 3, 0)


def test_top_feature_ties_are_broken_by_feature_order(report):
    scores = [
        score("tie", "t1", "0.8", contributions=[-2.0, 2.0, *[0.0] * 6]),
        score("second", "t2", "0.7999999", contributions=[1.0, -4.0, *[0.0] * 6]),
        score("short", "t3", contributions=[9.0] * 7),
        score("not finite", "t4", contributions=[math.nan, *[9.0] * 7]),
        score("absent", "t5"),
    ]
    rows = {
        row[1]: row[2:]
        for row in report(scoring.factor_importance, fraud_scores=scores)
    }
    assert (rows["amount"], rows["hour_sin"], rows["hour_cos"]) == (
        (2, 1.5, 1, 1, 1),
        (2, 3, 1, 1, 0),
        (2, 0, 2, 0, 0),
    )


def test_calibration_bins_include_lower_bound_and_exclude_unlabeled_scores(report):
    cases = [
        ("0.2999999", False),
        ("0.3", True),
        ("0.3", False),
        ("0.3", None),
        ("1", True),
    ]
    rows = report(
        evaluation.score_calibration,
        stored_transactions=[
            payment(str(n), is_fraud=label) for n, (_, label) in enumerate(cases)
        ],
        fraud_scores=[
            score(str(n), str(n), probability)
            for n, (probability, _) in enumerate(cases)
        ]
        + [score("stray", "gone")],
    )
    expected = [
        (2, 1, 0, 0.2999999, 0, 0.2999999**2),
        (3, 2, 1, 0.3, 0.5, 0.29),
        (9, 1, 1, 1, 1, 0),
    ]
    assert [row[1:] for row in rows] == [pytest.approx(row) for row in expected]


def test_alert_is_labeled_only_when_latest_decision_is_final(report):
    decisions = [
        make_decision("1", "a", "legitimate"),
        make_decision("2", "a", "confirmed_fraud"),
        make_decision("3", "b", "legitimate"),
        make_decision("4", "c", "confirmed_fraud"),
        make_decision("6", "d", "confirmed_fraud"),
        make_decision("5", "d", "needs_review", timestamp_at(1)),
        make_decision("7", "gone", "legitimate"),
    ]
    scores = [
        score(f"score-of-{id}", id, f"0.9{9 - n}") for n, id in enumerate("abcde")
    ]
    tables = {
        "alerts": map(alert, "abcdef"),
        "fraud_scores": scores,
        "review_decisions": decisions,
    }
    expected = (
        "model-v1",
        5,
        2,
        1,
        2,
        pytest.approx(2 / 3),
        pytest.approx((1 + 2 / 3) / 2),
    )
    assert report(evaluation.analyst_label_metrics, **tables) == [expected]


def test_amount_at_risk_counts_each_payment_once_and_groups_by_currency(report):
    rows = report(
        reporting.amount_at_risk_breakdown,
        stored_transactions=[
            payment("a", amount="0.01"),
            payment("b"),
            payment("c"),
            payment("d", currency="usd"),
        ],
        fraud_scores=[score(f"score-of-{id}", id) for id in "abz"],
        alerts=[
            alert("a", status="closed"),
            alert("b", status="in_review"),
            alert("z"),
        ],
        review_decisions=[make_decision(id, "a", "confirmed_fraud") for id in "12"]
        + [make_decision("3", "b", "legitimate")],
    )
    expected_totals = (Decimal("20.01"), 2, Decimal("10.01"), 10, Decimal("0.01"))
    assert rows == [
        ("USD", "US", "ecommerce", 3, *expected_totals),
        ("usd", "US", "ecommerce", 1, 10, 0, 0, 0, 0),
    ]


def test_merchants_rank_by_alerts_then_fewer_payments_then_name(report):
    alerted_merchant_ids = [*"abcdefghijkl", "l"]
    payments = [
        payment(str(n), merchant_id=id)
        for n, id in enumerate([*alerted_merchant_ids, "gone", "a", "quiet"])
    ]
    rows = report(
        reporting.merchant_alert_ranking,
        merchants=[
            *map(merchant, "abcdefghijkl"),
            merchant("quiet", category_code="0742"),
        ],
        stored_transactions=payments,
        fraud_scores=[score(f"score-of-{n}", str(n)) for n in range(14)],
        alerts=[alert(str(n)) for n in range(14)],
    )
    assert rows[0] == ("5411", 1, "ref-l", "low", 2, 2, 1, 1.0)
    assert [row[2] for row in rows[1:]] == [f"ref-{id}" for id in "bcdefghij"]


def test_backlog_forward_fills_status_and_skips_days_without_status_events(report):
    events = [
        make_event("1", "a", "created", to_status="open"),
        make_event("2", "a", "status_changed", to_status="in_review"),
        make_event(
            "3", "b", "created", timestamp_at(days=1, microseconds=-1), to_status="open"
        ),
        make_event("4", "b", "decision_recorded", timestamp_at(days=1)),
        make_event(
            "5", "b", "status_changed", timestamp_at(days=2), to_status="closed"
        ),
        make_event(
            "6", "c", "status_changed", timestamp_at(days=2), to_status="Closed"
        ),
    ]
    expected = [(date(2026, 1, 1), 2, 1, 1, 0), (date(2026, 1, 3), 0, 0, 1, 1)]
    assert report(reporting.daily_alert_backlog, alert_history=events) == expected


def test_review_turnaround_floors_durations_and_excludes_undecided_alerts(report):
    delays = [("a", -5), ("b", 1.999999), ("b", 500), ("c", 20), ("d", 30)]
    rows = report(
        reporting.review_turnaround,
        alerts=map(alert, "abcdef"),
        fraud_scores=[
            score(f"score-of-{id}", id, "0.7" if id == "f" else "0.9")
            for id in "abcdef"
        ],
        review_decisions=[
            make_decision(str(n), id, "needs_review", timestamp_at(delay))
            for n, (id, delay) in enumerate(delays)
        ],
    )
    week_start = date(2025, 12, 29)
    assert rows == [
        (week_start, "critical", 5, 4, 1, 30, 30),
        (week_start, "high", 1, 0, None, None, None),
    ]


def test_filter_alerts_respects_range_boundaries(report):
    june = datetime(2025, 6, 1, tzinfo=UTC)
    september = datetime(2025, 9, 1, tzinfo=UTC)
    cases = {
        "a": ("100.00", "0.7", june),
        "b": ("1000.00", "0.6999999", september - timedelta(microseconds=1)),
        "c": ("1000.01", "0.1", june),
        "d": ("500.00", "0.1", september),
    }
    rows = report(
        alerts.filter_alerts,
        merchants=[merchant(external_ref="MR00000000")],
        stored_transactions=[
            payment(id, amount=case[0], country="GB") for id, case in cases.items()
        ],
        fraud_scores=[
            score(f"score-of-{id}", id, case[1]) for id, case in cases.items()
        ],
        alerts=[
            alert(id, None, "closed" if id == "d" else "open", case[2])
            for id, case in cases.items()
        ],
    )
    expected = {
        "everything": "abcd",
        "merchant_closed": "d",
        "risky_online": "a",
        "summer_gb": "ab",
    }
    assert [row[:2] for row in rows] == [
        (name, id) for name, ids in expected.items() for id in ids
    ]


def test_unknown_references_uses_exact_match_and_ignores_nulls(report):
    payments = [
        payment(*row, account_id=ACCOUNT.upper())
        for row in [("a", timestamp_at(1)), ("a", timestamp_at(9)), (None, None)]
    ]
    payments += [payment("b", None, account_id=None, merchant_id=""), payment("known")]
    expected = [
        ("account", ACCOUNT.upper(), 3, 1, timestamp_at(1), timestamp_at(9)),
        ("merchant", "", 1, 1, None, None),
    ]
    assert report(quality.unknown_references, raw_transactions=payments) == expected


def test_shadow_scoring_uses_per_candidate_threshold(report):
    high_threshold_model = model("shy", "candidate", threshold=Decimal("0.99"))
    rows = report(
        scoring.shadow_band_shift,
        model_versions=[
            model(),
            model("eager", "candidate", make_stump_model(100)),
            high_threshold_model,
            model("broken", "candidate", "junk"),
        ],
        fraud_scores=[
            score(str(n), str(n), feature_values=make_feature_snapshot(amount=n))
            for n in (None, 100.0, 500.0)
        ],
    )
    assert rows == [
        ("eager", "critical", "critical", 1, 1, 0, 0),
        ("eager", "low", "critical", 1, 0, 1, 0),
        ("eager", "low", "low", 1, 0, 0, 0),
        ("shy", "critical", "critical", 1, 0, 0, 1),
        ("shy", "low", "low", 2, 0, 0, 0),
    ]


def test_detection_rates_cover_valid_payments_only(report):
    fraud_payments = [
        payment(amount, amount=amount, is_fraud=True, scenario="new")
        for amount in ("500.00", "499.99", "-1.00")
    ]
    rows = report(
        scoring.scenario_detection_rates,
        raw_transactions=[*fraud_payments, payment("a")],
        model_versions=[model()],
    )
    assert rows == [
        ("new", True, 2, 1, 0.5, Decimal("999.99"), 500),
        ("normal", False, 1, 0, 0, 10, 0),
    ]
