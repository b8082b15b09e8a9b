import random
from datetime import timedelta
from decimal import Decimal
from riskloom.operators.features import build_features_from_raw, lookup_history
from riskloom.operators.history import TRAILING_TOTAL_COLUMNS, with_trailing_totals
from tests.builders import (
    timestamp_at,
    collect_column,
    make_history,
    collect_by_key,
    payment,
    make_table,
)
from tests.comparison import assert_same_rows, collect_rows

HOUR = timedelta(hours=1)
MONTH = timedelta(days=30)


def make_edge_case_payments(count: int) -> list[dict]:
    """Generate payments skewed to two accounts, with ties, window-boundary gaps, out-of-order arrivals and huge amounts."""
    rng = random.Random(count)
    seconds = [0, 0, 1, 0.000001, 0.999999, 59, 60, 1234, 1235, 3599]
    return [
        payment(
            f"p{i}",
            timestamp_at(
                rng.choice(seconds), hours=rng.randrange(3), days=15 * rng.randrange(5)
            ),
            rng.choice(["0.01", "12.34", "-5.00", "9999999999999999.99", str(i)]),
            account_id=rng.choice(["busy", "busy", "busier", f"quiet-{i % 25}"]),
            ingested_at=timestamp_at(rng.randrange(20)),
        )
        for i in range(count)
    ]


def reference_window_totals(history: list[tuple[timedelta, Decimal]]) -> tuple:
    amounts_30d = [amount for age, amount in history if timedelta(0) < age <= MONTH]
    return (
        sum(timedelta(0) < age <= HOUR for age, _ in history),
        len(amounts_30d),
        sum(amounts_30d),
    )


def test_features_use_only_earlier_valid_payments(spark):
    rows = [
        payment("a", timestamp_at(0), "10.00"),
        payment("rejected", timestamp_at(60), "500.00", currency="JPY"),
        payment("b", timestamp_at(minutes=30), "30.00"),
        payment("c", timestamp_at(hours=2), "90.00", country="GB"),
    ]
    features = build_features_from_raw(*make_history(spark, rows))
    assert collect_column(features, "account_tx_count_1h", "id") == [0, 1, 0]
    assert collect_column(features, "account_avg_amount_30d", "id") == [0.0, 10.0, 20.0]
    assert collect_column(features, "amount_to_avg_ratio", "id") == [1.0, 3.0, 4.5]
    assert collect_column(features, "country_mismatch", "id") == [0, 0, 1]

    features_with_future = build_features_from_raw(
        *make_history(
            spark, [payment("later", timestamp_at(hours=3), "7000.00"), *reversed(rows)]
        )
    )
    assert_same_rows(
        collect_rows(features_with_future.filter("id != 'later'")),
        collect_rows(features),
    )


def test_trailing_totals_match_brute_force_reference(spark, any_group_size):
    rows = make_edge_case_payments(500)
    actual = collect_by_key(
        with_trailing_totals(make_table(spark, "stored_transactions", rows)), "id"
    )
    assert len(actual) == len(rows)
    for row in rows:
        event_second = row["event_time"].replace(microsecond=0)
        account_rows = (
            other for other in rows if other["account_id"] == row["account_id"]
        )
        history = [
            (event_second - other["event_time"].replace(microsecond=0), other["amount"])
            for other in account_rows
        ]
        assert tuple(
            actual[row["id"]][name] for name in TRAILING_TOTAL_COLUMNS
        ) == reference_window_totals(history)


def test_lookup_history_includes_window_start_and_excludes_payment_time(spark):
    ages = [
        MONTH + timedelta(microseconds=1),
        MONTH,
        HOUR + timedelta(microseconds=1),
        HOUR,
        timedelta(0),
        -HOUR,
    ]
    stored_rows = [
        payment(f"s{i}", timestamp_at(0.5) - age, ingested_at=timestamp_at(days=9))
        for i, age in enumerate(ages)
    ]
    incoming_rows = [
        payment("first", timestamp_at(0.5), ingested_at=timestamp_at(1)),
        payment("late", timestamp_at(-1), ingested_at=timestamp_at(2)),
    ]
    incoming_df, stored_df = (
        make_table(spark, "stored_transactions", rows)
        for rows in (incoming_rows, stored_rows)
    )
    totals = collect_by_key(
        lookup_history(incoming_df, stored_df, ["ingested_at"]), "id"
    )
    assert [totals["first"][name] for name in TRAILING_TOTAL_COLUMNS] == [1, 3, 30]
    assert [totals["late"][name] for name in TRAILING_TOTAL_COLUMNS] == [2, 4, 40]
