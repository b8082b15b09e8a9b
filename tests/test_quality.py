from collections import Counter

import pytest
from riskloom.operators.quality import (
    build_duplicate_id_report,
    compute_quality_counts,
    quality_rules,
    split_valid_quarantine,
    filter_valid_transactions,
)
from riskloom.plans.validation import replay_quarantine, validate_history
from riskloom.schemas import TRANSACTION_COLUMNS
from tests.builders import (
    ACCOUNT,
    START,
    account,
    timestamp_at,
    collect_column,
    make_history,
    collect_by_key,
    lines,
    payment,
    make_table,
)
from tests.comparison import assert_same_rows, collect_rows


def test_quarantine_reason_is_first_failing_rule(spark):
    cases = [
        (payment("valid", amount="9999999999999999.99"), None),
        (payment("zero", amount="0.00", currency="JPY"), "invalid_amount"),
        (payment("case", currency="usd", account_id="nobody"), "unsupported_currency"),
        (
            payment("upper", account_id=ACCOUNT.upper(), merchant_id=None),
            "unknown_account",
        ),
        (payment("no account", account_id=None), "unknown_account"),
        (payment("no merchant", merchant_id=None, region=None), "unknown_merchant"),
        (payment("no amount", amount=None), "malformed_record"),
        (payment("no currency", currency=None), "malformed_record"),
        (payment(None), "malformed_record"),
    ]
    results = collect_by_key(
        quality_rules(*make_history(spark, [row for row, _ in cases])), "id"
    )
    assert [results[row["id"]]["quarantine_reason"] for row, _ in cases] == [
        reason for _, reason in cases
    ]


def test_deduplication_ranks_exactly_one_row_first_per_id(spark, any_group_size):
    rows = (
        [payment("same")] * 60
        + [payment(None)] * 30
        + [payment("early", timestamp_at(n)) for n in range(40, 0, -1)]
    )
    rows += [payment("spoiled", timestamp_at(1)), payment("spoiled", amount="-1.00")]
    rows += [payment("timeless"), payment("timeless", None)]
    raw_df, accounts_df, merchants_df = make_history(spark, rows)
    checked_df = quality_rules(raw_df.repartition(5), accounts_df, merchants_df)

    assert Counter(
        (row["id"], row["quarantine_reason"]) for row in collect_rows(checked_df)
    ) == {
        ("same", None): 1,
        ("same", "duplicate_transaction"): 59,
        (None, "malformed_record"): 30,
        ("early", None): 1,
        ("early", "duplicate_transaction"): 39,
        ("spoiled", "invalid_amount"): 1,
        ("spoiled", "duplicate_transaction"): 1,
        ("timeless", "malformed_record"): 1,
        ("timeless", "duplicate_transaction"): 1,
    }
    valid_df, quarantined_df = split_valid_quarantine(checked_df)
    assert collect_column(valid_df, "event_time", "id") == [timestamp_at(1), START]
    assert_same_rows(
        collect_rows(valid_df),
        collect_rows(
            filter_valid_transactions(raw_df, accounts_df, merchants_df).select(
                *TRANSACTION_COLUMNS
            )
        ),
    )
    assert (
        compute_quality_counts(checked_df).first().rejected_count
        == quarantined_df.count()
        == len(rows) - 2
    )


def test_duplicate_id_report_uses_null_safe_comparison(spark):
    rows = [payment("resent", region=None)] * 2 + [
        payment("reused", region=None),
        payment("reused", timestamp_at(5)),
    ]
    report = collect_by_key(
        build_duplicate_id_report(
            make_table(spark, "raw_transactions", [*rows, payment("once")])
        ),
        "id",
    )
    assert {
        id: (row["versions"], row["differing_columns"]) for id, row in report.items()
    } == {
        "resent": (1, []),
        "reused": (2, ["event_time", "region"]),
    }
