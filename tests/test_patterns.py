import random
from decimal import Decimal

from riskloom.operators.components import connected_components
from riskloom.operators.patterns import (
    find_suspected_duplicate_payments,
    find_shared_device_groups,
    find_velocity_bursts,
)
from tests.builders import (
    account,
    timestamp_at,
    collect_column,
    make_history,
    collect_by_key,
    payment,
    make_table,
)


def test_velocity_bursts_are_sessionized_by_max_gap(spark, any_group_size):
    long_burst = [
        payment(
            f"a{n:03}", timestamp_at(300 * n), merchant_id=f"m{n % 7}", is_fraud=n < 2
        )
        for n in range(300)
    ]
    end = 300 * 299
    below_min_count = [
        payment("b1", timestamp_at(end + 300.000001)),
        payment("b2", timestamp_at(end + 400)),
    ]
    same_timestamp = [payment(f"c{n}", timestamp_at(days=5)) for n in range(3)]
    bursts = collect_by_key(
        find_velocity_bursts(
            make_table(
                spark, "raw_transactions", long_burst + below_min_count + same_timestamp
            )
        ),
        "started_at",
    )

    metric_columns = (
        "ended_at",
        "transaction_count",
        "merchant_count",
        "fraud_count",
        "total_amount",
    )
    assert {
        start: tuple(burst[name] for name in metric_columns)
        for start, burst in bursts.items()
    } == {
        timestamp_at(0): (timestamp_at(end), 300, 7, 2, Decimal(3000)),
        timestamp_at(days=5): (timestamp_at(days=5), 3, 1, 0, Decimal(30)),
    }


def test_suspected_duplicate_references_previous_payment(spark, any_group_size):
    duplicates = [payment(f"a{n:03}", timestamp_at(120 * (n // 2))) for n in range(200)]
    outside_window = payment("slow", timestamp_at(120 * 100 + 0.000001))
    non_duplicates = [
        outside_window,
        payment("dearer", amount="10.01"),
        payment("euro", currency="EUR"),
    ]
    result_df = find_suspected_duplicate_payments(
        make_table(spark, "stored_transactions", duplicates + non_duplicates)
    )
    assert collect_column(result_df, "previous_id", "transaction_id") == [
        row["id"] for row in duplicates[:-1]
    ]


def test_connected_components_handles_long_paths_and_ignores_self_loops(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 300)
    components = [nodes[:150], nodes[150:298], nodes[298:]]
    edges = (
        list(zip(components[0], components[0][1:]))
        + [(node, components[1][0]) for node in components[1]]
        + [tuple(components[2])] * 2
    )
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert actual == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def test_shared_device_groups_ignore_missing_devices_and_unknown_accounts(spark):
    account_devices = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("c", ""),
        ("d", ""),
        ("d", None),
        ("e", None),
    ]
    account_devices += [("c", "v"), ("stranger", "v"), ("stranger", "w"), ("e", "w")]
    rows = [
        payment(
            None,
            account_id=account_id,
            device_id=device_id,
            is_fraud=account_id in "bd",
        )
        for account_id, device_id in account_devices
    ]
    raw_df, accounts_df, _ = make_history(spark, rows, accounts=map(account, "abcdef"))
    groups = collect_by_key(
        find_shared_device_groups(raw_df, accounts_df), "account_id"
    )
    assert [tuple(groups[account_id].values())[1:] for account_id in "abcdef"] == [
        *[("a", 3, 1)] * 3,
        ("d", 1, 1),
        ("e", 1, 0),
        ("f", 1, 0),
    ]
