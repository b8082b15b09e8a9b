from pathlib import Path

from riskloom.feature_spec import FEATURE_NAMES
from riskloom.queries import scoring, streams
from riskloom.sources.tables import read_table
from riskloom.streaming import account_features
from riskloom.streaming.account_features import AccountFeatures
from riskloom.streaming.batches import BATCH_BYTES_SETTING, BatchTable
from riskloom.streaming.deliveries import DeliveryRouter
from riskloom.streaming.operations import (
    add_to_daily_series,
    start_intake,
    start_reviews,
)
from riskloom.streaming.scoring import start_scoring
from riskloom.streaming.timeouts import TimeoutMonitor
from tests.builders import (
    alert,
    timestamp_at,
    make_request_body,
    collect_column,
    make_command,
    collect_by_key,
    to_json_line,
    lines,
    model,
    payment,
    make_requests,
    score,
    make_store,
    make_table,
    write_rows,
)


def delete_checkpoint_commit(checkpoint: object, batch_id: int) -> None:
    """Delete a batch's commit file to force a replay, simulating a crash between the sink write and checkpoint commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(str(checkpoint), "commits", name).unlink(missing_ok=True)


def test_intake_batch_replay_is_idempotent_and_does_not_inflate_history(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, model_versions=[model()])
    source = tmp_path / "source"
    write_rows(
        source / "1.parquet",
        "score_requests",
        make_requests(make_request_body(1, amount=800)),
    )
    start_intake(store, source, drain=True).awaitTermination()
    delete_checkpoint_commit(store.folder / "checkpoints" / "intake", 0)
    start_intake(store, source, drain=True).awaitTermination()
    second_batch = make_requests(
        make_request_body(1, amount=800),
        make_request_body(2, eventTime=timestamp_at(60).isoformat()),
        first=2,
    )
    write_rows(source / "2.parquet", "score_requests", second_batch)
    start_intake(store, source, drain=True).awaitTermination()

    results_df, scores_df, alerts_df = store.latest().read_all(
        "request_results", "fraud_scores", "alerts"
    )
    assert collect_column(results_df, "disposition", "request_id") == [
        "new",
        "replay",
        "new",
    ]
    assert [
        values["account_tx_count_1h"]
        for values in collect_column(scores_df, "feature_values", "transaction_id")
    ] == [0, 1]
    assert alerts_df.count() == 1


def test_refused_command_is_not_applied_on_redelivery(spark, tmp_path):
    store = make_store(spark, tmp_path, alerts=[alert("a")])
    source = tmp_path / "source"
    reopen, close = (
        make_command(n, "a", "status", target_status=target)
        for n, target in enumerate(["open", "closed"])
    )
    for file_index, commands in enumerate([[reopen, close], [reopen]]):
        write_rows(source / f"{file_index}.parquet", "review_commands", commands)
        start_reviews(store, source, drain=True).awaitTermination()
    alerts_df, history_df = store.latest().read_all("alerts", "alert_history")
    assert (alerts_df.first().status, history_df.count()) == ("closed", 1)


def test_daily_series_ignores_replays_and_counts_late_payments_by_event_date(
    spark, tmp_path
):
    store = make_store(spark, tmp_path)
    initial_df = make_table(
        spark, "stored_transactions", [payment("a"), payment("b", timestamp_at(days=1))]
    )
    late_df = make_table(
        spark, "stored_transactions", [payment("c", ingested_at=timestamp_at(days=400))]
    )
    for batch_id, payments_df in [(0, initial_df), (0, initial_df), (1, late_df)]:
        add_to_daily_series(store, payments_df, batch_id)
    assert collect_column(
        store.read("daily_series"), "transaction_count", "event_date"
    ) == [2, 1]


def test_account_history_is_evicted_after_retention_period(spark, tmp_path):
    batches = [
        [
            payment("a old"),
            payment(
                "b dated ahead", timestamp_at(days=100), ingested_at=timestamp_at(1)
            ),
        ],
        [
            payment(
                "c too late",
                timestamp_at(days=80),
                "30.00",
                ingested_at=timestamp_at(days=87, microseconds=1),
            )
        ],
        [
            payment(
                "d just in time",
                timestamp_at(days=101),
                ingested_at=timestamp_at(days=108),
            )
        ],
    ]
    output = BatchTable(spark, tmp_path)
    job = AccountFeatures(output)
    for batch_id in (0, 1, 1, 2):
        job.add_batch(
            make_table(spark, "stored_transactions", batches[batch_id]), batch_id
        )

    assert collect_column(
        output.read(), "account_avg_amount_30d", "transaction_id"
    ) == [0.0, 0.0, None, 20.0]
    assert collect_column(job.history_after(2), "id", "id") == [
        "b dated ahead",
        "c too late",
        "d just in time",
    ]
    assert len(list((tmp_path / "history").glob("segment-*"))) == 2


def test_router_deduplicates_against_first_delivery_even_if_invalid(spark, tmp_path):
    store = make_store(spark, tmp_path)
    router = DeliveryRouter(spark, tmp_path / "routed")
    # The third line is synthetic, intentionally malformed JSON.
    first_batch = lines(
        to_json_line(payment("a", timestamp_at(9))),
        to_json_line(payment("b", amount="0.00")),
        "{",
        to_json_line(payment(None)),
    )
    second_batch = lines(
        to_json_line(payment("a")),
        to_json_line(payment("b")),
        to_json_line(payment(None)),
        first=5,
    )
    for batch_id, rows in [(0, first_batch), (0, first_batch), (1, second_batch)]:
        router.route(
            make_table(spark, "snapshot_lines", rows),
            batch_id,
            *store.read_all("accounts", "merchants"),
        )
    assert collect_column(router.read("valid"), "line_id", "line_id") == [1]
    assert collect_column(
        router.read("quarantine"), "quarantine_reason", "line_id"
    ) == [
        "invalid_amount",
        "corrupt_line",
        "malformed_record",
        "duplicate_transaction",
        "duplicate_transaction",
        "malformed_record",
    ]


def test_payment_times_out_unless_failed_or_scored_within_two_seconds(spark, tmp_path):
    delays = {
        "at once": 0,
        "just in time": 2,
        "too slow": 2.000001,
        "too early": -0.000001,
    }
    payments = [
        *map(payment, [*delays, "never", ""]),
        payment("failed", failure_code="model_unavailable"),
    ]
    write_rows(tmp_path / "payments" / "1.parquet", "stored_transactions", payments)
    scores = [
        score(id, id, scored_at=timestamp_at(delay)) for id, delay in delays.items()
    ]
    write_rows(tmp_path / "scores" / "1.parquet", "fraud_scores", scores)
    monitor = TimeoutMonitor(spark, tmp_path / "watch")
    monitor.heartbeat(timestamp_at(minutes=5))
    monitor.start(
        tmp_path / "payments", tmp_path / "scores", drain=True
    ).awaitTermination()
    assert collect_column(monitor.read(), "transaction_id", "transaction_id") == [
        "",
        "never",
        "too early",
        "too slow",
    ]


def test_timeout_monitor_handles_payments_arriving_one_hour_out_of_order(
    spark, tmp_path
):
    batches = [
        (
            [
                payment("slow score", timestamp_at(hours=2)),
                payment("first", timestamp_at(hours=1)),
            ],
            [score("s1", "answered")],
        ),
        ([], [score("s2", "other", scored_at=timestamp_at(hours=2, seconds=50))]),
        (
            [payment("answered"), payment("never")],
            [score("s3", "slow score", scored_at=timestamp_at(hours=2, seconds=1))],
        ),
    ]
    for file_index, (payments, scores) in enumerate(batches):
        write_rows(
            tmp_path / "payments" / f"{file_index}.parquet",
            "stored_transactions",
            payments,
        )
        write_rows(
            tmp_path / "scores" / f"{file_index}.parquet", "fraud_scores", scores
        )
        monitor = TimeoutMonitor(spark, tmp_path / "watch")
        monitor.start(
            tmp_path / "payments", tmp_path / "scores", drain=True
        ).awaitTermination()
    monitor.close()
    monitor.start(
        tmp_path / "payments", tmp_path / "scores", drain=True
    ).awaitTermination()
    assert collect_column(monitor.read(), "transaction_id", "transaction_id") == [
        "first",
        "never",
    ]


def test_merges_small_history_segments_and_reports_expired_segments_from_prior_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(account_features, "MERGE_WIDTH", 2)
    output = BatchTable(spark, tmp_path)
    first_run = AccountFeatures(output)
    second_run = AccountFeatures(output)
    for batch_id, job in enumerate([first_run, second_run, second_run, second_run]):
        job.add_batch(
            make_table(
                spark,
                "stored_transactions",
                [payment(str(batch_id), timestamp_at(batch_id))],
            ),
            batch_id,
        )
    assert collect_column(output.read(), "account_tx_count_1h", "transaction_id") == [
        0,
        1,
        2,
        3,
    ]
    assert (
        len(list((tmp_path / "history").glob("segment-*"))),
        len(second_run.expired_segments()),
    ) == (2, 1)


def test_byte_limit_splits_backlog_into_micro_batches(spark, tmp_path, configure):
    configure({BATCH_BYTES_SETTING: 1})
    store = make_store(spark, tmp_path)
    output = BatchTable(spark, tmp_path / "scores")
    for file_index in range(2):
        write_rows(
            tmp_path / "source" / f"{file_index}.parquet",
            "fraud_scores",
            [score(f"s{file_index}", "t")],
        )
    start_scoring(store, tmp_path / "source", output, drain=True).awaitTermination()
    assert ((output.folder / "rows").names(), output.read().count()) == (
        ["batch=0", "batch=1"],
        2,
    )


def test_streaming_alerts_match_batch_scores_and_include_top_feature(
    spark, medium_tables
):
    alerts = collect_by_key(
        streams.stream_score_alerts(spark, medium_tables), "transaction_id"
    )
    scores_df = read_table(spark, medium_tables, "fraud_scores")
    expected = collect_by_key(
        scoring.score_stored_features(spark, medium_tables)
        .filter("alerted")
        .join(scoring.feature_contributions(spark, medium_tables), "score_id")
        .join(scores_df.selectExpr("id AS score_id", "transaction_id"), "score_id"),
        "transaction_id",
    )
    payments = collect_by_key(
        read_table(spark, medium_tables, "stored_transactions"), "id"
    )
    merchant_refs = dict(
        read_table(spark, medium_tables, "merchants")
        .select("id", "external_ref")
        .collect()
    )
    assert alerts.keys() == expected.keys()
    for id, row in expected.items():
        top_feature = max(FEATURE_NAMES, key=lambda name: round(abs(row[name]), 9))
        stored_payment = payments.get(id, {})
        assert alerts[id] == {
            "transaction_id": id,
            **{
                name: row[name]
                for name in ("probability", "risk_band", "model_version", "threshold")
            },
            "top_feature": top_feature,
            "top_direction": "higher" if row[top_feature] >= 0 else "lower",
            "amount": stored_payment.get("amount"),
            "currency": stored_payment.get("currency"),
            "merchant_ref": merchant_refs.get(stored_payment.get("merchant_id")),
        }
