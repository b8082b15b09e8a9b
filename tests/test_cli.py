import json

import pytest

from riskloom.cli import COMMANDS, main
from riskloom.sources.store import Store
from tests.builders import (
    account,
    make_request_body,
    to_json_line,
    merchant,
    model,
    payment,
    make_requests,
    make_uuid,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str):
        main(command_line.split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_command_requires_path_arguments(command, capsys):
    with pytest.raises(SystemExit):
        main([command.__name__.replace("_", "-")])
    assert "required: --" in capsys.readouterr().err


def test_builds_dataset_from_generated_snapshot(run, tmp_path):
    assert (
        run(f"generate --rows 300 --seed 5 --output {tmp_path}/snapshot")["seed"] == 5
    )
    result = run(
        f"build-features --snapshot {tmp_path}/snapshot --output {tmp_path}/dataset"
    )
    assert (result["row_count"], result["fraud_count"], result["rejected_count"]) == (
        300,
        7,
        0,
    )


def test_imports_and_upserts_plain_jsonl(spark, run, tmp_path):
    for name, row in {
        "accounts": account(),
        "merchants": merchant(),
        "transactions": payment("p"),
    }.items():
        (tmp_path / f"{name}.jsonl").write_text(to_json_line(row))
    imported = run(f"import-snapshot --source {tmp_path} --output {tmp_path}/imported")
    tables_dir = write_tables(tmp_path / "tables", raw_transactions=[payment("p")])
    assert (
        imported["snapshot_id"]
        == run(f"export-snapshot --tables {tables_dir} --output {tmp_path}/out")[
            "snapshot_id"
        ]
    )
    for delivery_path in (tmp_path, f"{tables_dir}/snapshot_lines.parquet"):
        run(f"upsert-reference --store {tmp_path}/store --delivery {delivery_path}")
    assert [
        df.count()
        for df in Store(spark, tmp_path / "store").read_all("accounts", "merchants")
    ] == [1, 1]


def test_ingested_request_appears_in_dashboard_and_review_queue(run, tmp_path):
    requests = make_requests(make_request_body(amount=800))
    tables_dir = write_tables(
        tmp_path, model_versions=[model(status="candidate")], score_requests=requests
    )
    store_arg = f"--store {tmp_path}/store"
    run(f"create-store {store_arg} --tables {tables_dir}")
    run(f"activate-model {store_arg} --version v1")
    run(f"take-in {store_arg} --requests {tables_dir}/score_requests.parquet")
    [summary] = run(
        f"show-dashboard {store_arg} --start 2026-01-01T00:00Z --end 2026-01-02T00:00Z"
    )
    assert (summary["alert_count"], summary["amount_at_risk"]) == (1, "800.00")

    queue_command = f"show-queue {store_arg} --start 2026-01-01T00:00Z --end 2026-01-02T00:00Z --status open --min-risk 0.9"
    [open_alert] = run(queue_command)
    assert run(f"{queue_command} --after {open_alert['alert_id']}") == []
    assert (
        run(f"show-payment {store_arg} --id {make_uuid(1)}")[0]["alert_id"]
        == open_alert["alert_id"]
    )
    assert (
        run(f"show-payment {store_arg} --id {make_uuid(2)}")[0]["status"] == "not_found"
    )
    assert (
        run(f"show-alert {store_arg} --id {open_alert['alert_id']}")[0]["history"][0][
            "event_type"
        ]
        == "created"
    )
    with pytest.raises(ValueError, match="time zone"):
        run(
            f"show-dashboard {store_arg} --start 2026-01-01T00:00 --end 2026-01-02T00:00Z"
        )
