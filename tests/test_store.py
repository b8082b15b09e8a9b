from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from riskloom.operators.skew import KeyFilter
from riskloom.sources import store as store_module
from riskloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from riskloom.sources.store import CommitConflict
from tests.builders import alert, collect_column, make_decision, make_store, make_table


def count_scanned_rows(executed_df) -> int:
    scan = executed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = make_store(spark, tmp_path)
    failing_df = make_table(spark, "alerts", [alert("a")]).withColumn(
        "status", F.raise_error(F.lit("stopped"))
    )
    decisions_df = make_table(
        spark, "review_decisions", [make_decision("d", "a", "legitimate")]
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            append={"review_decisions": decisions_df, "alerts": failing_df},
            progress={"step": 1},
        )
    assert store.latest().read("review_decisions").isEmpty()
    assert store.latest().progress == {}


def test_concurrent_write_raises_commit_conflict(spark, tmp_path):
    first_writer = make_store(spark, tmp_path)
    second_writer = first_writer.latest()
    first_writer.commit(append={"alerts": make_table(spark, "alerts", [alert("a")])})
    with pytest.raises(CommitConflict):
        second_writer.commit(
            append={"alerts": make_table(spark, "alerts", [alert("b")])}
        )
    assert collect_column(second_writer.latest().read("alerts"), "id", "id") == ["a"]


def test_run_on_latest_retries_after_commit_conflict(spark, tmp_path):
    store = make_store(spark, tmp_path)

    def increment_count(snapshot):
        if "count" not in snapshot.progress:
            store.commit(progress={"count": 10})
        snapshot.commit(progress={"count": snapshot.progress.get("count", 0) + 1})

    store.run_on_latest(increment_count)
    assert store.latest().progress == {"count": 11}


def test_merging_small_folders_keeps_latest_row_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    store = make_store(spark, tmp_path, alerts=[alert("a"), alert("b")])
    store.commit(
        append={"alerts": make_table(spark, "alerts", [alert("c"), alert("d")])}
    )
    updated_alerts = [alert("a", status="in_review"), alert("c", status="closed")]
    store.commit(upsert={"alerts": make_table(spark, "alerts", updated_alerts)})
    previous_snapshot_df = store.read("alerts")
    store.commit(
        upsert={"alerts": make_table(spark, "alerts", [alert("a", status="closed")])}
    )
    store.commit(append={"alerts": make_table(spark, "alerts", [alert("e")])})

    assert collect_column(store.read("alerts"), "status", "id") == [
        "closed",
        "open",
        "closed",
        "open",
        "open",
    ]
    assert len(store.read("alerts").inputFiles()) == 2
    assert collect_column(previous_snapshot_df, "status", "id") == [
        "in_review",
        "open",
        "closed",
        "open",
    ]


def test_scratch_data_uses_checkpoint_folder_and_is_deleted_on_scope_exit(spark):
    unscoped_folder = create_scratch_folder(spark, "kept")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "temporary")
        assert (
            str(get_checkpoint_folder(spark)).removeprefix("file:")
            in materialize(spark.range(3)).inputFiles()[0]
        )
    assert unscoped_folder.exists() and not scoped_folder.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)


def test_compaction_preserves_rows_and_removes_merge_on_read_join(
    spark, tmp_path, capsys
):
    store = make_store(spark, tmp_path, alerts=[alert("a"), alert("b")])
    store.commit(
        upsert={"alerts": make_table(spark, "alerts", [alert("a", status="closed")])}
    )
    store.compact()
    store.read("alerts").explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_column(store.read("alerts"), "status", "id") == ["closed", "open"]


def test_point_lookup_scan_size_is_independent_of_table_size(spark, tmp_path):
    def measure_lookup_scan() -> int:
        key_filter = KeyFilter(spark.sql("SELECT md5('5')"))
        matched_df = (
            store.read("stored_transactions")
            .filter(key_filter.admits("id"))
            .select("id")
        )
        assert len(matched_df.collect()) == 1
        return count_scanned_rows(matched_df)

    store = make_store(spark, tmp_path)
    scanned_row_counts = []
    for start in range(0, 150_000, 50_000):
        payments_df = spark.range(start, start + 50_000, 1, 2).selectExpr(
            "md5(string(id)) AS id"
        )
        store.commit(append={"stored_transactions": payments_df})
        scanned_row_counts.append(measure_lookup_scan())
    assert scanned_row_counts[0] == scanned_row_counts[-1] < 25_000


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_merged_and_compacted_payments_are_clustered_by_event_time(
    spark, configure, tmp_path, monkeypatch, change
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(store_module, "MERGE_WIDTH", 2)
    store = make_store(spark, tmp_path)
    for start in range(2):
        hours_df = spark.range(start, 16_000, 2)
        payments_df = hours_df.selectExpr(
            "md5(string(id)) AS id", "timestamp_seconds(3600 * id) AS event_time"
        )
        store.commit(**{change: {"stored_transactions": payments_df}})
    store.compact()

    last_month_df = (
        store.read("stored_transactions")
        .filter("event_time >= timestamp_seconds(3600 * 15280)")
        .select("id")
    )
    assert (
        len(last_month_df.collect()) == 720
        and store.read("stored_transactions").count() == 16_000
    )
    assert count_scanned_rows(last_month_df) < 4_000
