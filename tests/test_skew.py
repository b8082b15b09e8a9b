import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.skew import (
    SLICE_ROWS_SETTING,
    Ordering,
    join_aggregate,
    filter_new_rows,
)
from riskloom.session import apply_settings
from tests.builders import collect_by_key


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "whole_table"])
def test_running_aggregates_match_sequential_computation(spark, any_group_size, keys):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 4 + [None] * 3 + [f"cold-{n % 40}"]),
            rng.choice([None, 1, 1, 2, 3]),
            note,
        )
        for n, note in enumerate(rng.choices([None, "a", "b"], [30, 1, 1], k=800))
    ]
    df = spark.createDataFrame(rows, "id int, key string, time int, note string")
    result_df = Ordering.of(df, keys, ["time", "id"]).running(
        df, {"sum": F.col("id")}, {"last": F.col("note")}
    )

    actual = collect_by_key(result_df, "id")
    state_by_key = {}
    assert len(actual) == len(rows)
    for id, key, _, note in sorted(rows, key=lambda row: (row[2] or 0, row[0])):
        total, last_note = state_by_key.get(key if keys else None, (0, None))
        assert (actual[id]["sum"], actual[id]["last"]) == (total + id, last_note)
        state_by_key[key if keys else None] = (total + id, note or last_note)


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, configure):
    configure({SLICE_ROWS_SETTING: 1_000})
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 9000) AS key", "timestamp_micros(5) AS time"
    )
    slice_sizes_df = (
        Ordering.of(df, ["key"], ["time", "id"])
        .with_slice(df, "slice")
        .groupBy("key", "slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_000
    assert slice_sizes_df.filter("key >= 0 AND slice IS NOT NULL").isEmpty()


def test_small_window_partitions_are_not_sliced(spark):
    df = spark.range(1_000).selectExpr("id", "id % 10 AS key")
    assert not Ordering.of(df, ["key"], ["id"]).is_cut


def test_ordering_handles_empty_dataframe(spark):
    df = spark.range(0)
    assert (
        Ordering.of(df, [], ["id"]).running(df, total={"n": F.lit(1)}).collect() == []
    )


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_aggregate_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None,), ("",)], "key string")
    assert dict(join_aggregate(df, df.groupBy("key").count(), "key").collect()) == {
        None: None,
        "": 1,
    }


def test_filter_new_rows_excludes_existing_keys(spark):
    assert sorted(
        row.id
        for row in filter_new_rows(spark.range(5), spark.range(2, 100), "id").collect()
    ) == [0, 1]


def test_apply_settings_forces_skew_join_optimization_on_existing_session(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(config_key, "false")
    assert apply_settings(session).conf.get(config_key) == "true"
