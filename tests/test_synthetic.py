import hashlib
import math
import statistics
from collections import Counter

import pytest
from riskloom.sources.synthetic import generate_history
from tests.comparison import assert_same_rows, collect_rows


def test_same_seed_generates_same_rows_regardless_of_partitioning(spark, configure):
    baseline = [collect_rows(df) for df in generate_history(spark, 42, 200)]
    configure({"spark.sql.leafNodeDefaultParallelism": 3})
    for expected, df in zip(baseline, generate_history(spark, 42, 200)):
        assert_same_rows(collect_rows(df), expected)
    scenario_counts = Counter(row["scenario"] for row in baseline[0])
    assert scenario_counts == {
        "normal": 195,
        "high_value_cross_border": 3,
        "rapid_velocity": 2,
    }
    other_seed_rows = collect_rows(generate_history(spark, 43, 200)[0])
    assert {row["amount"] for row in other_seed_rows} != {
        row["amount"] for row in baseline[0]
    }
