"""Scratch stores, datasets and reference dates for queries that run a job."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from riskloom.plans.features import build_feature_dataset
from riskloom.sources.dataset import FeatureDataset
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.snapshot import Snapshot
from riskloom.sources.store import Store
from riskloom.sources.tables import read_history

# Snapshot time of the operational tables, and the end of the following month of requests.
STORE_TIME = datetime(2025, 9, 1, tzinfo=UTC)
MONTH_END = datetime(2025, 10, 1, tzinfo=UTC)


def create_scratch_store(spark: SparkSession, folder: str) -> Store:
    return Store.create(spark, create_scratch_folder(spark, "store"), folder)


def create_scratch_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    return Snapshot(spark, create_scratch_folder(spark, "snapshot")).write(
        *read_history(spark, folder)
    )


def create_scratch_dataset(spark: SparkSession, folder: str) -> FeatureDataset:
    return build_feature_dataset(
        spark,
        create_scratch_snapshot(spark, folder).folder,
        create_scratch_folder(spark, "dataset"),
    )
