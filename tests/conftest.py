"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from salesmart.session import build_session
from tests.support.datasets import EdgeCaseData, dataset_path, write_folder

# Each entry is a subdirectory of TEST_DATA_DIR, "empty", or "awkward" followed by a seed.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.001,awkward1").split(",")
# The tests run thousands of tiny jobs, which don't benefit from the JVM's optimizing compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "salesmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=DATASETS)
def folder(request, tmp_path_factory):
    """Return a dataset directory containing all tables."""
    name = request.param
    if name == "empty":
        return write_folder(tmp_path_factory.mktemp(name))
    if name.startswith("awkward"):
        return EdgeCaseData(int(name.removeprefix("awkward"))).write(
            tmp_path_factory.mktemp(name)
        )
    return dataset_path(name)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
