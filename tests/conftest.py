from __future__ import annotations

import os
from itertools import takewhile
from pathlib import Path

import pytest

from eventwarden.session import build_session
from eventwarden.sources.scratch import scratch_scope
from tests.building import write_tables
from tests.unruly import write_dirty_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    spark = build_session(
        "eventwarden tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Fail any plan that contains an accidental cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the rows Spark has read from files since the test began."""
    context = spark.sparkContext._jsc.sc()

    def iter_stage_metrics():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.inputRecords()

    # Stages are listed newest first.
    last_stage_id, _ = next(iter_stage_metrics(), (-1, 0))
    return lambda: sum(
        rows
        for _, rows in takewhile(
            lambda stage: stage[0] > last_stage_id, iter_stage_metrics()
        )
    )


@pytest.fixture(scope="session")
def samples():
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def unruly(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("unruly"), seed=1)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on a new source directory containing the given events and other tables."""

    def run_job(job, events, **tables):
        source_dir = tmp_path_factory.mktemp("source")
        return job(spark, write_tables(source_dir, app_events=events, **tables))

    return run_job


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
