import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hitscope.operators.materialize import MAX_BROADCAST_ROWS_KEY
from hitscope.session import get_spark_session
from tests import catalogues
from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        "hitscope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Keep small test data split across multiple partitions, as large data would be.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            # Fail on codegen errors instead of falling back to slower interpreted execution.
            "spark.sql.codegen.fallback": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the sample, edge-case and empty data directories, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."
        )
    paths = {
        name: Path(os.environ["TEST_DATA_DIR"], name)
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    for name, tables in (
        ("awkward", catalogues.make_edge_case_tables()),
        ("empty", {}),
    ):
        paths[name] = catalogues.write_data_dir(tmp_path_factory.mktemp(name), tables)
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(settings):
    """Disable size-based broadcasting to exercise the code paths for large intermediate results."""
    settings(MAX_BROADCAST_ROWS_KEY, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of DataFrames written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
