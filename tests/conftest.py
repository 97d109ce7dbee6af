from __future__ import annotations

import pytest

from gustline.config import RunConfig
from gustline.operators import stations
from gustline.session import build_session, materialize
from gustline.sources.warehouse import Warehouse
from tests import rows

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def master(spark):
    """Station master with A and B in Texas, and C in Minnesota."""
    return materialize(
        stations.build_station_master(
            stations.load_stations(rows.create_history_df(spark))
        )
    )


@pytest.fixture
def config(tmp_path):
    return RunConfig(output_root=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, config):
    return Warehouse(spark, config.output_root)
