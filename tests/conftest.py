import os
from pathlib import Path

import pytest

from hiremill import build_session
from hiremill.plans.output import Output
from hiremill.queries import catalog
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    STRESS_SPARK_CONF,
    make_table_df,
    run_queries_concurrently,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    derby_home = f"-Dderby.system.home={temp_dir}"
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which finish faster with the JVM's C2 JIT compiler disabled.
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {derby_home}",
        "spark.hiremill.buckets": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark):
    """Yield a session configured so that small inputs exercise the code paths used for large ones."""
    with session_settings(spark, STRESS_SPARK_CONF):
        yield spark


@pytest.fixture
def table(spark):
    """Return a factory that builds a crawler table from dicts, using defaults for omitted columns."""
    return lambda name, *rows: make_table_df(spark, name, rows)


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    edge_case_tables = generate_edge_case_tables(seed=7)
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(edge_case_tables, [])
        ),
    }


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs) -> str:
    """Parametrize tests over the sample, edge-case and empty data directories."""
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def result_of(spark, data_dirs, data_dir):
    """Return a lookup of query results on ``data_dir`` by name. Edge-case tables run with ``STRESS_SPARK_CONF``."""
    with session_settings(
        spark, STRESS_SPARK_CONF if data_dir == data_dirs["awkward"] else {}
    ):
        futures = run_queries_concurrently(catalog(), spark, data_dir)
    return lambda name: futures[name].result()
