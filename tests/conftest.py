import os
from pathlib import Path

import pytest

from quayside.distributed.scratch import CHECKPOINT_SETTING
from quayside.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.by_hand import make_query_checker
from tests.support.scans import RETAIN_ALL_STAGES_CONFIG

# The tests run thousands of tiny jobs, for which the C2 JIT compiler costs more than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=1g"
    " -XX:+UseSerialGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            **RETAIN_ALL_STAGES_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session with an extreme UTC offset and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def source(request, sources):
    """Return a (session, data directory) pair, parametrized over sample and edge-case data."""
    return sources[request.param]


@pytest.fixture(scope="session")
def sources(spark, data_dir, harsh_spark, awkward_dir):
    return {"ordinary": (spark, data_dir), "awkward": (harsh_spark, awkward_dir)}


@pytest.fixture
def check(spark, tmp_path):
    return make_query_checker(spark, tmp_path)
