import os
import uuid

import pytest

from broadsheet.plans.store import ArticleStore
from broadsheet.session import build_session
from tests import feed

# A zone far from UTC with daylight saving time, to catch results that depend on the session time zone.
SESSION_TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would coalesce small inputs into one partition, leaving slice boundaries untested.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "3g",
        # Tests run many short jobs, which are faster with the C1 compiler and a small young generation.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn384m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.log.level": "OFF",
    }
    # Use four threads and retry failed tasks once.
    session = build_session("local[4,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the generated feed with 4,000 articles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the generated feed with 40,000 articles."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small feed of edge-case rows, built at test time."""
    return feed.write(tmp_path_factory.mktemp("odd"), feed.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a feed with empty tables."""
    return feed.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, tmp_path, database):
    return ArticleStore(spark, str(tmp_path / "root"), database, "news")
