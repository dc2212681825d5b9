import os

import pytest

from hopscope.session import get_session
from tests.support.awkward import make_edge_case_tables
from tests.support.site import Site
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, which gain nothing from large memory pages or the optimising JIT.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def plain_session(spark):
    """A fresh session that the library has not used yet, with Spark's default of one open file per writer."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    return session


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail any job that passes an Arrow batch larger than 4 MiB to or from a Python task."""
    dataframe_class = type(spark.range(0))
    map_in_arrow = dataframe_class.mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_with_size_check)


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with realistic traffic."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Sample tables at ten times the scale, for models that need more training examples."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with ties, nulls, duplicates, invalid IDs and corrupt files."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def site(spark, tmp_path_factory):
    return Site(spark, tmp_path_factory.mktemp("site"))


@pytest.fixture
def store(site, tmp_path):
    return site.new_store(tmp_path / "store")
