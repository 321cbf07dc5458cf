import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shelfspark.session import local_session

    session = local_session("shelfspark-tests", cores=8, checkpoint_dir=tempfile.mkdtemp(prefix="shelfspark-tests-"))
    session.conf.set("spark.sql.shuffle.partitions", "8")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def pages(spark):
    """Build a parsed-pages frame from (url, html) pairs."""
    from shelfspark.operators.extract import extract_elements

    def make(rows, region=None):
        df = spark.createDataFrame(
            [(i + 1, url, region, html) for i, (url, html) in enumerate(rows)],
            "capture_id long, url string, store_region string, html string",
        )
        return extract_elements(df)

    return make
