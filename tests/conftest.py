import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from larder.session import RECOMMENDED_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larder-tests-")
    b = SparkSession.builder.master("local[8]").appName("larder-tests")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    s = (
        b.config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
