import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cohortflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(autouse=True)
def _needs_folder(request):
    """Skip a case whose table folder (such as the small folder of odd rows)
    is not present under TEST_DATA_DIR."""
    callspec = getattr(request.node, "callspec", None)
    if callspec is None:
        return
    root = os.environ["TEST_DATA_DIR"]
    for value in callspec.params.values():
        if isinstance(value, str) and value in ("odd", "sf0.001", "sf0.01", "sf0.1"):
            if not os.path.isdir(os.path.join(root, value)):
                pytest.skip(f"no {value} folder under TEST_DATA_DIR")
