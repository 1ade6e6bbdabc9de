import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from playlog.schemas import LOG_COLUMNS

LOG_TABLES = [t for t in LOG_COLUMNS if t not in ("sdv_end", "partner_setup", "partner_response", "partner_log")]


def data_root(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="playlog-tests-")
    s = (SparkSession.builder.master("local[4]").appName("playlog-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)
