import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from comparison import DATA_ROOT, duck_for

SF = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tremor-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tremor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return SF


ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def duck():
    return duck_for(SF)


@pytest.fixture(scope="session", params=[SF, ODD], ids=["sf0.01", "odd"])
def any_dir(request):
    return request.param
