import pytest
from pyspark.ml.wrapper import JavaEstimator

from monthwise.session import build_session
from tests import samples
from tests.support import (
    HOT_KEY_SETTINGS,
    FitTracker,
    configured,
    sample_data_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_groups(spark):
    with configured(spark, HOT_KEY_SETTINGS):
        yield


@pytest.fixture
def fit_log(monkeypatch):
    tracker = FitTracker()
    original_fit = JavaEstimator._fit

    def tracked_fit(estimator, df):
        with tracker.running():
            return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", tracked_fit)
    return tracker


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"), kpi_reports=samples.make_synthetic_reports()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
