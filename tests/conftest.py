import inspect
import os

import pytest
from pyspark.cloudpickle import cloudpickle

from tests.support import odd_tables
from tests.support.frames import build_local_session


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Local workers could import the library, so refuse to send them any of its code by name alone."""
    reduce = cloudpickle.Pickler.reducer_override

    def reduce_or_refuse(pickler, value):
        if (
            inspect.ismodule(value)
            or inspect.isclass(value)
            or inspect.isfunction(value)
        ):
            is_ours = (getattr(value, "__module__", None) or value.__name__).startswith(
                "sparkrefine"
            )
            assert not (
                is_ours and cloudpickle._should_pickle_by_reference(value)
            ), f"{value} does not travel"
        return reduce(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reduce_or_refuse)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.EMPTY_TABLE_ROWS
    )


@pytest.fixture(params=["odd", "empty", "generated"])
def data_dir(request, data_root, odd_dir, empty_dir):
    """Hand-made odd tables, tables without rows, and generated ones."""
    return {"odd": odd_dir, "empty": empty_dir, "generated": f"{data_root}/sf0.001"}[
        request.param
    ]


@pytest.fixture
def configure(spark):
    """A function that changes session settings until the test ends."""
    before = {}

    def change(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Small tables are neither broadcast nor merged into one partition, as large ones would not be."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
