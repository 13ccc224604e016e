import pytest

from tests import catalogue
from tests.support import run_reference_sql, get_queries_by_name, running, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def catalogue_dir(tmp_path_factory):
    """Return a directory of small synthetic tables, each containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("catalogue")
    catalogue.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def result(request, spark, catalogue_dir):
    """Yield a lookup of catalogue results for each query with a ``test_<query>`` in the module."""
    query_names = [
        name.removeprefix("test_")
        for name in vars(request.module)
        if name.startswith("test_")
    ]
    with running(spark, get_queries_by_name(query_names), catalogue_dir) as get_result:
        yield get_result


@pytest.fixture(scope="session")
def training_rows(catalogue_dir):
    """Return the DuckDB reference training rows, with each row's split name in ``part``."""
    rows = run_reference_sql("prepare_training_table", catalogue_dir)
    splits = (
        run_reference_sql("validation_split", catalogue_dir)
        .set_index("drug_id")
        .split_name
    )
    return rows.assign(part=rows.drug_id.map(splits))


@pytest.fixture(scope="session")
def scoring_rows(catalogue_dir):
    return run_reference_sql("prepare_scoring_table", catalogue_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
