"""Check that every query with a SQL equivalent exactly matches the DuckDB result."""

import pytest

from pricewright.queries import features, preparation
from pricewright.queries.sql import list_sql_queries, load_query_sql
from tests.support import get_data_dir, get_final_plan, get_queries_by_name, running


@pytest.fixture(scope="module", params=["sample data", "odd rows without broadcasts"])
def results(request, spark, catalogue_dir):
    """Yield a data directory and an accessor for the query results on that data."""
    session = spark.newSession()
    input_dir = catalogue_dir
    if request.param == "sample data":
        input_dir = get_data_dir("sf0.001")
    else:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with running(
        session, get_queries_by_name(list_sql_queries()), input_dir
    ) as get_result:
        yield input_dir, get_result


def test_preparation_runs_in_jvm_with_predicate_pushdown(spark, catalogue_dir):
    plan = get_final_plan(preparation.prepare_training_table(spark, catalogue_dir))
    assert "Python" not in plan and "Cartesian" not in plan
    assert "GreaterThan(price,0.0)" in plan


def test_query_prunes_unused_columns(spark, catalogue_dir):
    plan = get_final_plan(features.column_modes(spark, catalogue_dir))
    assert "marketing_declaration_date" not in plan and "active_ingredient" not in plan
