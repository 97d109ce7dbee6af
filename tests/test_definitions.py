"""Check that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from gustline.queries.catalog import all_queries
from gustline.queries.definitions import resolve_definition, has_definition
from tests import awkward
from tests.support import assert_same_rows, data_dir, submit_selected_queries, run_sql


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "given":
        return data_dir("sf0.01")
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return submit_selected_queries(request, spark, all_queries(), folder)


@pytest.mark.parametrize("name", list(filter(has_definition, all_queries())))
def test_query_matches_sql_definition(results, folder, name):
    actual = results[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(folder, resolve_definition(name)))
