"""Check that all queries accept empty tables and those with a fixed row set still return it."""

import pytest

from gustline.queries.catalog import all_queries
from gustline.queries.definitions import resolve_definition, has_definition
from tests import rows
from tests.support import assert_same_rows, submit_selected_queries, run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return rows.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark, folder):
    return submit_selected_queries(request, spark, all_queries(), folder)


@pytest.mark.parametrize("name", all_queries())
def test_query_accepts_empty_tables(results, folder, name):
    actual = results[name].result()
    if has_definition(name):
        assert_same_rows(actual, run_sql(folder, resolve_definition(name)))
    else:
        assert actual.num_rows == 0
