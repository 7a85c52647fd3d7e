"""Compare every query that can be expressed in SQL with its reference SQL definition."""

import pytest

from meterlake.queries.catalog import all_queries
from meterlake.queries.definitions import list_definition_names, load_definition
from tests.support import assert_matches_sql, values


def assert_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(
        all_queries()[name](spark, data_dir), load_definition(name), data_dir
    )


@pytest.mark.parametrize("name", list_definition_names())
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_reference_sql(spark, name, sample_dir)
