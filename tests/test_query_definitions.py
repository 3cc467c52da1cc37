"""Check that every query with a SQL definition returns the same results as that SQL."""

from inspect import getmembers, isfunction

import pytest

from tests.support import assert_matches_sql
from tillwise.queries import churn_model, deliveries, invoices, retail, subscribers
from tillwise.queries.definitions import load_definitions

DEFINITIONS = load_definitions()
QUERIES = {
    name: function
    for module in (retail, invoices, deliveries, subscribers, churn_model)
    for name, function in getmembers(module, isfunction)
    if name in DEFINITIONS
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), DEFINITIONS[name], data_dir)
