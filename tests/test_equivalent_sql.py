"""Every catalog query with a SQL equivalent returns the same result as that SQL."""

import pytest

from tests.comparison import assert_matches_sql
from tripstrata.plans.catalog import all_queries, load_equivalent_sql

QUERIES = {
    name: query for name, query in all_queries().items() if load_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, data_dir, database, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), database, load_equivalent_sql(query))
