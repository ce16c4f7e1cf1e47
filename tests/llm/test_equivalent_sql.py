import duckdb
import pytest

from tests.comparison import assert_matches_sql
from tripstrata.llm import queries
from tripstrata.plans.catalog import load_equivalent_sql

QUERIES = [
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
    queries.similar_documents,
    queries.top_collocations,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        assert_matches_sql(
            query(spark, data_dir), connection, load_equivalent_sql(query)
        )
