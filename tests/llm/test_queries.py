"""Tests for the corpus queries, compared with their reference SQL statements."""

import pytest

from graphkiln.llm import queries, queries_sql
from tests.support import assert_same_table, run_sql

QUERY_SQL_PAIRS = [
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
    (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(query(spark, sample_dir), run_sql(statement, sample_dir))
