"""Test that every named query with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from billfold.catalog import QUERIES
from billfold.statements import STATEMENT_FILES, build_statement
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(QUERIES.keys() & STATEMENT_FILES.keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(build_statement(name), sample_dir)
    )


@pytest.mark.usefixtures("far_time_zone", "tiny_hot_groups")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(build_statement(name), awkward_dir)
    )
