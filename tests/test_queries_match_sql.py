"""Check that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from starsift.plans.catalog import QUERIES, get_reference_sql
from tests.support import assert_same_rows, run_sql

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_is_independent_of_file_layout(spark, name, small_dir, scattered_dir):
    assert_same_rows(
        QUERIES[name](spark, scattered_dir),
        run_sql(small_dir, get_reference_sql(QUERIES[name])),
    )
