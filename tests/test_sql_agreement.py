"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from retailcast import catalog
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(
    name for name in catalog.discover_queries() if catalog.get_query_sql(name)
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, folder, name, result):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, catalog.get_query_sql(name))
    assert folder == "empty_dir" or len(expected) > 0
    assert_same_rows(result, expected)
