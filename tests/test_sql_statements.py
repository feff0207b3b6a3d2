"""Check each query against its reference SQL statement, where one exists."""

import pytest

from tagweave.plans import catalog
from tests.support import assert_rows_equal, run_sql


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "query", [q for q in catalog.queries().values() if catalog.get_reference_sql(q)]
)
def test_query_matches_reference_sql(query, result, data_dir):
    columns, expected = run_sql(catalog.get_reference_sql(query), data_dir)
    assert result.column_names == columns
    assert_rows_equal(result, expected)
