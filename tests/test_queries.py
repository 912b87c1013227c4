"""Compare every deterministic query with an independent reference implementation in SQL or plain Python."""

from collections import Counter

import pytest

from hiremill.operators.open_columns import header_name
from hiremill.queries import catalog
from hiremill.queries.sql import has_sql
from tests import brute_force
from tests.support import assert_rows_equal, run_equivalent_sql

QUERIES_WITH_SQL = [name for name in catalog() if has_sql(name)]
QUERIES_WITH_BRUTE_FORCE = [name for name in catalog() if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(data_dir, result_of, name):
    expected = run_equivalent_sql(data_dir, name)
    assert all(list(row) == result_of(name).column_names for row in expected[:1])
    assert_rows_equal(result_of(name), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force_implementation(data_dir, result_of, name):
    assert_rows_equal(result_of(name), getattr(brute_force, name)(data_dir))


def test_company_csv_scan_preserves_every_cell_under_its_exact_header(
    data_dir, result_of
):
    cells = Counter(
        (row["is_edited"], row["file_id"], row["record_no"], header_name(column), value)
        for row in result_of("company_csv_scan").to_pylist()
        for column, value in list(row.items())[3:]
        if value is not None
    )
    assert cells == Counter(brute_force.parse_company_cells(data_dir))
