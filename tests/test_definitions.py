"""Test that every report with a SQL definition returns the same rows as that definition in DuckDB."""

import pytest

from tests.comparison import assert_same_rows, run_sql_definition
from tunelift.catalog import all_reports
from tunelift.definitions import list_definition_names

REPORTS = {
    name: report
    for name, report in all_reports().items()
    if name in list_definition_names()
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        REPORTS[name](spark, sample_dir), run_sql_definition(name, sample_dir)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_edge_cases_with_large_table_plan(
    spark, odd_dir, as_if_large, name
):
    expected = run_sql_definition(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(REPORTS[name](spark, odd_dir), expected)
