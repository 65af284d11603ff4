"""Test that partitioned, iterative and stateful reports match their SQL definitions despite repeated shuffle loss."""

import pytest

from tests.comparison import assert_same_rows, run_sql_definition
from tests.failures import losing_machines
from tunelift.catalog import all_reports


@pytest.mark.parametrize(
    "name",
    [
        "poll_change_detection",
        "channel_facts_asof",
        "song_identity_groups",
        "stream_channel_trend",
    ],
)
def test_report_recovers_from_lost_shuffle_output(spark, odd_dir, as_if_large, name):
    expected = run_sql_definition(name, odd_dir)
    with losing_machines(spark):
        assert_same_rows(all_reports()[name](spark, odd_dir), expected)
