"""Test that the documented list of reports matches the catalog."""

import re
from pathlib import Path

from tunelift.catalog import all_reports, get_docstring_summary


def test_docs_list_every_report_with_module_and_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    documented = re.findall(
        r"^\| \[`(\w+)`]\(\.\./(.+)\.py\) \| (.+) \|$", markdown, re.MULTILINE
    )
    expected = [
        (name, func.__module__.replace(".", "/"), get_docstring_summary(func))
        for name, func in all_reports().items()
    ]
    assert sorted(documented) == expected
