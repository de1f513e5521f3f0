"""Tests that the documentation stays in sync with the query catalog."""

from pathlib import Path

from gaugeline.plans.catalog import QUERIES, get_query_description


def test_docs_list_every_query_with_its_description():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    expected_rows = (
        f"| `{name}` | {get_query_description(name).replace('``', '`')} |"
        for name in QUERIES
    )
    assert [row for row in expected_rows if row not in markdown] == []
