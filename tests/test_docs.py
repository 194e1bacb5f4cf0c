"""Test that the README stays in sync with the query and job catalog."""

import re
from pathlib import Path

from tillroll.catalog import QUERIES, STREAM_JOBS


def test_readme_lists_every_query_and_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    documented_names = set(re.findall(r"`([\w-]+)`", readme))
    assert {
        query.__name__ for query in QUERIES
    } | STREAM_JOBS.keys() <= documented_names
