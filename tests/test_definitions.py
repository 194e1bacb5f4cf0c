"""Every query returns the columns that its documentation names and the rows that its SQL definition gives."""

import inspect
import re
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.tables import physical_plan, rows_of
from tillroll.catalog import LOADS, QUERIES, REPORTS
from tillroll.definitions import sql_definition

RESULTS_PAGE = Path(__file__).parents[1] / "docs" / "results.md"

QUERIES_WITH_LOOKUPS = """linked_account_groups course_daily_kpis course_copurchase_pairs frequent_course_bundles consumer_lag
    access_top_paths checkout_funnel approx_heavy_addresses page_flow_rank strict_order_load payment_propensity_model
    access_bot_detection stream_blocked_user_kpis offset_commit_audit counter_corrections""".split()


def documented_columns(query) -> tuple[list[str], list[str]]:
    """All columns, and those that identify a row."""
    cell = re.search(
        rf"`{query.__name__}` \|.*\| (.*) \|", RESULTS_PAGE.read_text("utf-8")
    ).group(1)
    return re.findall(r"\w+", cell), re.findall(r"\*\*(\w+)\*\*", cell)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_its_documentation_and_definition(
    spark, small_tables, written_plans, query
):
    result = query(spark, small_tables)
    columns, key = documented_columns(query)
    keys = list(map(repr, result.select(key).collect()))
    assert result.columns == columns
    assert len(set(keys)) == len(keys)
    if definition := sql_definition(query):
        assert_matches_sql(result, definition, small_tables)
    for plan in [*written_plans, physical_plan(result)]:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query", [query for query in REPORTS + LOADS if sql_definition(query)]
)
def test_batch_query_matches_its_definition_on_odd_rows(spark, odd_tables, query):
    assert (
        assert_matches_sql(query(spark, odd_tables), sql_definition(query), odd_tables)
        > 0
    )


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if query.__name__ in QUERIES_WITH_LOOKUPS]
)
def test_a_query_with_lookups_gives_the_same_rows_when_nothing_may_be_broadcast(
    spark, odd_tables, request, query
):
    def result() -> list[tuple]:
        settings = (
            {"test_from": "20240310"}
            if "test_from" in inspect.signature(query).parameters
            else {}
        )
        return rows_of(query(spark, odd_tables, **settings))

    def about(value):
        return pytest.approx(value, abs=1e-3) if isinstance(value, float) else value

    expected = [tuple(map(about, row)) for row in result()]
    request.getfixturevalue("no_shortcuts")
    assert result() == expected != []
