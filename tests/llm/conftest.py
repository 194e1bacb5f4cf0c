import pytest

from tests.llm.texts import EDGE_CASE_DOCUMENTS, create_df, with_conflicting_columns
from tillroll.session import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and very long texts, duplicate texts/rows/IDs, column name conflicts."""
    return materialize(
        with_conflicting_columns(create_df(spark, EDGE_CASE_DOCUMENTS)).repartition(2)
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0))
