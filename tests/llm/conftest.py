import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture
def odd_documents(spark):
    """Return null, empty, duplicate and very long texts, with null, duplicate and negative IDs."""
    return spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).coalesce(3)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA).coalesce(1)
