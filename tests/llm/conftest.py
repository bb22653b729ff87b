import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Make a table of documents: (doc_id, text) rows, with a column that clashes with result names."""
    def make(rows):
        return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id bigint, text string, component_id string")
    return make
