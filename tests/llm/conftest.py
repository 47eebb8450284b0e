import pytest


@pytest.fixture()
def table(spark):
    """Documents from (doc_id, text, source), with a column whose name results use too."""
    return lambda rows: spark.createDataFrame([(i, t, None, s, "own") for i, t, s in rows],
                                              "doc_id bigint, text string, lang string, source string, n_words string")
