import pytest

DOC = "doc_id long, text string, lang string, source string, score double, size string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source), with extra columns named like results."""
    def make(rows):
        full = [(i, t, *(list(rest) + [None, None])[:2], 0.5, "x") for i, t, *rest in rows]
        return spark.createDataFrame(full, DOC)
    return make
