import pytest

TEXTS = "doc_id long, text string, lang string, source string, n_chars long, _text_id string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function making a documents table; its last column clashes with a name that jobs may use."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "host", len(t or ""), "own") for i, t in rows], TEXTS)


@pytest.fixture(scope="session")
def odd(documents):
    """Null and empty texts, null ids, repeated rows, and one very long text."""
    long = "lorem ipsum dolor sit amet " * 20_000
    return documents([(1, None), (2, ""), (3, "   \n\t"), (None, "some text here"), (4, "Same Text."), (4, "Same Text."),
                      (5, "same text."), (6, long), (7, "word"), (8, None)])
