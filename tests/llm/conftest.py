import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows; the texts are made up for the tests."""

    def build(rows):
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Nulls in every column, empty and one-word texts, a long text, repeated rows and a repeated id."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    return documents([
        (None, None, None, None), (None, "text without an id", "en", "a"), (1, None, "en", "a"), (2, "", "en", None),
        (3, " \t\n", None, "b"), (4, "one", "en", "b"), (5, long, "en", "b"), (6, long, "de", "b"), (7, "one", "en", "c"),
        (7, "one", "en", "c"), (8, "same id, first text", "en", "c"), (8, "same id, second text", "en", "c"), (9, "…!? 123", "fr", "é"),
    ])
