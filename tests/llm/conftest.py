import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents from (id, text) pairs; every third has no language or source."""
    def build(*rows):
        return spark.createDataFrame(
            [(i, t, None if k % 3 == 2 else "en", None if k % 3 == 2 else f"s{k % 2}", len(t or ""))
             for k, (i, t) in enumerate(rows)], DOCUMENT)
    return build
