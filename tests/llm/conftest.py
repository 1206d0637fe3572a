import pytest


@pytest.fixture()
def docs(spark):
    """Build a documents table from (doc_id, text) pairs or dicts with more columns."""

    def build(*rows):
        full = [
            {"doc_id": None, "text": None, "lang": None, "source": None, "n_chars": None}
            | (r if isinstance(r, dict) else {"doc_id": r[0], "text": r[1]})
            for r in rows
        ]
        return spark.createDataFrame(
            [tuple(r.values()) for r in full], "doc_id long, text string, lang string, source string, n_chars long"
        )

    return build
