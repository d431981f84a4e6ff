import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def make(rows, partitions=3):
        full = [(i, text, "en", f"site{(i or 0) % 3}", len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENT).repartition(partitions)

    return make
