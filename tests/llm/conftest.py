import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture
def tables(documents, scratch):
    """Writes such a table and returns its folder."""

    def write(rows):
        documents(rows).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return write
