import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source), with columns that clash with names used inside."""
    def build(rows):
        wide = [(*row, *([None] * (4 - len(row))), "x", 1, 2) for row in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string, name string, size long, hash long")
    return build
