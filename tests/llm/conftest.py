import os

import pytest


@pytest.fixture(scope="session")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, with a column more that clashes with names the
    operators use."""

    def make(rows):
        table = [(i, text, "en", source, None, 7) for i, text, source in rows]
        return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, hash long")

    return make
