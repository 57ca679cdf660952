import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text, lang) rows, with a column whose name clashes with the operators' own."""

    def build(rows):
        rows = [(i, text, lang, "s", len(text or ""), "x") for i, text, lang in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string")

    return build
