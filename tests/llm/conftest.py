import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts or (id, text) pairs, with extra
    columns named like those that operators return."""
    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", None, None, "extra", "extra", "extra") for i, t in rows],
                                     DOCUMENT + ", id string, fingerprint string, digest string")
    return build


@pytest.fixture(scope="session")
def corpus(spark):
    """The small documents table that comes with the test data."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
