import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCUMENTS = StructType([StructField(n, LongType() if n in ("doc_id", "n_chars") else StringType()) for n in ("doc_id", "text", "lang", "source", "n_chars")])


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture()
def table(spark):
    """Makes a documents table of (doc_id, text) or longer rows."""

    def make(*rows):
        return spark.createDataFrame([(*r, *(None,) * (5 - len(r))) for r in rows], DOCUMENTS)

    return make
