import random

import pytest
from pyspark.sql import functions as F

from tidewire.llm.tokenizing import default_vocabulary

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    return default_vocabulary()


@pytest.fixture(scope="session")
def sf_documents(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet")


def prose(seed, words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Random words, made up for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty, blank and very long texts, repeated rows."""
    long = " ".join(prose(1, 60_000))
    rows = [
        (1, None, "en", "src0", None), (2, "", None, "src0", 0), (3, " \n\t ", "en", None, 4), (4, "one", "de", "src1", 3),
        (5, long, "en", "src0", len(long)), (6, " ".join(prose(2, 300)), "en", "src1", 1),
        (6, " ".join(prose(2, 300)), "en", "src1", 1), (None, "no id here " * 9, "fr", "src2", 5), (None, None, None, None, None),
        (7, "Ünï\u0301 côdé 漢字 \u2003 x\u00a0y 12345 <|endoftext|> don't 'S", "es", "src3", 9), (8, "ONE", "de", "src1", 3)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    # Columns whose names the operators use themselves.
    return docs.withColumns({c: F.lit("x") for c in ("kept", "n_words", "component_id", "budget", "ids", "length", "tokens")})
