"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "identity row order copies kept size node place digest score start ids line pool rank _salt part key".split()


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return edge-case documents with extra columns whose names could collide with an operator's own."""
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])
