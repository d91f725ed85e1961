"""The session of the parent folder's tests, and small tables."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def table(spark):
    """Make a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
