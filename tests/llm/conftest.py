"""Fixtures for the LLM training data tests."""

import os

import pytest
from tokenizers import Tokenizer

from stargauge.runtime.session import setting


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "23"):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
