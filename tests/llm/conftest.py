"""Fixtures for the corpus operator tests."""

import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelstats.llm.bpe.vocabulary import Vocabulary
from reelstats.llm.data_folder import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.corpora import LARGE_SCALE_CONF
from tests.support import settings

# Use deterministic examples, and disable time limits because Spark keeps the machine under load.
hypothesis.settings.register_profile(
    "corpus",
    database=None,
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("corpus")


@pytest.fixture
def at_scale(spark) -> Iterator[SparkSession]:
    """The Spark session, configured to plan queries as it would for large tables."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """The default tokenizer's vocabulary, loaded by this library."""
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The default tokenizer, loaded by the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
