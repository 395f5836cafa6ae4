"""Fixtures that make small corpora exercise the large-input code paths."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from weighbridge.llm.parcels import MAX_FAN_IN
from weighbridge.llm.search import POSTINGS_PER_BLOCK
from weighbridge.llm.texts import BLOCK_BYTES


@pytest.fixture
def small_blocks(spark: SparkSession, as_if_large: None) -> Iterator[None]:
    conf_overrides = {
        BLOCK_BYTES.key: 12_000,
        POSTINGS_PER_BLOCK.key: 300,
        MAX_FAN_IN.key: 3,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
