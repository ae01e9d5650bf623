"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest

from cardsieve.llm.pieces import load_vocabulary
from cardsieve.llm.queries import PIECE_MODEL
from cardsieve.session import using_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with using_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield


@pytest.fixture(scope="session")
def documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="session")
def vocabulary(model_path):
    return load_vocabulary(model_path)
