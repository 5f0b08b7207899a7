import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from orderloom.llm import byte_bpe, queries
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with extra columns that collide with the operators' column names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    make_documents(spark, make_edge_case_rows()).withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus(given):
    return given("sf0.01")


@pytest.fixture(scope="session")
def ranks(spark):
    return byte_bpe.read_ranks(spark, queries.vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def merge_by_rank(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
