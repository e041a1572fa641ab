import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def stored_rows(corpus_dir):
    """Return a function that reads selected columns of a generated table as row tuples."""

    def read_rows(table, *columns):
        return list(
            zip(
                *pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
