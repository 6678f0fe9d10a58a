"""Shared corpus and tokenizer fixtures."""

import pyarrow.parquet as pq
import pytest

from shelfwise.llm import bpe
from tests.llm import corpora


@pytest.fixture(scope="session")
def encoding():
    """The multilingual byte-level BPE vocabulary loaded from TOKENIZER_DIR."""
    return bpe.load_encoding()


@pytest.fixture(scope="session")
def documents(shop_dir):
    """The 1,000 documents of the sample corpus, as rows sorted by id."""
    return pq.read_table(f"{shop_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A synthetic corpus with nulls in every column, duplicate rows and ids, and a very long text."""
    return corpora.write(
        tmp_path_factory.mktemp("odd"), corpora.EDGE_CASE_ROWS, corpora.EDGE_CASE_ITEMS
    )
