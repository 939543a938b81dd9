import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakestar.llm.tokenizing import load_vocabulary


@pytest.fixture(scope="session")
def stored_texts(city):
    """Return the text of every document in the test dataset, keyed by ``doc_id``."""
    table = pq.read_table(f"{city}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def stored_labels(city):
    return pq.read_table(f"{city}/labels.parquet").to_pandas()


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
