import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus(data_folder):
    """Return the directory of the generated documents, embeddings and pages."""
    return data_folder


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
