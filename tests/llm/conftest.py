import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from quayside.llm import bpe


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
