import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from chartlake.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec()
