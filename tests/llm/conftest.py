import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hitscope.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
