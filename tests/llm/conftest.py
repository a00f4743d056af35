from __future__ import annotations

import os
from pathlib import Path

import pytest
import tokenizers

from tillhouse.llm.bpe import DEFAULT_TOKENIZER, Tokenizer


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)
