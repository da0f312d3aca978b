import os

import pytest
from tokenizers import Tokenizer

from pulselake.llm.queries import TOKENIZER_FILE
from pulselake.llm.tokens import broadcast_encoder


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def encoder(spark):
    return broadcast_encoder(spark, TOKENIZER_FILE)
