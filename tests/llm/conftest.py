"""Shared fixtures for the public tokenizer files."""

import os
from pathlib import Path

import pytest
import tokenizers


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a function that encodes a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
