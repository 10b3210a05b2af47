"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    """Return the directory containing the public tokenizers' vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json and byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"])
