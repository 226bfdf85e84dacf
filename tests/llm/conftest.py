"""Fixtures for the text operator tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from ordermill.llm.queries import get_word_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return get_word_tokenizer_path()
