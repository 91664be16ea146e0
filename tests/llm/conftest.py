"""Fixtures for the tokenizer and temporary storage of intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from tokenizers import Tokenizer

from salesloom.llm.frames import Store, temp_tables
from salesloom.llm.queries import load_training_vocabulary
from salesloom.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_training_vocabulary()


@pytest.fixture(scope="session")
def ids_of(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a function that gets a document's expected token ids directly from the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def store(spark) -> Iterator[Store]:
    with temp_tables(spark, "test") as store:
        yield store
