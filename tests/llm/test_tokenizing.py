"""Tests that word-by-word encoding produces the same token IDs as the reference tokenizer."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesloom.llm import tokenizing
from salesloom.llm.tokenizing import TextEncoder, Vocabulary
from tests.llm.support import unpack_token_ids, edge_case_documents, prose

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\xa0\u0301aİΣ.,)!", "'s", "<|endoftext|>"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    return [
        unpack_token_ids(ids) for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    small_cache_encoder = TextEncoder(vocabulary)
    for seed in (1, 2, 1, 3):
        assert encode_texts(small_cache_encoder, [prose(seed, 400)]) == [
            ids_of(prose(seed, 400))
        ]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [text or "" for _, text, _ in edge_case_documents()]
    expected = [
        [*encoding.ids, 7] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert encode_texts(TextEncoder(Vocabulary.from_file(path, 7)), texts) == expected


def test_uses_uint16_only_when_all_ids_fit(vocabulary):
    assert vocabulary.narrowest_type() == "<u2"
    assert Vocabulary(vocabulary.definition, 70_000).narrowest_type() == "<u4"
