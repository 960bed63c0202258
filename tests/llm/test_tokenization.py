"""Test that per-word encoding produces the same token IDs as full-text encoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from riskloom.llm.tokenization import WordEncoder, resolve_tokenizer_path
from tests.llm.samples import generate_text

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000\u200b\u0301\u0338",
    *".,;:!?'\"-<|=1aAsSéßİΣ漢🙂",
    *("  ", " the", "The", "'ll", "'s", "ing", " ΟΔΟΣ", "ᄀ", "ᅡ", "<|endoftext|>"),
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join) | st.text()
)


def _assert_token_ids_match(
    tokenizer: Tokenizer, encoder: WordEncoder, texts: list[str]
) -> None:
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets)[1:-1]] == expected


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def coders(request) -> tuple[Tokenizer, WordEncoder]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(texts=_TEXTS_STRATEGY)
def test_matches_tokenizer_on_arbitrary_texts(coders, texts):
    _assert_token_ids_match(*coders, texts)


def test_cache_collisions_do_not_affect_token_ids(coders):
    tokenizer, _ = coders
    encoder = WordEncoder(tokenizer.to_str(), cached_words=4)
    for seed in range(60):
        _assert_token_ids_match(
            tokenizer, encoder, [generate_text(seed, seed % 7, "a b"), "x" * 3 * seed]
        )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    _assert_token_ids_match(
        tokenizer, WordEncoder(tokenizer.to_str()), ["One.\nTwo, three", ""]
    )
