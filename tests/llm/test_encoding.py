"""Test that word-by-word encoding yields the same token IDs as encoding full texts with ``tokenizers``."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sharetrail.llm import encoding
from sharetrail.llm.encoding import Encoder
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

FRAGMENTS = [
    *"ab A1,.'!\n\r\t\x00\x1c\x85\xa0éßİΣĠ中́᠎  　🌼",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += ["\x01", "\x00 \x01"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=20,
)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(
        pa.array(["ignored", *texts], pa.string())[1:], end_id=2
    )
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request, vocabularies):
    tokenizer_json = (vocabularies / request.param).read_bytes()
    return Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(edge_case_texts)
def test_token_ids_match_reference_tokenizer(both, texts):
    assert_same_ids(*both, texts)


def test_cache_eviction_and_block_size_do_not_change_ids(both, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 1500)
    monkeypatch.setattr(encoding, "_WORDS_PER_BLOCK", 700)
    assert_same_ids(*both, [text or "" for _, text, *_ in EDGE_CASE_ROWS])
    assert 0 < both[0]._known.nbytes <= 1500


def test_special_tokens_can_be_encoded_as_plain_text(vocabularies):
    tokenizer_json = (vocabularies / "byte_bpe_50k.json").read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    assert_same_ids(
        Encoder(tokenizer_json, special_as_text=True),
        tokenizer,
        ["a<|endoftext|> <|endoftext|>b"],
    )


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_falls_back_to_full_text_for_context_dependent_tokenizers(vocabularies, change):
    config = json.loads((vocabularies / "byte_bpe_50k.json").read_bytes())
    config["pre_tokenizer"] |= change
    tokenizer_json = json.dumps(config).encode()
    assert_same_ids(
        Encoder(tokenizer_json),
        Tokenizer.from_buffer(tokenizer_json),
        [generate_text(1, 30) + ", and.\nmore", "", "a\nb"],
    )
