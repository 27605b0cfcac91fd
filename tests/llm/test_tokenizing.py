import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm.tokenizing import Vocabulary, encoder
from coursecast.llm.workers import BoundedCache
from tests.llm.made_up import reference_token_ids

EDGE_CASE_FRAGMENTS = [
    "the",
    "Word",
    "ABC",
    "...",
    "'s",
    "23",
    *".,!'1<Ж \t\n\x0b\x1c\x85\xa0ée\u0301Σİß漢😀",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_full_text(name):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = encoder(vocabulary.definition, vocabulary.end_id, id_bytes=4)

    @given(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
            | st.text(max_size=3)
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(fragments):
        assert encode("".join(fragments).encode()) == reference_token_ids(
            "".join(fragments), name
        )

    assert_matches_reference()


def test_cache_respects_capacity_and_retains_oldest_entries():
    cache = BoundedCache(lambda key, _: key.upper(), capacity=8)
    words = [f"w{n}" for n in range(100)]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert len(cache) <= 8
    assert "w0" in cache
