import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm.batches import CHUNK_BYTES, iter_chunks
from tieout.llm.suffix_automaton import SuffixAutomaton
from tieout.llm.words import NOT_SPACE, TokenizedTexts, hash_spans

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@property_test_settings
@given(st.lists(st.text("ab\x00é😀 \n\t\x0b\xa0", max_size=30), min_size=1, max_size=5))
def test_tokens_hashes_and_offsets_match_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], NOT_SPACE)
    expected = [
        (text_idx, token)
        for text_idx, text in enumerate(texts)
        for token in text.encode().split()
    ]
    assert list(zip(tokenized.owners, tokenized.spelled().to_pylist())) == expected

    tokens = [token for _, token in expected]
    assert (
        len(set(zip(tokenized.hashes(), tokens)))
        == len(set(tokenized.hashes()))
        == len(set(tokens))
    )
    indices = np.arange(len(expected))
    slices = [
        texts[i][start:end].encode()
        for i, start, end in zip(
            tokenized.owners, *tokenized.spans(indices, indices + 1)
        )
    ]
    assert slices == tokens


def test_span_hash_depends_on_token_order_but_not_position():
    hashes = TokenizedTexts(pa.array(["a b c a b b a"]), NOT_SPACE).hashes()
    first_ab_hash, second_ab_hash, ba_hash = hash_spans(
        hashes, np.array([0, 3, 5]), np.array([2, 5, 7])
    )
    assert first_ab_hash == second_ab_hash != ba_hash


def test_chunks_cover_batch_without_splitting_long_texts():
    texts = pa.array(["", "x" * (3 * CHUNK_BYTES), *[""] * 1500])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts)] == [
        (0, 2),
        (2, 1026),
        (1026, 1502),
    ]


@property_test_settings
@given(
    st.lists(st.text("abc", max_size=9), max_size=4),
    st.text("abcd", max_size=25),
    st.integers(1, 10),
)
def test_suffix_automaton_finds_longest_match_at_each_position(
    patterns, text, max_length
):
    automaton = SuffixAutomaton()
    for pattern in patterns:
        automaton.add(pattern.encode())
    expected_lengths = [
        max(
            n
            for n in range(min(end, max_length) + 1)
            if any(text[end - n : end] in p for p in ["", *patterns])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matches(text.encode(), max_length)
    ] == expected_lengths
    assert len(automaton.link) <= 2 * sum(map(len, patterns)) + 1
