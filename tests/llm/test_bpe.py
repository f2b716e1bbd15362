import os
import sys
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.bpe import (
    Codec,
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_vocabulary,
    piece_patterns,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t \x1c\x85'stae0.=-é中😀",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary, piece_patterns())


@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=500)
def test_encode_matches_reference_tokenizer(codec, tokenizer, text):
    assert (
        codec.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "0", "é"])
def test_encode_matches_reference_on_long_pretoken(codec, tokenizer, unit):
    assert codec.encode(unit * 20_001).tolist() == tokenizer.encode(unit * 20_001).ids


def test_encode_matches_reference_across_unicode_planes(codec, tokenizer):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, sys.maxunicode, 61)]
    text = "".join(f"a{chr(code_point)}'s " for code_point in code_points)
    assert codec.encode(text).tolist() == tokenizer.encode(text).ids


def test_encode_skips_tokens_unreachable_by_merges():
    a, b = b"ab"
    merges = [(a, b), (b, a), (a, 257), (a, a), (256, 256), (259, a), (259, b)]
    tokens = []
    tokens += [bytes([value]) for value in range(256)]
    for left, right in merges:
        tokens.append(tokens[left] + tokens[right])
    codec = Codec(Vocabulary(tokens, merges), piece_patterns())
    for text in map("".join, product("ab", repeat=8)):
        ids = list(text.encode())
        while ranks := [
            (merges.index(p), i) for i, p in enumerate(pairwise(ids)) if p in merges
        ]:
            rank, i = min(ranks)
            ids[i : i + 2] = [256 + rank]
        assert codec.encode(text).tolist() == ids


def test_decode_handles_null_and_invalid_token_ids(frame, vocabulary, tokenizer):
    sequences = [None, [], [None, -1, 10**6, 64], [50256, 447], [8582, 246, 64, 222]]
    decoded_df = decode_tokens(
        frame("n int, token_ids array<int>", enumerate(sequences)), vocabulary
    )
    expected = [
        "",
        "",
        "a",
        *tokenizer.decode_batch(sequences[3:], skip_special_tokens=False),
    ]
    assert [row.text for row in decoded_df.orderBy("n").collect()] == expected


def test_single_pass_matches_separate_encode_and_decode(frame, vocabulary):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, make_edge_case_rows(generate_text(1, 30)))
    ).coalesce(1)
    two_pass_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    one_pass_df = encode_and_decode(docs, vocabulary)
    assert (one_pass_df.schema, one_pass_df.collect()) == (
        two_pass_df.schema,
        two_pass_df.collect(),
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
