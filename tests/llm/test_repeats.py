"""Tests for byte-, passage- and line-level deduplication."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import suffix_dedup
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.perfect_hash import PerfectHash
from larder.llm.substring_dedup import ReferenceIndex, remove_repeated_passages
from larder.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    get_covered_positions,
    sha256_hex,
    make_edge_case_rows,
    generate_text,
    sliding_windows,
    words,
)

short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def make_overlapping_rows(alphabet: list[str], size: int) -> list[corpus.Row]:
    """Build rows embedding excerpts of one passage in noise, plus periodic texts and edge cases."""
    rng = random.Random(3)
    passage = rng.choices(alphabet, k=3 * size)

    def generate_noise():
        return rng.choices(alphabet, k=rng.randint(0, 2 * size))

    excerpts = (
        passage[rng.randint(0, size) : rng.randint(size, 3 * size)] for _ in range(80)
    )
    texts = [generate_noise() + excerpt + generate_noise() for excerpt in excerpts]
    texts += [["z "] * (size + 1), ["x ", "y "] * size, ["q "] * (size // 2)]
    return [
        *enumerate(map("".join, texts)),
        *make_edge_case_rows("".join(rng.choices(alphabet, k=50))),
    ]


@given(
    st.lists(st.sampled_from(b"\0a"), min_size=1, max_size=40),
    st.integers(1, 9),
    st.data(),
)
@settings(deadline=None)
def test_suffix_array_is_sorted_to_requested_depth(unit, n_repeats, data):
    text = bytes(unit * n_repeats)
    depth = data.draw(st.integers(1, 400))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "_SUFFIXES_PER_REFINEMENT", 7)
        starts = build_suffix_array(text, depth).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in starts]
    assert sorted(starts) == list(range(len(text))) and prefixes == sorted(prefixes)


@given(st.lists(short_word_lists, max_size=4), short_word_lists, st.integers(1, 6))
@settings(deadline=None, max_examples=300)
def test_duplicate_spans_cover_all_matching_windows(blocks, text, size):
    index = ReferenceIndex()
    for block in blocks:
        index.add(block)
    indexed_windows = [
        window for block in blocks for window in sliding_windows(block, size)
    ]
    expected = get_covered_positions(
        (i for i, w in enumerate(sliding_windows(text, size)) if w in indexed_windows),
        size,
    )
    assert {
        i for span in index.duplicate_spans(text, size) for i in range(*span)
    } == expected


def test_byte_dedup_splits_oversized_buckets_without_missing_matches(frame):
    rows = make_overlapping_rows(list("abcé"), 24)
    deduped_df = remove_repeated_bytes(
        frame(DOCS_SCHEMA, rows), min_bytes=24, anchor_bytes=5, max_bucket=3
    )
    actual = [
        (
            doc_id,
            n_bytes,
            sum(end - start for start, end in spans),
            len(spans),
            sha256_hex(bytes(deduped_bytes)),
        )
        for doc_id, n_bytes, spans, deduped_bytes in deduped_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(corpus.repeated_bytes(rows, 24), key=str)


def test_passage_dedup_splits_oversized_buckets_and_preserves_whitespace(frame):
    passage = " ".join(map(str, range(12)))
    rows = make_overlapping_rows(["a ", "b\n", "c  ", "é\t"], 12)
    rows += [(500, passage), (501, f"first\n\n{passage}\nlast\tword ")]
    deduped_df = remove_repeated_passages(
        frame(DOCS_SCHEMA, rows), min_words=12, anchor_words=2, max_bucket=3
    )
    result = deduped_df.collect()
    actual = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            sha256_hex(" ".join(words(text))),
        )
        for doc_id, text, n_words, spans in result
    ]
    assert sorted(actual, key=str) == sorted(
        corpus.repeated_passages(rows, 12), key=str
    )
    assert [row.text for row in result if row.doc_id == 501] == ["first\n\nlast\tword "]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 10_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(0).integers(0, 2**64, (n_keys, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.words.nbytes <= 8 + n_keys / 2
    assert (perfect_hash.slots(~keys) < n_keys).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_line_dedup_matches_reference_with_and_without_broadcast(
    request, frame, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("like_a_cluster")
    rng = random.Random(0)
    lines = [
        *(generate_text(seed, 6) for seed in range(90)),
        "é" * 19,
        "é" * 20,
        "",
        "Home",
    ]
    banners = ["Accept all cookies to go on", " ACCEPT all cookies to go on\r"]
    texts = (
        "\n".join([rng.choice(banners), *rng.choices(lines, k=5)]) for _ in range(60)
    )
    rows = [*enumerate(texts), *make_edge_case_rows(generate_text(100, 9))]
    deduped_df = drop_repeated_lines(
        frame(DOCS_SCHEMA, rows), lines_per_shard=20, probes_per_task=40
    )
    digests_df = deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256)"
    )
    corpus.assert_same_rows(digests_df, corpus.repeated_lines(rows))
