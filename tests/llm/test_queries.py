"""Compare each query with a reference implementation on sample documents and edge-case rows."""

import math
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from larder.llm import queries
from tests.llm import corpus
from tests.llm.corpus import sha256_hex, lower, assert_same_rows, words


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "repeated_bytes", "repeated_passages", "repeated_lines"],
)
def test_dedup_queries_match_brute_force(spark, text_dir, sample_rows, name):
    assert_same_rows(
        getattr(queries, name)(spark, text_dir), getattr(corpus, name)(sample_rows)
    )


def test_byte_dedup_threshold_ignores_word_count(spark, frame, tmp_path):
    short_text = " ".join(map(str, range(100, 200)))
    long_text = " ".join(map(str, range(200, 300))) + "."
    assert [(len(text), len(words(text))) for text in (short_text, long_text)] == [
        (399, 100),
        (400, 100),
    ]
    rows = [
        (1, f"({short_text})"),
        (2, f"[{short_text}]"),
        (3, f"({long_text})"),
        (4, f"[{long_text}]"),
    ]
    frame(corpus.DOCS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 401, 0, 0, sha256_hex(f"({short_text})")),
        (2, 401, 0, 0, sha256_hex(f"[{short_text}]")),
        (3, 402, 400, 1, sha256_hex("()")),
        (4, 402, 400, 1, sha256_hex("[]")),
    ]
    assert_same_rows(queries.repeated_bytes(spark, str(tmp_path)), expected)


def test_token_round_trip_matches_tokenizers_library(
    spark, text_dir, sample_rows, tokenizer
):
    expected = []
    for doc_id, text in sample_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(decoded))
        )
    assert_same_rows(queries.token_round_trip(spark, text_dir), expected)


def test_quality_metrics_match_brute_force(spark, text_dir, sample_rows):
    actual = queries.quality_verdicts(spark, text_dir).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        corpus.compute_quality_metrics(sample_rows)
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_detects_exactly_the_quoted_benchmark_items(spark, text_dir, sample_rows):
    items = pq.read_table(f"{text_dir}/benchmark.parquet").to_pylist()
    expected = [
        (doc_id, item["item_id"])
        for doc_id, text in sample_rows
        for item in items
        if item["text"].upper() in (text or "").upper()
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, text_dir).select("doc_id", "item_id"), expected
    )


def test_unigram_baseline_matches_brute_force_and_model_outperforms_it(
    spark, text_dir, sample_rows
):
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2,
            [*words(lower(text)), None],
        )
        for doc_id, text in sample_rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = []
    for doc_id, held_out, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )

    scores = queries.language_scores(spark, text_dir).collect()
    actual = sorted((row[:6] for row in scores), key=str)
    expected.sort(key=str)
    assert actual == [
        (*exact_fields, pytest.approx(base_score, rel=1e-10))
        for *exact_fields, base_score in expected
    ]
    held_out = [row for row in scores if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
