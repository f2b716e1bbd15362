"""Filter documents using two heuristic rules and their similarity to a trusted sample.

Unigrams and bigrams are hashed into buckets, and one multinomial over the buckets is fitted to the
trusted documents and another to the whole corpus (Xie et al., 2023). A document's score is the mean
log-likelihood ratio of its n-grams. It is near zero for ordinary text in any language covered by
the trusted sample, and strongly negative for text whose n-grams are underrepresented there.

Thousands of duplicates would make the n-grams of a good text look underrepresented too. Each
distinct text is therefore counted once, and near-duplicates share a total weight of about one.
Counts from other documents are unaffected, so duplication does not help low-quality text either.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    rint,
    sort_array,
    when,
    xxhash64,
)

from larder.llm import documents
from larder.llm.batches import slice_batches, to_utf8_bytes, with_computed_columns
from larder.llm.hashing import ngram_hashes, word_hashes
from larder.operators.lookup import join_sparse_matches
from larder.runtime import working_tables

# The characters counted as symbols.
_SYMBOLS = b"#*$%&|<>"

# ASCII whitespace and UTF-8 continuation bytes. Any other byte starts a character in a word.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Shingles of this length rarely recur outside duplicates, and most survive small edits.
_SHINGLE_WORDS = 8

# Number of permutations in a MinHash signature. Near-duplicates share most of their MinHash values.
_N_MINHASHES = 32
_MINHASH_MULTIPLIERS = word_hashes(
    [bytes([i]) for i in range(_N_MINHASHES)]
) | np.uint64(1)

# Process shingles in chunks of this size to limit memory use on long texts.
_SHINGLES_PER_STEP = 4096

# Weights are quantized to multiples of this, so that they sum without rounding errors.
_WEIGHT_STEP = 2.0**-30

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, percentage of words in repeated trigrams, and score.

    ``prior`` is a pseudocount added to both a bucket's observed trusted count and the count
    expected from its corpus frequency. It keeps log ratios near zero when there is little evidence.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.12
    prior: float = 8.0


@dataclass(frozen=True)
class NgramCounts:
    """Deduplicated n-gram counts per bucket, for the trusted texts and for the whole corpus."""

    trusted: np.ndarray
    corpus: np.ndarray

    def scorer(self, prior: float) -> Callable[[np.ndarray], float]:
        """Return a function that maps a text's word hashes to its mean log-likelihood ratio."""
        trusted_fraction = self.trusted.sum() / max(self.corpus.sum(), 1)

        def score(words: np.ndarray) -> float:
            buckets, doc_counts = np.unique(
                _ngram_buckets(words, len(self.corpus)), return_counts=True
            )
            expected = trusted_fraction * np.maximum(
                self.corpus[buckets] - doc_counts, 0
            )
            log_ratios = np.log((self.trusted[buckets] + prior) / (expected + prior))
            return float(log_ratios @ doc_counts) / max(2 * len(words) - 1, 1)

        return score


def count_ngrams(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 17
) -> NgramCounts:
    """Count the hashed n-grams of all texts. Each task emits at most one row per bucket.

    ``trusted`` holds the ``doc_id`` of each trusted document; null, duplicate and unknown ids are
    ignored. With no trusted texts, all scores are zero and only the heuristic rules apply. A text
    is trusted if any row with that text is trusted.
    """
    count_columns = [field.name for field in fields(NgramCounts)]

    def count_partition(batches):
        counts = np.zeros((len(count_columns), n_buckets))
        for batch in slice_batches(batches):
            ngrams = [
                _ngram_buckets(word_hashes(text.split()), n_buckets)
                for text in to_utf8_bytes(batch["text"])
            ]
            buckets = np.concatenate(ngrams)
            sizes = list(map(len, ngrams))
            for totals, name in zip(counts, count_columns, strict=True):
                totals += np.bincount(
                    buckets, np.repeat(batch[name].to_numpy(), sizes), n_buckets
                )
        nonzero_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *counts[:, nonzero_buckets]],
            names=["bucket", *count_columns],
        )

    with working_tables(docs.sparkSession) as materialize:
        weights = _compute_text_weights(docs, trusted, materialize)
        hashed_docs = docs.select(documents.text(), _text_hash())
        weighted_docs = join_sparse_matches(
            hashed_docs, weights, ["text_hash"], "left"
        ).select(
            "text",
            when(col("is_trusted"), col("weight")).otherwise(0.0).alias("trusted"),
            coalesce("weight", lit(1.0)).alias("corpus"),
        )
        partial_sums = weighted_docs.mapInArrow(
            count_partition, "bucket long, trusted double, corpus double"
        )
        totals = partial_sums.groupBy("bucket").sum(*count_columns).toArrow()

    nonzero_buckets, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(count_columns), n_buckets))
    counts[:, nonzero_buckets] = sums
    return NgramCounts(*counts)


def score_quality(
    docs: DataFrame,
    counts: NgramCounts,
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add quality metrics and filter flags to ``docs``, overwriting columns with the same names.

    ``word_chars`` counts code points in words, ``n_symbols`` counts the characters ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that repeats within the text. ``base_failed`` is true if a
    heuristic rule fails. ``kept`` is true if none fails and ``score`` meets the threshold.

    Each row is scored on its text alone. Null text is treated as empty and scores zero. A text's
    own n-grams are subtracted once from the corpus counts, so its rare words do not penalize it.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(vars(counts))

    def score_batch(texts):
        score_fn = NgramCounts(**broadcast_counts.value).scorer(rules.prior)
        return zip(
            *(_score_text(text, score_fn, rules) for text in to_utf8_bytes(texts))
        )

    return with_computed_columns(
        docs, score_batch, ["text"], _OUTPUT_SCHEMA, drop=[] if keep_text else ["text"]
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit on ``docs`` and return rows that pass ``score_quality``, with their original columns."""
    scored_docs = score_quality(
        documents.set_aside(docs), count_ngrams(docs, trusted), rules
    )
    return documents.restore(scored_docs.filter("kept"))


def _compute_text_weights(
    docs: DataFrame, trusted: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``is_trusted`` and per-row ``weight`` for each trusted or duplicated ``text_hash``.

    The weight is ``1 / (n_rows * n_versions)``. ``n_versions`` is the median number of distinct
    texts sharing each of the text's MinHash values, so it is 1 unless most values are shared.
    """

    def compute_signatures(texts):
        return [
            [
                _minhash_signature(word_hashes(text.split()))
                for text in to_utf8_bytes(texts)
            ]
        ]

    trusted_ids = materialize(trusted.select(documents.doc_id()).distinct()).withColumn(
        "is_trusted", lit(True)
    )
    hashed_docs = docs.select(documents.doc_id(), documents.text(), _text_hash())
    signatures = materialize(
        with_computed_columns(
            hashed_docs,
            compute_signatures,
            ["text"],
            "marks array<long>",
            drop=["text"],
        )
    )
    distinct_texts = materialize(
        join_sparse_matches(signatures, trusted_ids, ["doc_id"], "left")
        .groupBy("text_hash", "marks")
        .agg(count("*").alias("n_rows"), bool_or("is_trusted").alias("is_trusted"))
    )

    minhashes = distinct_texts.select("text_hash", explode("marks").alias("mark"))
    shared_minhashes = materialize(
        minhashes.groupBy("mark").agg(count("*").alias("n_texts")).filter("n_texts > 1")
    )
    median = get(sort_array(collect_list("n_texts"), asc=False), _N_MINHASHES // 2)
    matches = join_sparse_matches(minhashes, shared_minhashes, ["mark"])
    version_counts = matches.groupBy("text_hash").agg(median.alias("n_versions"))

    n_copies = col("n_rows") * coalesce("n_versions", lit(1))
    weight = (rint(1 / n_copies / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight")
    text_stats = distinct_texts.join(version_counts.hint("merge"), "text_hash", "left")
    trusted_or_duplicated = text_stats.filter(col("is_trusted") | (n_copies > 1))
    return materialize(trusted_or_duplicated.select("text_hash", "is_trusted", weight))


def _text_hash() -> Column:
    return xxhash64(documents.text()).alias("text_hash")


def _ngram_buckets(words: np.ndarray, n_buckets: int) -> np.ndarray:
    return _to_buckets(np.concatenate([words, ngram_hashes(words, 2)]), n_buckets)


def _minhash_signature(words: np.ndarray) -> np.ndarray:
    """Return the MinHash signature, or an empty array if the text is shorter than one shingle."""
    shingles = ngram_hashes(words, _SHINGLE_WORDS)
    chunk_minima = [
        np.outer(
            _MINHASH_MULTIPLIERS, shingles[start : start + _SHINGLES_PER_STEP]
        ).min(axis=1)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP)
    ]
    return (
        np.min(chunk_minima, axis=0).view(np.int64)
        if chunk_minima
        else np.empty(0, np.int64)
    )


def _to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).view(np.int64)


def _score_text(
    text: bytes, score_fn: Callable[[np.ndarray], float], rules: QualityRules
) -> tuple:
    words = word_hashes(text.split())
    lines = list(filter(bytes.strip, text.split(b"\n")))
    n_repeat_words = _count_repeated_words(words)
    score = score_fn(words)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    base_failed = len(words) < rules.min_words or is_repetitive
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed and score >= rules.min_score,
        score,
    )


def _count_repeated_words(words: np.ndarray) -> int:
    trigrams = ngram_hashes(words, 3)
    order = trigrams.argsort()
    sorted_trigrams = trigrams[order]
    duplicate_indices = np.flatnonzero(sorted_trigrams[1:] == sorted_trigrams[:-1])
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return int(np.count_nonzero(is_covered))
