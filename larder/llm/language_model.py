"""Score texts with a hidden Markov language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words plus an end token. States emit *symbols*: each
frequent token has its own symbol, while other tokens are hashed by suffix into shared symbols and
weighted within them by corpus count. This keeps the model sent to tasks at a fixed size, while the
vocabulary, which grows with the corpus, stays in a DataFrame.

Texts are tokenised once into dictionary-encoded batches. Only the dictionaries are joined with the
vocabulary, so even the most frequent word contributes just one row per batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    desc,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    substring,
)

from larder.llm import documents
from larder.llm.batches import map_slices, slice_batches, to_utf8_bytes
from larder.llm.hmm import HiddenMarkovModel, starting_counts
from larder.runtime import cut_lineage, create_local_dataframe, working_tables

# End-of-text token. Words are never empty, so it cannot collide with one.
_END = b""

_BATCH_BYTES = 8 << 20
_SUFFIX_BYTES = 3
_MAX_FREQUENT_BYTES = 64

# Fixed-point unit for expected counts, so that totals do not depend on summation order.
_COUNT_UNIT = 2.0**-16

_DOC_METADATA_SCHEMA = (
    "doc_id array<long>, held_out array<boolean>, n_tokens array<long>"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Number of hidden states, Baum-Welch iterations, frequent tokens and suffix buckets."""

    n_states: int = 8
    n_rounds: int = 3
    n_frequent: int = 4096
    n_endings: int = 1024

    def __post_init__(self):
        if self.n_frequent + self.n_endings > 2**16:
            raise ValueError("there can be at most 65,536 symbols")


class Lexicon:
    """Materialized ``count`` of each training ``token``, plus the token-to-symbol mapping."""

    def __init__(self, counts: DataFrame, settings: TrainingSettings):
        self.counts = counts
        self.n_endings = settings.n_endings
        short_tokens = counts.filter(length("token") <= _MAX_FREQUENT_BYTES)
        top_tokens = (
            short_tokens.orderBy(desc("count"), "token")
            .limit(settings.n_frequent)
            .collect()
        )
        self.frequent = [bytes(row.token) for row in top_tokens]
        self.n_symbols = len(top_tokens) + self.n_endings

        symbol_stats = (
            self._with_symbols(counts)
            .groupBy("symbol")
            .agg(F.sum("count"), F.count("*"))
        )
        self.tokens_per_symbol, self.types_per_symbol = np.zeros(
            (2, self.n_symbols), np.int64
        )
        for symbol, n_tokens, n_types in symbol_stats.collect():
            self.tokens_per_symbol[symbol], self.types_per_symbol[symbol] = (
                n_tokens,
                n_types,
            )

    def translate(
        self, batches: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Encode batches as symbols and add each text's score terms that depend only on counts."""
        n_frequent = len(self.frequent)
        smoothed_counts = self.tokens_per_symbol + self.types_per_symbol

        def encode_batch(batch: pa.Table, entries: pa.Table) -> pa.Table:
            order = entries["code"].to_numpy().argsort()
            count, symbol = (
                entries[name].to_numpy()[order] for name in ("count", "symbol")
            )
            log_prob_given_symbol = np.log10(
                (count + 1) / (smoothed_counts[symbol] + 1)
            )
            terms = {
                "n_known": np.sign(count),
                "base_score": np.log10((count + 1) / (smoothed_counts.sum() + 1)),
                "token_score": np.where(symbol < n_frequent, 0, log_prob_given_symbol),
            }
            codes = _unpack(batch["codes"], np.uint32)
            lengths = batch["n_tokens"][0].values.to_numpy()
            offsets = lengths.cumsum() - lengths
            row = {name: batch[name] for name in ("doc_id", "held_out", "n_tokens")}
            row |= {
                name: [np.add.reduceat(term[codes], offsets)]
                for name, term in terms.items()
            }
            return pa.table(row | {"symbols": [_pack(symbol.astype(np.uint16)[codes])]})

        tokens = batches.select("batch", posexplode("token").alias("code", "token"))
        mapped_tokens = self._with_symbols(
            tokens.join(self.counts, "token", "left")
        ).na.fill({"count": 0})
        entries = materialize(mapped_tokens.drop("token")).groupBy("batch")
        cogrouped = batches.drop("token", "count").groupBy("batch").cogroup(entries)
        terms_schema = (
            "n_known array<long>, base_score array<double>, token_score array<double>"
        )
        return cogrouped.applyInArrow(
            encode_batch, f"{_DOC_METADATA_SCHEMA}, {terms_schema}, symbols binary"
        )

    def _with_symbols(self, tokens: DataFrame) -> DataFrame:
        symbol_rows = enumerate(self.frequent)
        symbol_lookup = create_local_dataframe(
            tokens.sparkSession, symbol_rows, "symbol int, token binary"
        )
        suffix = substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES)
        suffix_symbol = len(self.frequent) + pmod(F.hash(suffix), lit(self.n_endings))
        joined = tokens.join(broadcast(symbol_lookup), "token", "left")
        return joined.withColumn("symbol", coalesce("symbol", suffix_symbol))


@dataclass(frozen=True)
class LanguageModel:
    lexicon: Lexicon
    states: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents the same way ``fit_and_score`` scores held-out documents."""
        with working_tables(docs.sparkSession) as materialize:
            batches = materialize(_tokenise(docs, lit(True)))
            return _score_sequences(
                self, cut_lineage(self.lexicon.translate(batches, materialize))
            )


def fit_and_score(
    docs: DataFrame, held_out: Column, settings: TrainingSettings = TrainingSettings()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``held_out`` is not true, and score all rows.

    The output columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with
    add-one smoothing) and ``score`` (log10 probability under the HMM, which treats all unseen
    tokens that share a symbol as one event).

    Each row is a separate document, with or without an id, and extra columns are ignored. Null text
    is treated as empty and yields only the end token. With no training rows, all tokens are unknown.
    """
    with working_tables(docs.sparkSession) as materialize:
        batches = materialize(_tokenise(docs, held_out))
        batch_counts = batches.select(inline(arrays_zip("token", "count"))).filter(
            "count > 0"
        )
        counts = cut_lineage(
            batch_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        lexicon = Lexicon(counts, settings)
        sequences = cut_lineage(lexicon.translate(batches, materialize))

    shape = (1 + settings.n_states + lexicon.n_symbols, settings.n_states)
    count_fn = partial(
        starting_counts, n_states=settings.n_states, n_symbols=lexicon.n_symbols
    )
    for _ in range(1 + settings.n_rounds):
        hmm = HiddenMarkovModel.from_counts(_sum_counts(sequences, count_fn, shape))
        count_fn = hmm.expected_counts
    model = LanguageModel(lexicon, hmm)
    return model, _score_sequences(model, sequences)


def _tokenise(docs: DataFrame, held_out: Column) -> DataFrame:
    """Return one row per batch with document metadata, token codes and a dictionary with counts."""

    def tokenise_batch(ids, is_held_out, texts):
        tokens = [
            pa.array([*text.lower().split(), _END], pa.binary())
            for text in to_utf8_bytes(texts)
        ]
        lengths = np.array(list(map(len, tokens)))
        encoded = pa.concat_arrays(tokens).dictionary_encode()
        codes = encoded.indices.to_numpy()
        train_mask = np.repeat(~is_held_out.to_numpy(zero_copy_only=False), lengths)
        counts = np.bincount(codes[train_mask], minlength=len(encoded.dictionary))
        metadata = _as_row(ids), _as_row(is_held_out), [lengths]
        return *metadata, [_pack(codes)], _as_row(encoded.dictionary), [counts]

    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(documents.doc_id(), is_held_out, documents.text())
    schema = (
        f"{_DOC_METADATA_SCHEMA}, codes binary, token array<binary>, count array<long>"
    )
    batches = map_slices(texts, tokenise_batch, schema, _BATCH_BYTES)
    return batches.withColumn("batch", monotonically_increasing_id())


def _sum_counts(
    sequences: DataFrame,
    count_fn: Callable[[list[np.ndarray]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of training sequences and sum the count matrices."""
    state_columns = [f"state_{state}" for state in range(shape[1])]

    def count_partition(batches):
        totals = np.zeros(shape, np.int64)
        for batch in slice_batches(batches, size=1):
            train_mask = ~batch["held_out"].flatten().to_numpy(zero_copy_only=False)
            train_seqs = list(
                compress(
                    _unpack_sequences(batch["symbols"], batch["n_tokens"].flatten()),
                    train_mask,
                )
            )
            totals += np.rint(count_fn(train_seqs) / _COUNT_UNIT).astype(np.int64)
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T], names=["row", *state_columns]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *state_columns])
    partial_sums = sequences.select("held_out", "n_tokens", "symbols").mapInArrow(
        count_partition, schema
    )
    counts = np.zeros(shape)
    for row, *sums in partial_sums.groupBy("row").sum(*state_columns).collect():
        counts[row] = sums
    return counts * _COUNT_UNIT


def _score_sequences(model: LanguageModel, sequences: DataFrame) -> DataFrame:
    hmm = model.states
    train_tokens = model.lexicon.tokens_per_symbol.sum()

    def score_batch(*columns):
        ids, held_out, lengths, n_known, base_scores, token_scores = (
            c.flatten() for c in columns[:-1]
        )
        symbol_scores = hmm.log_likelihoods(_unpack_sequences(columns[-1], lengths))
        metadata = ids, held_out, lengths, n_known, np.full(len(ids), train_tokens)
        return *metadata, base_scores, symbol_scores + token_scores.to_numpy()

    return map_slices(sequences, score_batch, _SCORES_SCHEMA, size=1)


def _unpack_sequences(symbols: pa.BinaryArray, n_tokens: pa.Array) -> list[np.ndarray]:
    return np.split(_unpack(symbols, np.uint16), n_tokens.to_numpy().cumsum()[:-1])


def _as_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Small values compress best when split by byte plane."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _unpack(packed: pa.BinaryArray, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[0].as_buffer()), np.uint8)
    value_bytes = np.column_stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1))
    return value_bytes.view(dtype)[:, 0]
