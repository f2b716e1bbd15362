import random
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from larder.llm import hmm
from larder.llm.hmm import HiddenMarkovModel
from larder.llm.language_model import TrainingSettings, fit_and_score
from tests.llm.corpus import DOCS_SCHEMA

TOKEN_SEQUENCES = list(map(np.array, [[0, 3], [2], [1, 1, 3, 0, 2], [3, 2, 1]]))


@pytest.fixture
def model():
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).uniform(size=(1 + 3 + 4, 3))
    )


@pytest.mark.parametrize("piece_symbols", [1, 2, 100])
def test_forward_backward_matches_sum_over_all_paths(model, monkeypatch, piece_symbols):
    monkeypatch.setattr(hmm, "_PIECE_SYMBOLS", piece_symbols)
    log_likelihoods, counts = [], np.zeros((8, 3))
    for symbols in TOKEN_SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        transition_probs = model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint_probs = (
            model.start[paths[:, 0]]
            * transition_probs
            * model.emission[symbols, paths].prod(axis=1)
        )
        log_likelihoods.append(np.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum()):
            np.add.at(counts, ([0, *(1 + path[:-1])], path), posterior)
            np.add.at(counts, (4 + np.array(symbols), path), posterior)
    assert_allclose(model.log_likelihoods(TOKEN_SEQUENCES), log_likelihoods)
    assert_allclose(model.expected_counts(TOKEN_SEQUENCES), counts)


def test_long_sequence_does_not_underflow():
    uniform_model = HiddenMarkovModel.from_counts(np.ones((1 + 2 + 10, 2)))
    assert_allclose(uniform_model.log_likelihoods([np.zeros(5000, int)]), -5000)


def test_model_learns_word_order_regardless_of_partitioning(frame):
    rng = random.Random(0)
    word_classes = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "hears", "likes", "follows"],
    ]
    texts = [[rng.choice(options) for options in word_classes * 10] for _ in range(70)]
    docs = frame(DOCS_SCHEMA, enumerate(map(" ".join, texts)))
    settings = TrainingSettings(n_states=6, n_rounds=2, n_frequent=7, n_endings=4)
    model, scores_df = fit_and_score(docs, col("doc_id") < 10, settings)
    held_out = sorted(scores_df.filter("held_out").collect())

    reversed_docs = frame(
        DOCS_SCHEMA, ((doc_id, " ".join(texts[doc_id][::-1])) for doc_id in range(10))
    )
    for original_row, reversed_row in zip(
        held_out, sorted(model.score(reversed_docs).collect()), strict=True
    ):
        assert reversed_row.base_score == pytest.approx(original_row.base_score)
        assert reversed_row.score < original_row.base_score < original_row.score

    _, repartitioned_scores_df = fit_and_score(
        docs.repartition(5), col("doc_id") < 10, settings
    )
    assert_allclose(
        sorted(repartitioned_scores_df.filter("held_out").collect()),
        held_out,
        rtol=1e-5,
    )


def test_all_tokens_are_unknown_with_empty_training_set(frame):
    _, scores_df = fit_and_score(
        frame(DOCS_SCHEMA, [(1, "two words")]), lit(True), TrainingSettings(n_rounds=1)
    )
    [row] = scores_df.collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -np.inf < row.score < 0
