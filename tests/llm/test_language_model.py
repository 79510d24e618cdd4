"""Tests for the GRU forward and backward passes and for document scoring."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import gru, language_model
from modelyard.llm.batches import lengths_to_offsets
from modelyard.llm.gru import END, Network, NetworkShape
from modelyard.llm.language_model import score_documents, train_language_model
from modelyard.llm.words import Words
from tests.llm import brute_force
from tests.llm.examples import EDGE_CASE_DOCUMENTS

SMALL_SHAPE = NetworkShape(n_hidden=3, n_classes=2, class_size=3)


@pytest.fixture
def network() -> Network:
    n_weights = len(Network.untrained(SMALL_SHAPE, np.ones(6)).weights)
    return Network(SMALL_SHAPE, np.random.default_rng(0).normal(size=n_weights))


def compute_reference_score(network: Network, symbols: list[int]) -> float:
    inputs, recurrent, classes, members = network.layers()
    state, log_likelihood = np.zeros(3), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = inputs[previous].reshape(3, 3)
        hidden_proj = (recurrent @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        for weights, target in (
            (classes, symbol // 3),
            (members[symbol // 3], symbol % 3),
        ):
            logits = weights @ np.append(state, 1)
            log_likelihood += logits[target] - np.logaddexp.reduce(logits)
    return log_likelihood


def test_state_is_carried_across_windows_but_not_documents(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 5)
    texts = [
        [*random.Random(size).choices(range(1, 6), k=size), END]
        for size in (3, 0, 40, 3, 9)
    ]
    scores = network.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert scores == pytest.approx(
        [compute_reference_score(network, text) for text in texts]
    )


def test_gradient_matches_finite_differences(network):
    inputs = np.array([[1, 0], [4, 2], [0, 5]])
    targets = np.array([[4, 2], [0, 5], [3, -1]])
    state = np.full((3, 2), 0.3)

    def compute_loss(weights: np.ndarray) -> float:
        return Network(SMALL_SHAPE, weights).backpropagate(inputs, targets, state)[0]

    deltas = 1e-6 * np.eye(len(network.weights))
    numerical_grad = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in deltas
    ]
    assert network.backpropagate(inputs, targets, state)[1] == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_counts_are_exact_for_words_outside_broadcast_vocabulary(
    docs, odd_docs, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_HEAD_WORDS", 50)
    train_rows = [row for row in EDGE_CASE_DOCUMENTS if row[0] not in (5, 6)]
    model = train_language_model(docs(train_rows), SMALL_SHAPE, n_parts=1)
    scored = sorted(score_documents(odd_docs, model).drop("doc_id").collect())
    texts = ([text for _, text in rows] for rows in (train_rows, EDGE_CASE_DOCUMENTS))
    expected = sorted(brute_force.unigram_scores(*texts))
    np.testing.assert_allclose([row[:3] for row in scored], expected, rtol=1e-12)
    assert all(-np.inf < row.score < 0 for row in scored)


def test_rare_word_lookup_uses_bounded_shuffled_hash_join(docs, monkeypatch, capsys):
    monkeypatch.setattr(
        "modelyard.operators.skew.HASHED_ROWS_PER_TASK", 2, raising=False
    )
    corpus_df = docs([(1, " ".join(f"word{i}" for i in range(1000)))])
    score_documents(
        corpus_df, train_language_model(corpus_df, SMALL_SHAPE, n_parts=1)
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"(\w+Join) \[word#\d+, _salt", plan) == ["ShuffledHashJoin"]
    assert re.findall(r"hashpartitioning\(word.*_salt.*, (\d+)\)", plan) == [
        "501",
        "501",
    ]


def test_distributed_training_learns_word_order(docs):
    def sample_phrases(seed: int) -> str:
        return " ".join(
            random.Random(seed).choices(["a b c d", "e b f g", "h i"], k=100)
        )

    model = train_language_model(
        docs((doc_id, sample_phrases(doc_id)) for doc_id in range(40)),
        NetworkShape(8, 4, 4),
    )
    shuffled_text = " ".join(
        random.Random(0).sample(words := sample_phrases(99).split(), len(words))
    )
    test_df = docs([(0, sample_phrases(99)), (1, shuffled_text)])
    ordered, shuffled = sorted(score_documents(test_df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 4 * ordered.score < 0


def test_learns_order_of_words_without_dedicated_symbols(docs):
    common = [f"common{i}" for i in range(70)]
    rare = [f"rare{i}" for i in range(20)]
    train_df = docs((doc_id, " ".join(6 * common + 5 * rare)) for doc_id in range(40))
    model = train_language_model(train_df, NetworkShape(8, 8, 8))
    test_df = docs(
        enumerate(" ".join(common + suffix) for suffix in (rare, rare[::-1]))
    )
    ordered, backwards = sorted(score_documents(test_df, model).collect())
    assert ordered.base_score == pytest.approx(backwards.base_score)
    assert ordered.score > backwards.score + 5


def test_word_probabilities_sum_to_one_per_symbol(docs, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_HEAD_WORDS", 10)
    seen = [f"seen{i}" for i in range(30)]
    unseen = [f"unseen{i}" for i in range(30)]
    train_df = docs((size, " ".join(seen[:size])) for size in range(1, 31))
    model = train_language_model(train_df, SMALL_SHAPE, n_parts=1)
    ranks = np.array([*range(10), *[-1] * 50])
    symbols = model.alphabet.of_words(Words.of(pa.array(seen + unseen)), ranks).tolist()
    probs_by_symbol = {}
    for row in score_documents(docs(enumerate(seen + unseen)), model).collect():
        symbol = symbols[row.doc_id]
        symbol_prob = np.exp(compute_reference_score(model.network, [symbol, END]))
        # Out-of-vocabulary words that share a symbol count as a single token.
        probs_by_symbol.setdefault(symbol, {})[min(row.doc_id, len(seen))] = (
            10**row.score / symbol_prob
        )
    assert [sum(probs.values()) for probs in probs_by_symbol.values()] == pytest.approx(
        [1] * 5, rel=1e-4
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(docs):
    model = train_language_model(docs([]), SMALL_SHAPE, n_parts=1)
    assert score_documents(docs([]), model).collect() == []
    (scored,) = score_documents(docs([(1, "a b")]), model).collect()
    assert scored[:4] == (1, 3, 0, 0.0) and scored.score == pytest.approx(0, abs=1e-6)
