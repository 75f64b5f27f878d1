import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from clickledger.llm import queries, ragged
from clickledger.llm.language_model import score_documents, train_language_model
from clickledger.llm.recurrent import END, Network, NetworkShape
from clickledger.operators import skew
from tests.comparing import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    ascii_lower,
    generate_prose,
    split_words,
)

SMALL_SHAPE = NetworkShape(hidden=4, classes=3, slots=2)


def random_network():
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(0).normal(0, 0.6, Network(SMALL_SHAPE).values.shape),
    )


def reference_log_likelihood(network, symbols):
    """Compute the log-likelihood token by token in double precision."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(SMALL_SHAPE.hidden), 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = (
            np.float64(network.embedding[prev_symbol]) @ network.from_input
            + network.gate_bias[:, 0]
        )
        state_proj = state @ network.from_state
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, slot = divmod(symbol, SMALL_SHAPE.slots)
        total += log_softmax(state @ network.class_weights + network.class_bias)[
            class_id
        ]
        total += log_softmax(
            state @ network.slot_weights[class_id] + network.slot_bias[class_id]
        )[slot]
    return total


def assert_base_scores(scored, rows, training_texts):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert_rows(scored.select("doc_id", "n_tokens", "n_known", "base_score"), expected)
    return counts.total()


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_hidden_state_is_carried_across_windows(window):
    network = random_network()
    rng = np.random.default_rng(1)
    documents = [[*rng.integers(1, 6, length), END] for length in (3, 0, 120, 17, 17)]
    offsets = ragged.lengths_to_offsets(list(map(len, documents)))
    actual = network.log_likelihoods(np.concatenate(documents), offsets, window)
    assert np.allclose(
        actual, [reference_log_likelihood(network, doc) for doc in documents], rtol=1e-4
    )


def test_backpropagation_matches_finite_differences():
    network = random_network()
    streams = [[[1, 4, END], [5, 2, 3, END]], [[2, 2, 5, 1, 3, 4, END]]]
    targets = np.array([np.concatenate(stream) for stream in streams]).T
    state = np.ones((2, SMALL_SHAPE.hidden), np.float32)
    gradient, _ = network.gradient(np.roll(targets, 1, axis=0), targets, state)

    def loss(step):
        perturbed = Network(SMALL_SHAPE, network.values + step)
        return -sum(
            reference_log_likelihood(perturbed, doc)
            for stream in streams
            for doc in stream
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-3 for step in 1e-3 * np.eye(len(gradient))
    ]
    assert np.allclose(gradient, np.divide(numerical_gradient, targets.size), atol=1e-4)


def test_model_learns_word_order(spark):
    def generate_cyclic_words(seed):
        start = random.Random(seed).randrange(12)
        return [f"w{(start + n) % 12}" for n in range(60)]

    model = train_language_model(
        make_df(spark, [(n, " ".join(generate_cyclic_words(n))) for n in range(300)])
    )
    shuffled = random.Random(0).sample(generate_cyclic_words(999), 60)
    documents = make_df(
        spark, [(1, " ".join(generate_cyclic_words(999))), (2, " ".join(shuffled))]
    )
    ordered, unordered = sorted(score_documents(documents, model).collect())
    assert ordered.base_score == pytest.approx(unordered.base_score)
    assert (
        ordered.score > ordered.base_score / 4
        and unordered.score < unordered.base_score
    )


def test_next_token_probabilities_sum_to_one(spark):
    # An untrained network ignores history, so a one-word text has probability P(word) * P(END).
    text = generate_prose(0, 300, "ab")
    shape = NetworkShape(hidden=4, classes=4, slots=3)
    model = train_language_model(
        make_df(spark, [(1, text)]), shape, rounds=0, common_words=20
    )
    shared_symbols = model.lexicon.value.shared_symbols
    suffixes = ("aa", "ab", "ba", "bb", "zz")
    oov_words = {
        shared_symbols[int.from_bytes(suffix.encode())]: f"new{suffix}"
        for suffix in suffixes
    }
    words = ["", *set(split_words(text)), *oov_words.values()]
    scored = score_documents(make_df(spark, enumerate(words)), model)
    end_score, *word_scores = (row.score for row in sorted(scored.collect()))
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    ("common_words", "broadcast_bytes"), [(1 << 18, 1 << 25), (5, 0)]
)
def test_edge_case_documents(
    spark, odd_documents, monkeypatch, common_words, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    training_rows = [*EDGE_CASE_ROWS[1::2], (50, generate_prose(2, 500))]
    model = train_language_model(
        make_df(spark, training_rows), rounds=1, common_words=common_words
    )
    scored = score_documents(odd_documents, model)
    assert model.tokens == assert_base_scores(
        scored, EDGE_CASE_ROWS, [text for _, text in training_rows]
    )
    assert all(-math.inf < row.score < 0 for row in scored.collect())


def test_empty_training_and_scoring_input(spark, no_documents):
    model = train_language_model(no_documents)
    (row,) = score_documents(make_df(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and row.base_score == pytest.approx(0)
    assert -math.inf < row.score < 0
    assert score_documents(no_documents, model).isEmpty()


def test_query_beats_unigram_baseline_on_held_out_documents(spark, corpus):
    rows = corpus.documents().select("doc_id", "text").collect()
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    result = queries.language_model_scores(spark, corpus.folder)
    train_tokens = assert_base_scores(result, rows, training_texts)
    held_out = result.filter("held_out").collect()
    assert (
        len(held_out) == len(rows) - len(training_texts)
        and held_out[0].train_tokens == train_tokens
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
