"""Tests for exchange clustering and class-based language model scoring."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from retailcast.llm.class_model import fit_class_model, score_texts
from retailcast.llm.exchange import log_likelihood, compute_move_gains
from retailcast.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import table

PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "bird", "fish"],
    ["sees", "likes", "hears"],
    ["today", "often"],
]
N_CLASSES = 8


def generate_sentences(seed: int, n_sentences: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * n_sentences)


TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    (8, generate_sentences(8, 30_000)),
    (9, "no " * 300),
    (10, generate_random_text(0, 50)),
]
TRAINING_ROWS += [(n, generate_sentences(n, n % 7)) for n in range(11, 200)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(documents(spark, TRAINING_ROWS), N_CLASSES, n_sweeps=6)


@pytest.fixture(scope="module")
def classes(model) -> dict[str, int]:
    return {row.word: row.word_class for row in model.word_classes().collect()}


def count_transitions(sequence, n_classes: int) -> np.ndarray:
    transitions = np.zeros((n_classes, n_classes))
    np.add.at(transitions, (sequence[:-1], sequence[1:]), 1)
    return transitions


def test_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    word_ids = np.concatenate([[0], rng.integers(9, size=300), [0]])
    classes = rng.integers(4, size=9)
    transitions = count_transitions(classes[word_ids], 4)
    for word_id, bigrams in enumerate(counts := count_transitions(word_ids, 9)):
        outgoing, incoming = (
            np.bincount(classes, weights, 4)
            for weights in (bigrams, counts[:, word_id])
        )
        assignments = (
            np.where(np.arange(9) == word_id, target, classes) for target in range(4)
        )
        expected = [
            log_likelihood(count_transitions(assignment[word_ids], 4))
            for assignment in assignments
        ]
        gains = compute_move_gains(
            transitions, classes[word_id], outgoing, incoming, bigrams[word_id]
        )
        assert gains + log_likelihood(transitions) == pytest.approx(expected)


def test_exchange_clustering_separates_parts_of_speech(classes):
    classes_by_pos = [{classes[word] for word in words} for words in PARTS_OF_SPEECH]
    assert len(set().union(*classes_by_pos)) == sum(map(len, classes_by_pos))


def test_transitions_count_every_training_bigram(model, classes):
    sequence = [0]
    for _, text, *_ in TRAINING_ROWS:
        sequence += [*(classes[word] for word in split_words(lower_ascii(text))), 0]
    assert (model.transitions == count_transitions(sequence, N_CLASSES)).all()


def test_next_token_probabilities_sum_to_one_for_each_class(model):
    smoothed_counts = model.transitions.sum(axis=0) + model.class_types + 1
    smoothed_counts[0] = 1
    assert 10 ** model.step_scores() @ smoothed_counts == pytest.approx(
        np.ones(N_CLASSES)
    )


def test_scores_match_brute_force(spark, model, classes):
    counts = Counter(
        word
        for row in TRAINING_ROWS
        for word in [*split_words(lower_ascii(row[1])), None]
    )
    step_scores = model.step_scores()
    total = counts.total() + len(counts) + 1
    rare_word = generate_random_text(0, 1)
    classes = classes | {None: 0, f"unseen{rare_word}": classes[rare_word]}
    rows = [*TRAINING_ROWS, (0, f"The unseen{rare_word} {rare_word}")]
    docs = add_conflicting_columns(
        documents(spark, rows), "row", "parts", "word", "score"
    )
    results = score_texts(docs, model, keep=("row", "score", "text")).collect()
    assert len(results) == len(rows)
    for row in results:
        tokens = [*split_words(lower_ascii(row.text)), None]
        log_counts = sum(math.log10(counts[token] + 1) for token in tokens)
        transition_score = sum(
            step_scores[classes[prev], classes[curr]]
            for prev, curr in pairwise([None, *tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(
            log_counts - len(tokens) * math.log10(total)
        )
        word_score = log_counts - math.log10(counts[None] + 1)
        assert (
            row.score == pytest.approx(word_score + transition_score)
            and row.row == "mine"
        )


def test_shuffled_words_have_higher_perplexity(spark, model):
    words = generate_sentences(1000, 20).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    fluent, shuffled = table(
        score_texts(documents(spark, rows), model), "doc_id"
    ).itertuples()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.perplexity < 4 and shuffled.perplexity > 100


def test_classes_are_independent_of_partitioning(spark, model):
    refit_model = fit_class_model(
        documents(spark, TRAINING_ROWS).repartition(3), N_CLASSES, n_sweeps=6
    )
    assert (refit_model.classes == model.classes).all()


def test_words_below_min_share_are_clustered_individually(spark):
    rows = [
        (0, "the king sees " * 20),
        (1, "birds like singing today " * 20),
        (2, "no " * 5000),
    ]
    model = fit_class_model(documents(spark, rows), 16, min_share=0.01)
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    assert model.frequent.value.to_pylist() == ["no"]
    assert classes["king"] != classes["singing"]


@pytest.mark.parametrize("min_share", [0.07, 1.0])
def test_results_are_independent_of_broadcast_vocabulary(
    spark, model, classes, min_share
):
    refit_model = fit_class_model(
        documents(spark, TRAINING_ROWS), N_CLASSES, n_sweeps=6, min_share=min_share
    )
    assert len(refit_model.frequent.value) < len(model.frequent.value)
    assert {
        row.word: row.word_class for row in refit_model.word_classes().collect()
    } == classes
    assert (refit_model.transitions == model.transitions).all()
    texts = [*(row[1] for row in TRAINING_ROWS), "unseen cat dog one the fish unseen"]
    docs = documents(spark, enumerate(texts))
    actual, expected = (
        table(score_texts(docs, m), "doc_id") for m in (refit_model, model)
    )
    assert actual.to_numpy(float) == pytest.approx(expected.to_numpy(float))


def test_empty_training_set_gives_uniform_class_probabilities(spark):
    model = fit_class_model(documents(spark, []), N_CLASSES)
    (row,) = score_texts(documents(spark, [(0, "two words")]), model).collect()
    assert (row.n_known, row.perplexity) == (0, pytest.approx(N_CLASSES))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = table(language_model_scores(spark, sample_dir))
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.95
