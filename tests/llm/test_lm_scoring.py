import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from caseload.llm.lm_scoring import score_texts, train_language_model
from caseload.llm.maxent import N_SYMBOLS, MaxEnt
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_words, split_words


@pytest.fixture
def maxent():
    rng = np.random.default_rng(1)
    model = MaxEnt(rng.uniform(1, 9, N_SYMBOLS), table_bits=5)
    model.weights += rng.normal(0, 0.5, model.weights.shape)
    return model


def test_conditional_probabilities_sum_to_one(maxent):
    symbols = np.array([[5, 900, symbol] for symbol in range(N_SYMBOLS)]).ravel()
    last_log_probs = maxent.log10_probabilities(symbols, np.arange(N_SYMBOLS + 1) * 3)[
        2::3
    ]
    assert (10**last_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_observed_minus_expected_matches_numerical_gradient(maxent):
    rng = np.random.default_rng(2)
    batch = rng.integers(0, N_SYMBOLS, 200), np.array([0, 1, 90, 200])
    observed, expected = maxent.expectations(*batch)
    perturbation = rng.normal(0, 0.01, maxent.weights.shape)
    maxent.weights += perturbation
    log_prob_plus = maxent.log10_probabilities(*batch).sum()
    maxent.weights -= 2 * perturbation
    slope = (log_prob_plus - maxent.log10_probabilities(*batch).sum()) * np.log(10) / 2
    assert slope == pytest.approx(
        (observed - expected) @ perturbation.ravel(), rel=0.01
    )


def test_counts_and_base_scores_are_exact_regardless_of_broadcast_size(spark):
    rng = random.Random(3)
    train_texts = [
        " ".join(random_words(rng, rng.randint(1, 80), "abC")) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts = train_texts + [" ".join(random_words(rng, 30, "aBcd")) for _ in range(20)]
    counts = Counter(
        token for text in train_texts for token in [*split_words(text, True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    docs_df = make_df(spark, enumerate(texts)).selectExpr(
        "*", "1 AS row", "2 AS rare", "3 AS id"
    )

    results = []
    for common_words in (768, 1 << 18):
        train_df = make_df(spark, [(None, text) for text in train_texts])
        model = train_language_model(
            train_df, steps=2, table_bits=8, common_words=common_words
        )
        assert model.vocabulary.n_tokens == counts.total()
        assert model.vocabulary.n_words == len(counts)
        results.append(
            score_texts(docs_df.union(docs_df), model).orderBy("doc_id").collect()
        )
    assert len(counts) > 768 and len(results[0]) == 2 * len(texts)
    for joined, broadcast in zip(*results):
        token_counts = [
            counts[token] for token in [*split_words(texts[joined.doc_id], True), None]
        ]
        assert (joined.n_tokens, joined.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert joined.base_score == pytest.approx(
            sum(log10((n + 1) / smoothed_total) for n in token_counts)
        )
        assert tuple(joined) == pytest.approx(tuple(broadcast)) and joined.score < 0


def test_whitespace_delimiters_are_equivalent(spark):
    model = train_language_model(
        make_df(spark, enumerate(["a a\nA\tI\r"])), steps=1, table_bits=8
    )
    assert (model.vocabulary.n_tokens, model.vocabulary.n_words) == (5, 3)

    docs_df = make_df(
        spark, enumerate(f"a{space}i{space}" for space in " \t\n\x0b\x0c\r")
    )
    scored = score_texts(docs_df, model).collect()
    assert [row.n_known for row in scored] == [3] * 6
    assert [row.base_score for row in scored] == pytest.approx(
        [log10(4 * 2 * 2 / 9**3)] * 6
    )
    assert [row.score for row in scored] == pytest.approx([scored[0].score] * 6)


def test_training_learns_word_order_and_skip_grams(spark):
    rng = random.Random(4)

    def make_text(matching):
        openers = rng.choices(range(8), k=20)
        closers = openers if matching else rng.choices(range(8), k=20)
        return " ".join(
            f"open{a} w{rng.randrange(300)} shut{b}" for a, b in zip(openers, closers)
        )

    model = train_language_model(
        make_df(spark, [(n, make_text(True)) for n in range(800)])
    )
    matched = make_text(True)
    shuffled = " ".join(rng.sample(matched.split(), 60))
    scored_df = score_texts(
        make_df(spark, enumerate([matched, make_text(False), shuffled])), model
    )
    matched, mismatched, shuffled = scored_df.orderBy("doc_id").collect()
    assert (
        matched.score > mismatched.score + 10 and mismatched.score > shuffled.score + 10
    )
    assert matched.score > matched.base_score + 30


@pytest.mark.parametrize(
    ("pattern", "options"),
    [("{rare} {other}", {}), ("{other} {rare}", {"own_symbols": 900})],
)
def test_distinguishes_rare_words_with_same_shape(spark, pattern, options):
    def make_text(rare_word, context_word):
        return pattern.format(rare=rare_word, other=context_word)

    common_text = " ".join(f"w{n}" for n in range(800))
    train_texts = [common_text] * 60 + [
        make_text("stone", "wall"),
        make_text("stage", "door"),
    ] * 50
    model = train_language_model(make_df(spark, enumerate(train_texts)), **options)
    docs_df = make_df(
        spark, enumerate([make_text("stone", "wall"), make_text("stage", "wall")])
    )
    matched, mismatched = score_texts(docs_df, model).orderBy("doc_id").collect()
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 0.1
