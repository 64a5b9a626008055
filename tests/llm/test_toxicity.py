"""Tests for toxicity scoring and filtering. All abusive sentences are synthetic test data."""

import random

import pyarrow as pa
import pytest

from caseload.llm.abuse_grammar import ENGLISH_LEXICON, ClauseMatcher
from caseload.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_words

LABEL_SCHEMA = "doc_id long, toxic int"


def collect_toxicity_scores(spark, texts, model=ToxicityModel()):
    scored_df = score_toxicity(make_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.toxicity for row in scored_df.collect()]


@pytest.mark.parametrize(
    ("text", "attacks"),
    [
        ("What an idiot", [("idiot", set())]),
        ("YOU'RE an IDIOT!!!", [("idiot", {"aimed"})]),
        ("Stupid, that is what you are", [("stupid", {"aimed"})]),
        (
            "It isn’t stupid but pathetic",
            [("stupid", {"negated"}), ("pathetic", set())],
        ),
        ("Not one of all those people is stupid", [("stupid", set())]),
        (
            'He said, "you moron". Moron',
            [("moron", {"aimed", "reported"}), ("moron", set())],
        ),
        ("I will hurt you", [("hurt", {"threat", "aimed"})]),
        ("I am not going to hurt you", [("hurt", {"threat", "aimed", "negated"})]),
        ("Cold feet hurt you. I will\nkill", []),
        ("Thank you.\nLoser", [("loser", set())]),
    ],
)
def test_clause_matcher_tags_attacks_with_context(text, attacks):
    (clauses,), _ = ClauseMatcher(ENGLISH_LEXICON).match(pa.array([text]))
    assert [attack for clause in clauses for attack in clause.attacks] == attacks


def test_toxicity_depends_on_clause_context(spark):
    toxic_texts = [
        "You are an idiot.",
        "I will kill you.",
        "Fine words. " * 2_000 + "You stupid moron",
    ]
    clean_texts = [
        "You are not an idiot.",
        "She said you are an idiot.",
        "I will kill the process.",
    ]
    scores = collect_toxicity_scores(spark, toxic_texts + clean_texts + EDGE_CASE_TEXTS)
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * (
        len(scores) - 3
    )
    assert all(0 < score <= 1 for score in scores)


def test_fit_learns_new_insults_and_ignores_words_from_duplicated_text(spark):
    rng = random.Random(1)

    def make_text(n_insults):
        words = random_words(rng, 60) + [
            f"zorg{suffix}" for suffix in random_words(rng, n_insults)
        ]
        rng.shuffle(words)
        return " ".join(words)

    duplicated_text = " ".join(random_words(rng, 200))
    examples = [(make_text(0), 0) for _ in range(400)]
    examples += [(make_text(rng.randint(2, 5)), 1) for _ in range(40)]
    examples += [
        (f"idiot {duplicated_text} moron {make_text(0)}", 1) for _ in range(12)
    ]
    examples += [(None, 1), ("", 0), (make_text(9), None)]
    docs_df = make_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)] * 2, LABEL_SCHEMA
    )
    model = fit_toxicity(docs_df, labels_df)

    assert model.lexicon.keys() - ENGLISH_LEXICON.keys() == {"zorg*"}
    scores = collect_toxicity_scores(
        spark, [make_text(2), make_text(4), make_text(0), duplicated_text], model
    )
    assert [score >= THRESHOLD for score in scores] == [True, True, False, False]


def test_fit_learns_rare_insult_despite_long_duplicated_text(spark):
    rng = random.Random(2)
    # These words and their stems yield about 30,000 terms, each in more toxic documents than the insult.
    duplicated_text = " ".join(
        "".join(rng.choices("cfghjpqvwxy", k=9)) for _ in range(5_500)
    )
    examples = [(" ".join(random_words(rng, 1_200)), 0) for _ in range(400)]
    examples += [
        (f"idiot {duplicated_text} moron {word}", 1) for word in random_words(rng, 12)
    ]
    examples += [(" ".join([*random_words(rng, 20), "zorg"]), 1) for _ in range(8)]
    docs_df = make_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = make_df(
        spark, [(n, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    )
    assert fit_toxicity(docs_df, labels_df).lexicon.keys() - ENGLISH_LEXICON.keys() == {
        "zorg"
    }


def test_fit_returns_default_model_without_matching_labels(spark):
    model = fit_toxicity(
        make_df(spark, [(1, "you idiot")]), make_df(spark, [(2, 1)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()


def test_drop_toxic_preserves_duplicate_rows_and_all_columns(spark):
    docs_df = make_df(
        spark, [(1, "You moron"), (None, "Hello"), (None, "Hello"), (3, None)]
    )
    filtered_df = drop_toxic(
        docs_df.selectExpr("*", "'a' AS toxicity", "'b' AS doc"), ToxicityModel()
    )
    assert filtered_df.collect() == [(None, "Hello", "a", "b")] * 2 + [
        (3, None, "a", "b")
    ]
