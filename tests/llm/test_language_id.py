import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.kneser_ney import KneserNey, alphabet_size, character_ngrams
from caseload.llm.language_id import fit_language_identifier, identify_language
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_words

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aeilmnst", "bb": "aeiokrst", "el": "αβγδεικ"}


def spelled(ngram):
    return tuple(int(ngram) >> shift & 0xFFFF for shift in (0, 16, 32, 48))


def reference_probability(counts, ngram, vocab_size):
    if not ngram:
        return 1 / vocab_size
    lower_order_prob = reference_probability(
        Counter(gram[1:] for gram in counts), ngram[1:], vocab_size
    )
    successor_counts = [n for gram, n in counts.items() if gram[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_ngrams_encode_only_letters_and_word_boundaries():
    ngrams, offsets = character_ngrams(pa.array(["1. Ab, 22 c", None, "?!́"]))
    a, b, c = map(ord, "abc")
    expected = [(0, 0, 0, a), (0, 0, a, b), (0, a, b, 1), (a, b, 1, c), (b, 1, c, 1)]
    assert list(map(spelled, ngrams)) == expected
    assert offsets.tolist() == [0, 5, 5, 5]


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(1)
    train_ngrams, _ = character_ngrams(
        pa.array([" ".join(random_words(rng, 150, "abcd"))])
    )
    model = KneserNey(
        *np.unique(train_ngrams, return_counts=True), alphabet_size(train_ngrams)
    )
    query_ngrams, _ = character_ngrams(
        pa.array([" ".join(random_words(rng, 20, "abcdz"))])
    )
    counts = Counter(map(spelled, train_ngrams))
    expected = [
        reference_probability(counts, spelled(ngram), 6) for ngram in query_ngrams
    ]
    assert model.probabilities(query_ngrams) == pytest.approx(expected)
    outcomes = np.array([1, *map(ord, "abcdz")], np.uint64) << 48
    for context in query_ngrams & (1 << 48) - 1:
        assert model.probabilities(context | outcomes).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(2)
    langs = rng.choices(list(ALPHABETS), k=3_000)
    rows = [
        (1, " ".join(random_words(rng, rng.randint(5, 40), ALPHABETS[lang])), lang)
        for lang in langs
    ]
    rows += [(2, None, "xx"), (3, "zzz zzz", None), (4, "123", "yy")]
    return fit_language_identifier(
        make_df(spark, rows, LABELLED_SCHEMA), false_rejections=0.05
    )


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(3)
    lang_alphabets = [*ALPHABETS.items(), ("foreign", "aeiuvwxy")] * 100
    rows = [
        (1, " ".join(random_words(rng, rng.randint(5, 40), letters)), lang)
        for lang, letters in lang_alphabets
    ]
    result = identify_language(
        make_df(spark, rows, LABELLED_SCHEMA), identifier
    ).collect()
    known_lang_rows = [row for row in result if row.lang in ALPHABETS]
    assert all(
        row.lang_pred == row.lang and row.lang_score > 0.5 for row in known_lang_rows
    )
    assert 0.005 < np.mean([row.rejected for row in known_lang_rows]) < 0.12
    assert all(row.rejected for row in result if row.lang == "foreign")


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = make_df(spark, enumerate([*EDGE_CASE_TEXTS, "12 + 3"])).selectExpr(
        "*", "1 AS lang_pred"
    )
    for row in identify_language(docs, identifier).collect():
        assert row.lang_pred in (
            ALPHABETS if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.lang_score <= 1


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "hello", "en")], "en")]
)
def test_fits_on_empty_or_single_row_training_set(spark, rows, expected):
    identifier = fit_language_identifier(make_df(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_language(make_df(spark, [(1, "hi")]), identifier).first().lang_pred
        == expected
    )


def test_results_are_independent_of_max_ngrams(spark):
    rng = random.Random(4)
    # Hangul syllables set the most significant bit of a packed n-gram.
    alphabets = ALPHABETS | {"ko": "".join(map(chr, range(0xAC00, 0xAD00)))}
    langs = rng.choices(list(alphabets), [9, 1, 1, 3], k=700)
    rows = [
        (n, " ".join(random_words(rng, 15, alphabets[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    train_df = make_df(spark, rows[:600], LABELLED_SCHEMA)
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS * 2]
    docs = make_df(spark, rows, LABELLED_SCHEMA).selectExpr(
        "1 AS rejected", "*", "2 AS row", "3 AS doc"
    )

    def fit_and_predict(**options):
        model = fit_language_identifier(train_df, false_rejections=0.1, **options)
        input_dfs = docs, docs.filter("text IS NULL"), docs.limit(0)
        return [
            identify_language(df, model).orderBy("text").collect() for df in input_dfs
        ]

    expected = fit_and_predict()
    assert len(expected[0]) == len(rows)
    assert fit_and_predict(max_ngrams=5, part_bytes=20_000) == expected
