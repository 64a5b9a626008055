"""Decontamination tests. The benchmark questions are synthetic."""

import random

import pytest

from caseload.llm.decontamination import flag_contamination
from tests.llm.made_up import EDGE_CASE_TEXTS, SCHEMAS, make_df, random_words

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the old mill every morning while {b} only walks {y} {unit} to get "
    "there. How much farther does {a2} walk than {b2} on the way to the mill?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", a2="Tom", b2="Ann", x="12", y="7", unit="miles"
)
SHORT_QUESTION = "which planet has the most moons"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "the mill"),
    (4, None),
    (None, SHORT_QUESTION),
]


def collect_contamination_flags(spark, texts, benchmark=BENCHMARK, **options):
    benchmark_df = make_df(spark, benchmark, SCHEMAS["benchmark"])
    flagged_df = flag_contamination(
        make_df(spark, enumerate(texts)), benchmark_df, **options
    )
    return flagged_df.orderBy("doc_id").collect()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_copies_and_consistently_reparameterised_items(
    spark, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    substitutions = {"a": "Maria", "b": "Émile", "x": "3.5", "y": "two", "unit": "km"}
    cases = {
        f"Homework:\n{ORIGINAL_QUESTION}\nGood luck.": ([1], False),
        ORIGINAL_QUESTION.upper().replace(" ", "!! | "): ([1], False),
        ORIGINAL_QUESTION.lower(): ([1], False),
        QUESTION_TEMPLATE.format(**substitutions, a2="Maria", b2="Émile"): ([1], True),
        QUESTION_TEMPLATE.format(**substitutions, a2="Zoe", b2="Karl"): ([], False),
        QUESTION_TEMPLATE.format(**substitutions, a2="Émile", b2="Maria"): ([], False),
        ORIGINAL_QUESTION.replace("Tom walk than Ann", "Zoe walk than Karl"): (
            [1],
            False,
        ),
        " ".join(ORIGINAL_QUESTION.split()[4:17]): ([1], False),
        " ".join(ORIGINAL_QUESTION.split()[4:16]): ([], False),
        f"So, which planet has the most moons? I wonder. {ORIGINAL_QUESTION}": (
            [1, 2],
            False,
        ),
        SHORT_QUESTION: ([2], False),
        "which planet has the most rings": ([], False),
        "Tom walks to the mill.": ([], False),
    } | dict.fromkeys(EDGE_CASE_TEXTS, ([], False))
    actual = collect_contamination_flags(spark, cases, broadcast_bytes=broadcast_bytes)
    assert {row.text: (row.item_ids, row.reparameterised) for row in actual} == cases
    assert all(
        row.contaminated == bool(row.item_ids) == (row.coverage > 0) for row in actual
    )
    assert actual[0].coverage == 1


def test_placeholder_only_window_requires_exact_values(spark):
    texts = [" ".join(str(n * step) for n in range(20)) for step in (1, 3)]
    assert [
        row.contaminated
        for row in collect_contamination_flags(spark, texts, [(1, texts[0])])
    ] == [True, False]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_reparameterised_items_with_many_placeholders(spark, broadcast_bytes):
    race_template = (
        "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
    )
    sum_template = "what is the sum of " + "{} " * 14
    items = [
        (1, race_template.format("Tom", 5, 20, "Ann", 3, 15)),
        (2, sum_template.format(*range(14))),
    ]
    cases = {
        race_template.format("Bob", 7, 30, "Eve", 4, 25): ([1], 1, True),
        race_template.format("Bob", 7, 7, "Bob", 7, 7): ([], 0, False),
        sum_template.format(*range(20, 34)): ([2], 1, True),
        "a row of " + " ".join(map(str, range(20, 34))): ([], 0, False),
    }
    actual = collect_contamination_flags(
        spark, cases, items, broadcast_bytes=broadcast_bytes
    )
    assert {
        row.text: (row.item_ids, row.coverage, row.reparameterised) for row in actual
    } == cases


def test_matches_brute_force_on_text_without_placeholders(spark):
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(8, 30), "qzvj") for _ in range(10)]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        excerpts = [item[rng.randint(0, 9) :][: rng.randint(5, 16)] for _ in range(2)]
        texts.append(excerpts[0] + random_words(rng, 5, "qzvj") + excerpts[1])

    def contains_item(words, item):
        windows = set(zip(*(words[i:] for i in range(8))))
        starts = [i for i in range(len(item)) if tuple(item[i : i + 8]) in windows]
        return len({i + offset for i in starts for offset in range(8)}) >= min(
            13, len(item)
        )

    actual = collect_contamination_flags(
        spark, map(" ".join, texts), list(enumerate(map(" ".join, items)))
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if contains_item(words, item)]
        for words in texts
    ]
    assert [row.item_ids for row in actual] == expected
    assert 20 < sum(map(bool, expected)) < 130


def test_flags_rows_by_text_regardless_of_ids_and_extra_columns(spark):
    rows = [
        (None, SHORT_QUESTION),
        (None, "clean"),
        (7, SHORT_QUESTION),
        (7, SHORT_QUESTION),
        (7, "clean"),
    ]
    docs = make_df(spark, rows).selectExpr(
        "*", "1 id", "2 version", "3 doc", "'old' item_ids"
    )
    actual = flag_contamination(
        docs, make_df(spark, BENCHMARK, SCHEMAS["benchmark"])
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.contaminated == (row.text == SHORT_QUESTION) and row[2:5] == (1, 2, 3)
        for row in actual
    )
