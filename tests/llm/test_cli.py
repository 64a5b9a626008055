"""CLI tests. The toxic sentence and the benchmark question are synthetic."""

import os
from itertools import count

import pytest

from caseload.llm.cli import main
from caseload.llm.queries import BPE_FILE, PIECES_FILE
from tests.llm.made_up import write_corpus

QUESTION = "which planet has the most moons"
TEXTS = [
    f"menu\n{QUESTION}",
    f"menu\n{QUESTION}",
    "menu\nYou stupid moron",
    "menu\nhello",
    None,
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a command runner that returns one output column. `@name` expands to a table path."""
    write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", 0) for n, text in enumerate(TEXTS)],
        benchmark=[(7, QUESTION)],
        embeddings=[(0, [1, 0], 0), (1, [2, 0], 0), (2, [9, 0], 0)],
    )
    result_ids = count(1)

    def run_command(command: str, column: str, *extra_args: str) -> list:
        argv = f"{command} --out @result{next(result_ids)}".split()
        argv = [
            f"{tmp_path / arg[1:]}.parquet" if arg[0] == "@" else arg for arg in argv
        ]
        main([*argv, *extra_args])
        return [
            row[column] for row in spark.read.parquet(argv[-1]).orderBy(1).collect()
        ]

    return run_command


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("drop-boilerplate --host-column source", "n_lines_removed", [1, 1, 1, 1, 0]),
        ("drop-near-duplicates", "doc_id", [0, 2, 3, 4]),
        ("cut-repeats --window-words 3", "n_removed", [0, 7, 0, 0, 0]),
        (
            "score-toxicity",
            "worst_clause",
            [None, None, "you stupid moron", None, None],
        ),
        ("identify-language --examples @documents", "lang_pred", ["en"] * 4 + ["und"]),
        ("flag-leaks --benchmark @benchmark", "item_ids", [[7], [7], [], [], []]),
        ("score-texts --examples @documents", "n_known", [8, 8, 5, 3, 1]),
    ],
)
def test_commands_on_documents(run, command, column, expected):
    assert run(f"{command} --input @documents", column) == expected


def test_find_neighbours_returns_nearest_vector(run):
    command = "find-neighbours --input @embeddings --queries @embeddings --neighbours 1"
    assert run(command, "vec_id") == [1, 0, 1]


def test_encode_decode_round_trip_and_token_counts(run):
    bpe_path, pieces_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (BPE_FILE, PIECES_FILE)
    )
    run("encode --input @documents", "token_ids", "--tokenizer", bpe_path)
    assert run("decode --input @result1", "decoded", "--tokenizer", bpe_path) == [
        *TEXTS[:4],
        "",
    ]
    counts = run(
        "count-tokens --input @documents", "n_tokens", "--tokenizer", pieces_path
    )
    assert counts[0] == counts[1] > counts[3] > counts[4] == 0


def test_rejects_existing_output_path(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["cut-repeats", "--input", "unread", "--out", str(tmp_path)])
