import math
import random
from collections import Counter

import numpy as np
import pytest

from caseload.llm.arrays import run_starts
from caseload.llm.hashing import mix, window_hashes
from caseload.llm.recompression import recompress, window_symbols
from caseload.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, random_words, split_words


def reference_substring_dedup(docs, width):
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in docs
    ]
    min_rank = {}
    for _, rank, words in ranked_docs:
        for window in zip(*(words[pos:] for pos in range(width))):
            min_rank[window] = min(min_rank.get(window, rank), rank)
    for doc_id, rank, words in ranked_docs:
        windows = enumerate(zip(*(words[pos:] for pos in range(width))))
        removed_positions = {
            pos + n
            for pos, window in windows
            if min_rank[window] < rank
            for n in range(width)
        }
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, retained_words, len(words), len(removed_positions), frozenset(
            removed_positions
        )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 5])
@pytest.mark.parametrize("width", [1, 4, 9, 13])
def test_equal_windows_get_equal_symbols_regardless_of_context(alphabet, width):
    word_ids = np.random.default_rng(alphabet).integers(1, alphabet + 1, 60_000)
    word_hashes = mix(word_ids.astype(np.uint64))
    windows = window_hashes(word_hashes, width)
    symbols = window_symbols(word_hashes, word_ids, width)
    assert len(set(zip(windows.tolist(), symbols.tolist()))) == len(
        set(windows.tolist())
    )


def test_symbol_identifies_one_word_sequence_and_is_shared_across_windows():
    word_ids = np.random.default_rng(0).zipf(1.5, 5_000)
    word_hashes = mix(word_ids.astype(np.uint64))
    expansions = {}
    for symbols in recompress(word_hashes, rounds=6):
        for symbol, start, end in zip(*symbols[:3]):
            assert expansions.setdefault(symbol, tuple(word_ids[start:end])) == tuple(
                word_ids[start:end]
            )
    assert (
        run_starts(
            window_symbols(word_hashes, np.ones(len(word_hashes), int), 13)
        ).mean()
        < 0.5
    )


@pytest.mark.parametrize(
    ("width", "part_bytes"), [(13, 2 << 20), (13, 9_000), (3, 30_000)]
)
def test_substring_dedup_matches_reference(spark, width, part_bytes):
    rng = random.Random(width)
    passages = [random_words(rng, n) for n in (12, 13, 14, 60)] + [
        ["ha"] * 30,
        ["tick", "tock"] * 20,
    ]
    texts = list(EDGE_CASE_TEXTS) * 2
    for _ in range(150):
        words = []
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            words += (
                random_words(rng, rng.randint(0, 4))
                + passage[rng.choice([0, 0, 1, 17]) :]
            )
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(words + rng.choices("xy", k=20))
        )
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [
        docs[-1],
        (docs[-2][0], docs[-3][1]),
        (None, docs[-4][1]),
        (None, "la " * 20),
    ]

    result = remove_repeated_passages(
        make_df(spark, docs), width, part_bytes=part_bytes
    )
    actual = Counter(
        (
            doc_id,
            tuple(split_words(text)),
            n_words,
            n_removed,
            frozenset(pos for s in spans for pos in range(*s)),
        )
        for doc_id, text, n_words, n_removed, spans in result.collect()
    )
    assert actual == Counter(reference_substring_dedup(docs, width))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(2, " new\n\na  b\nc\tend\n"), (1, "a b c a b c"), (3, "a b c"), (4, None)]
    docs = make_df(spark, docs).selectExpr(
        "*", "'x' AS part", "'y' AS id", "'z' AS n_words"
    )
    result = remove_repeated_passages(docs, window_words=3).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a b c a b c", " new\n\nend\n", "", None]
    assert result[1].removed_spans == [(1, 4)]
