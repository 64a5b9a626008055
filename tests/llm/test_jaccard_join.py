import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caseload.llm.count_tree import CountTree, ShingleSets
from caseload.llm.jaccard_join import JaccardJoin
from tests.compare import groups_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    random_words,
    split_words,
)


def shingles(text, width=5):
    words = split_words(text, lower_case=True)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_jaccard_pairs(sets, percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def corpus(seed):
    """Generate near-threshold groups, a large group, an edit chain and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for size in (2, 2, 3, 5, 9, 80):
        base = random_words(rng, rng.randint(40, 160))
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(size)]
    texts.append(random_words(rng, 90))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = random_words(rng, 60)
    texts += [random_words(rng, rng.randint(1, 30)) + passage for _ in range(60)]
    texts += [random_words(rng, rng.randint(1, 7), "ab") for _ in range(20)]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("seed", "percent", "sizes"),
    [
        (1, 75, {}),
        (2, 75, {"tile_shingles": 2_000, "part_bytes": 20_000}),
        (3, 60, {"tile_shingles": 700, "part_bytes": 50_000}),
        (4, 75, {"tile_shingles": 700, "line_clusters": 4}),
    ],
)
def test_groups_and_pairs_match_brute_force(spark, seed, percent, sizes):
    texts = corpus(seed)
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = brute_force_jaccard_pairs(sets, percent)
    expected = {
        (n, len(sets[n]), min(group)) for group in groups_of(sets, edges) for n in group
    }

    join = JaccardJoin(make_df(spark, texts.items()), percent=percent, **sizes)
    groups = join.groups().collect()
    assert sorted(row[:3] for row in groups) == sorted(expected)
    text_ids = {row.text_id for row in groups}
    expected_pairs = [
        (*pair, jaccard) for pair, jaccard in edges.items() if text_ids >= set(pair)
    ]
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_pairs)


def test_threshold_is_inclusive_and_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C\nd e f g"),
        (3, "a b c d e f"),
        (1, "a b c d e f g h"),
        (None, "a b c d e f"),
        (None, "no id"),
        (3, "same id, other text"),
        (4, None),
        (5, " "),
    ]
    docs = make_df(spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS id", "3 AS doc", "4 AS stays"
    )
    join = JaccardJoin(docs)
    assert Counter(row[:3] for row in join.groups().collect()) == Counter(
        [
            (1, 4, 1),
            (1, 4, 1),
            (2, 3, 1),
            (3, 2, 3),
            (None, 2, 3),
            (None, 1, None),
            (3, 1, 3),
        ]
        + [(4, 0, 4), (5, 0, 5)]
    )
    expected = [rows[0], rows[2], *rows[5:]]
    assert Counter(join.deduplicated().collect()) == Counter(
        (*row, 1, 2, 3, 4) for row in expected
    )


def test_count_tree_returns_exactly_the_points_within_bound_and_prunes_the_rest():
    texts = [text for text in corpus(4).values() if split_words(text)] * 2
    sets = ShingleSets(pa.array(texts), 5)
    points = sets.count_vectors()
    tree = CountTree(points, sets.sizes)
    n_candidates = 0
    for point, size in zip(points, sets.sizes):
        max_overlap = np.minimum(points, point).sum(axis=1, dtype=np.int64)
        expected = np.flatnonzero(
            100 * max_overlap >= 75 * (size + sets.sizes - max_overlap)
        )
        assert (
            sorted(tree.search(point, size, 75, np.ones(len(texts), bool)))
            == expected.tolist()
        )
        n_candidates += len(expected)
    assert n_candidates < 0.2 * len(texts) ** 2
