"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from caseload.llm import duckdb_sql, queries
from tests.compare import assert_matches_sql
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_df,
    random_words,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.document_languages,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.benchmark_leaks,
    queries.language_model_scores,
]
OTHER_QUERIES = [
    queries.pages_without_boilerplate,
    queries.nearest_neighbours,
    corpus_pipeline.run,
]


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def fold_mask(ids, fold, of):
    return [zlib.crc32(str(doc_id).encode()) % of == fold for doc_id in ids]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    documents = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=documents, labels=[(3, None, 1)]
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES + OTHER_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES[2:])
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, query):
    result = query(spark, odd_corpus).drop("worst_clause", "cross_entropy").collect()
    assert sorted(row.doc_id for row in result) == list(range(2 * len(EDGE_CASE_TEXTS)))
    assert not any(value is None for row in result for value in row)


@pytest.mark.parametrize("corpus", ["typical_tables", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, duckdb_sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passages, duckdb_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["near_duplicate_groups", "repeated_passages"],
)
def test_exact_queries_match_reference_sql(spark, request, corpus, query, sql):
    folder = request.getfixturevalue(corpus)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables).toPandas()
    assert scores.held_out.tolist() == fold_mask(scores.doc_id, 1, of=3)
    eval_set = scores[scores.held_out].merge(table(large_tables, "labels"))
    true_positives = (eval_set.predicted & eval_set.toxic).sum()
    assert (
        true_positives / eval_set.predicted.sum() > 0.95
        and true_positives / eval_set.toxic.sum() > 0.85
    )


def test_language_id_accuracy_on_held_out_documents(spark, typical_tables):
    predictions = queries.document_languages(spark, typical_tables).toPandas()
    assert predictions.held_out.tolist() == fold_mask(predictions.doc_id, 2, of=4)
    eval_set = predictions[predictions.held_out].merge(
        table(typical_tables, "documents")
    )
    assert (eval_set.lang == eval_set.lang_pred).mean() > 0.98


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, typical_tables
):
    scores = queries.language_model_scores(spark, typical_tables).toPandas()
    assert scores.held_out.tolist() == fold_mask(scores.doc_id, 2, of=7)
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.95


def test_bpe_digests_match_reference_tokenizer(spark, typical_tables):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BPE_FILE)
    )
    texts = table(typical_tables, "documents").set_index("doc_id").text
    for doc_id, *actual in queries.bpe_round_trip(spark, typical_tables).collect():
        ids = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        digest_inputs = (
            ",".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        ]


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_tables):
    embeddings = table(large_tables, "embeddings").set_index("vec_id").embedding
    vectors = np.stack(embeddings).astype(float)
    neighbours = (
        queries.nearest_neighbours(spark, large_tables)
        .toPandas()
        .groupby("query_id")
        .vec_id
    )
    recalls = []
    for query_id in embeddings.index[embeddings.index % 100 == 0]:
        distances = pd.Series(
            np.linalg.norm(vectors - embeddings[query_id], axis=1), embeddings.index
        )
        ground_truth = distances.drop(query_id).nsmallest(10).index
        recalls.append(ground_truth.isin(neighbours.get_group(query_id)).mean())
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize(
    "query", [queries.pages_without_boilerplate, queries.benchmark_leaks]
)
def test_plan_has_no_python_udfs_hash_shuffles_or_nested_loop_joins(
    spark, typical_tables, capsys, query
):
    query(spark, typical_tables).explain()
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning|NestedLoop", capsys.readouterr().out
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(random_words(rng, 120)) for _ in range(30)]
    question = " ".join(random_words(rng, 20))
    texts_to_drop = [
        # Synthetic toxic example.
        f"You stupid worthless idiot. {' '.join(random_words(rng, 50))}",
        "Accept cookies",
        clean_texts[3],
        " ".join(apply_random_edits(rng, clean_texts[20].split(), 1)),
        f"{' '.join(random_words(rng, 50))} {question}",
    ]
    texts = (
        [f"Accept cookies\n{text}" for text in clean_texts[:10]]
        + clean_texts[10:]
        + [None, ""]
        + texts_to_drop
    )
    documents = [(n, text, None, None, len(text or "")) for n, text in enumerate(texts)]
    folder = write_corpus(tmp_path, documents=documents, benchmark=[(1, question)])

    result = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in result] == list(
        enumerate([*clean_texts, None, ""])
    )
    assert all(row.round_trips and row.n_chars == len(row.text or "") for row in result)


def test_pipeline_keeps_one_intact_copy_of_heavily_duplicated_document(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "\n".join(" ".join(random_words(rng, 30)) for _ in range(3)) for _ in range(10)
    ]
    texts_with_duplicates = texts + texts[:1] * 20
    documents = [
        (n, text, "en", "web", len(text))
        for n, text in enumerate(texts_with_duplicates)
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=documents))
    assert sorted((row.doc_id, row.text) for row in result.collect()) == list(
        enumerate(texts)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_extra_columns(spark, tmp_path, name, stage):
    conflicting_columns = "doc toxicity n_lines contaminated coverage digest id component_id decoded".split()
    docs_df = make_df(
        spark, [(None,) * 5, (1, "some text", "en", "web", 9)], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'{column}' AS {column}" for column in conflicting_columns)
    )
    result = stage(spark, docs_df, write_corpus(tmp_path))
    added_columns = ["token_ids", "n_tokens", "round_trips"] if name == "bpe" else []
    assert result.columns == docs_df.columns + added_columns
    assert set(result.drop(*added_columns).collect()) == set(docs_df.collect())
