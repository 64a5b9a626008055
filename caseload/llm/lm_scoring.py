"""Train the maximum-entropy language model on a corpus and score texts with it.

Word counts grow with the corpus, so they stay in a DataFrame. Only bounded state is sent to tasks:
the hashed weights and the most frequent words. Counts for the remaining words come from a join,
which has no hot keys because the frequent words are excluded from it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.batches import (
    Columns,
    KeyCounter,
    to_binary_array,
    to_list_array,
    map_slices,
    with_computed_columns,
)
from caseload.llm.hashing import SortedHashIndex
from caseload.llm.maxent import (
    N_DEDICATED_SYMBOLS,
    N_SHAPES,
    GradientAscent,
    MaxEnt,
    tokenize_to_keys,
)
from caseload.operators.frames import aggregate
from caseload.operators.ordering import top_n_by_weight
from caseload.storage.scratch import materialize

GRADIENT_STEPS = 5
TABLE_BITS = 14
MAX_VOCABULARY_SIZE = 1 << 18

_MAX_COUNTER_KEYS = 1 << 20
# Each task emits a full gradient, so its input should be much larger to amortize that cost.
_FEWEST_TOKENS_PER_TASK = 2_500_000
_MOST_TOKENS_PER_TASK = 25_000_000
_WEIGHTS_PER_ROW = 4096


class Vocabulary:
    """The most frequent words with their counts, plus per-symbol totals over all words."""

    def __init__(self, counts: DataFrame, size: int, own_symbols: int):
        self._own_symbols = own_symbols
        top_words = top_n_by_weight(
            counts, "n", max(size, own_symbols), "word"
        ).toArrow()
        keys = top_words["word"].to_numpy().view(np.uint64)
        self.counts = top_words["n"].to_numpy()
        self._ranks = SortedHashIndex(keys)

        with_shape = counts.withColumn("shape", F.pmod("word", F.lit(N_SHAPES)))
        shape_totals = aggregate(
            with_shape, ["shape"], n="sum(n)", n_words="count(*)"
        ).collect()
        self.n_tokens = sum(row.n for row in shape_totals)
        self.n_words = sum(row.n_words for row in shape_totals)

        # Add-one smoothing for every word, plus one extra count per shape for unseen words.
        self.masses = np.concatenate([np.zeros(own_symbols), np.ones(N_SHAPES)])
        for shape, n, n_words in shape_totals:
            self.masses[own_symbols + shape] += n + n_words
        dedicated = self.counts[:own_symbols] + 1
        self.masses[: len(dedicated)] = dedicated
        np.subtract.at(
            self.masses, self._shared_symbols(keys[: len(dedicated)]), dedicated
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if out of vocabulary) and its symbol."""
        ranks = self._ranks.find(keys)
        is_dedicated = (ranks >= 0) & (ranks < self._own_symbols)
        return ranks, np.where(is_dedicated, ranks, self._shared_symbols(keys))

    def _shared_symbols(self, keys: np.ndarray) -> np.ndarray:
        return self._own_symbols + (keys & N_SHAPES - 1).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """The training count `n` of every `word`, plus the bounded model state sent to tasks."""

    word_counts: DataFrame
    vocabulary: Vocabulary
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    steps: int = GRADIENT_STEPS,
    table_bits: int = TABLE_BITS,
    common_words: int = MAX_VOCABULARY_SIZE,
    own_symbols: int = N_DEDICATED_SYMBOLS,
) -> LanguageModel:
    """Count the words in all texts, then train for one epoch in `steps` batches.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    Null texts are treated as empty. For each batch, executors compute partial gradients, a shuffle
    sums them, and the weights are updated once. Each feature has 2^`table_bits` rows of weights.
    `common_words` limits the broadcast size and does not affect scores.

    All words are distinguished when used as context. As prediction targets, only the `own_symbols`
    most frequent words are; the rest are predicted from their shape and count. Time and memory
    grow with the square root of `own_symbols`.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    partial_counts = map_slices(texts, _count_words, "word long, n long")
    word_counts = materialize(aggregate(partial_counts, ["word"], n="sum(n)"))
    vocabulary = Vocabulary(word_counts, common_words, own_symbols)
    maxent = MaxEnt(vocabulary.masses, table_bits)

    tokens_per_step = vocabulary.n_tokens / max(steps, 1)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(cores, tokens_per_step / _FEWEST_TOKENS_PER_TASK)
    n_tasks = ceil(max(n_tasks, tokens_per_step / _MOST_TOKENS_PER_TASK, 1))
    optimizer = GradientAscent(maxent)
    for step in range(steps):
        batch = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step).coalesce(
            n_tasks
        )
        optimizer.step(*_aggregate_expectations(batch, vocabulary, maxent))
    return LanguageModel(word_counts, vocabulary, maxent)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the model's log10 probability of the whole text, and `base_score` is the same under
    a unigram model with add-one smoothing. `n_known` counts the tokens seen in training. A null or
    empty text has only the end-of-text token. Ids may be null or duplicated; other columns are
    ignored.
    """
    vocabulary = model.vocabulary
    maxent = model.maxent

    def score_batch(texts: pa.Array) -> Columns:
        keys, offsets = tokenize_to_keys(texts)
        ranks, symbols = vocabulary.look_up(keys)
        log_prob_per_count = maxent.log10_probabilities(symbols, offsets, keys)
        log_prob_per_count -= np.log10(vocabulary.masses[symbols])
        log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + 1)
        rare_words = to_list_array(
            keys[ranks < 0].view(np.int64),
            arrays.lengths_to_offsets(ranks < 0)[offsets],
        )
        totals = (
            arrays.segment_sums(terms, offsets)
            for terms in (log_prob_per_count, log_counts)
        )
        return np.diff(offsets), *totals, rare_words

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = "n_tokens long, per_count double, log_counts double, rare array<long>"
    rows = with_computed_columns(rows, "text", score_batch, schema).drop("text")
    rows = materialize(
        rows.selectExpr(
            "*", "size(rare) AS n_rare", "monotonically_increasing_id() AS row"
        )
    )
    rare_totals = aggregate(
        rows.select("row", F.explode("rare").alias("word")).join(
            model.word_counts, "word"
        ),
        ["row"],
        rare_known="count(*)",
        rare_log_counts="sum(log10(n + 1))",
    )
    log_counts = F.expr("log_counts + coalesce(rare_log_counts, 0)")
    log_normalizer = log10(vocabulary.n_tokens + vocabulary.n_words + 1)
    return rows.join(rare_totals, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        F.expr("n_tokens - n_rare + coalesce(rare_known, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (log_counts + F.col("per_count")).alias("score"),
    )


def _count_words(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counter = KeyCounter()
    for batch in pieces:
        counter.add(tokenize_to_keys(batch["text"])[0])
        if len(counter.keys) > _MAX_COUNTER_KEYS:
            yield counter.keys.view(np.int64), counter.counts
            counter = KeyCounter()
    yield counter.keys.view(np.int64), counter.counts


def _aggregate_expectations(
    texts: DataFrame, vocabulary: Vocabulary, maxent: MaxEnt
) -> np.ndarray:
    """Sum `MaxEnt.expectations` over all texts, shuffling partial sums by weight block."""
    size = 2 * maxent.weights.size
    bounds = np.append(np.arange(0, size, _WEIGHTS_PER_ROW), size)

    def compute_partial_counts(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size)
        for batch in pieces:
            keys, offsets = tokenize_to_keys(batch["text"])
            counts += maxent.expectations(
                vocabulary.look_up(keys)[1], offsets, keys
            ).ravel()
        if counts.any():
            yield bounds[:-1], to_binary_array(counts.astype(np.float32), bounds)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            for block in batch["counts"].to_pylist():
                total = total + np.frombuffer(block, np.float32)
        block = total.astype(np.float32).tobytes()
        yield pa.record_batch({"start": batch["start"][:1], "counts": [block]})

    schema = "start long, counts binary"
    blocks = (
        map_slices(texts, compute_partial_counts, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    counts = np.zeros(size)
    for start, block in blocks.collect():
        counts[start : start + _WEIGHTS_PER_ROW] = np.frombuffer(block, np.float32)
    return counts.reshape(2, -1)
