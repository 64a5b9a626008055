"""Language identification by lowest cross-entropy under per-language character models."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.batches import Columns, KeyCounter, to_list_array, map_slices
from caseload.llm.character_models import InMemoryModels, TableBackedModels
from caseload.llm.kneser_ney import character_ngrams
from caseload.llm.parts import PART_BYTES
from caseload.operators.frames import aggregate
from caseload.storage import scratch

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
CALIBRATION_TEXTS = 10_000
FALSE_REJECTION_RATE = 0.01

_MAX_COUNTER_KEYS = 1 << 21
# Beyond this many characters, variation within a language is due more to topic than sampling noise.
_SETTLED_LENGTH = 200


@dataclass(frozen=True)
class Calibration:
    """Cross-entropy calibration for `languages`, fitted on held-out texts.

    `sharpness` scales cross-entropy differences before the softmax. A text is rejected if its
    cross-entropy is more than `tolerance` above its predicted language's baseline (`usual`).
    """

    languages: list[str]
    usual: np.ndarray
    sharpness: float = 1.0
    tolerance: float = np.inf

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's length-adjusted excess over its predicted language's baseline."""
        deviation = entropies.min(axis=1) - self.usual[entropies.argmin(axis=1)]
        return deviation / np.sqrt(1 + _SETTLED_LENGTH / np.maximum(lengths, 1))

    def identify(self, entropies: np.ndarray, lengths: np.ndarray) -> Columns:
        """Compute the columns that `identify_language` adds."""
        if not self.languages:
            return [[value] * len(lengths) for value in (UNDETERMINED, 0.0, None, True)]
        is_blank = lengths == 0
        names = np.array([*self.languages, UNDETERMINED])
        predictions = names[np.where(is_blank, -1, entropies.argmin(axis=1))]
        score = (
            np.exp(_log_posteriors(entropies, lengths, self.sharpness).max(axis=1))
            * ~is_blank
        )
        rejected = (score < 0.5) | (self.excess(entropies, lengths) > self.tolerance)
        return (
            predictions,
            score,
            pa.array(entropies.min(axis=1), mask=is_blank),
            rejected,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their cross-entropy calibration."""

    models: InMemoryModels | TableBackedModels
    calibration: Calibration


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred`, `lang_score`, `cross_entropy` and `rejected` columns.

    The prediction is the trained language with the lowest cross-entropy over the whole text, with
    ties broken by name, and the score is its probability. `rejected` flags a poor fit or an
    ambiguous prediction. Null texts and texts without letters are labelled `und` and rejected
    with a score of 0, as is every text if no language was trained.
    """
    schema = (
        "lang_pred string, lang_score double, cross_entropy double, rejected boolean"
    )
    return identifier.models.judged(
        docs, text_column, identifier.calibration.identify, schema
    )


def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_ngrams: int = MAX_NGRAMS,
    calibration_texts: int = CALIBRATION_TEXTS,
    false_rejections: float = FALSE_REJECTION_RATE,
    part_bytes: int = PART_BYTES,
) -> LanguageIdentifier:
    """Fit a language identifier on all rows with a non-null text and language.

    The models keep every n-gram. They are sent to the executors if they total at most `max_ngrams`.
    Larger models stay in a table and are looked up in partitions of `part_bytes`, which takes more
    time and disk; neither setting affects the results. A 10% holdout is counted separately, so that
    up to `calibration_texts` held-out texts can be scored by models trained without them. The
    rejection threshold targets a false rejection rate of `false_rejections` on that sample.
    """
    examples = docs.select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    )
    examples = examples.dropna().withColumn(
        "set_aside", F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    )
    counts = map_slices(
        examples, _count_ngrams, "lang string, set_aside boolean, ngram long, n long"
    )
    counts = aggregate(
        counts, ["lang", "ngram"], n="sum(n)", n_seen="sum(if(set_aside, 0, n))"
    )
    with scratch.working_folder(docs.sparkSession, "languages") as work_dir:
        counts, n_ngrams = scratch.materialize_with_count(counts, work_dir)
        train, full = (
            counts.selectExpr("lang", "ngram", f"{n} AS n") for n in ("n_seen", "n")
        )
        if n_ngrams <= max_ngrams:
            train_models, models = InMemoryModels(train), InMemoryModels(full)
        else:
            train_models, models = TableBackedModels(
                train, part_bytes, work_dir
            ), TableBackedModels(full, part_bytes)
        sample = _score_sample(
            examples.filter("set_aside"), train_models, calibration_texts
        )
    return LanguageIdentifier(
        models, _fit_calibration(models.languages, sample, false_rejections)
    )


def _count_ngrams(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counters: dict[tuple[str, bool], KeyCounter] = defaultdict(KeyCounter)

    def flush_counters() -> Iterator[Columns]:
        while counters:
            key, counter = counters.popitem()
            key_columns = (pa.repeat(value, len(counter.keys)) for value in key)
            yield *key_columns, counter.keys.view(np.int64), counter.counts

    for batch in pieces:
        ngrams, offsets = character_ngrams(batch["text"])
        keys = zip(
            batch["lang"].to_pylist(), batch["set_aside"].to_pylist(), strict=True
        )
        ngrams_by_key = defaultdict(list)
        for key, text_ngrams in zip(keys, np.split(ngrams, offsets[1:-1]), strict=True):
            ngrams_by_key[key].append(text_ngrams)
        for key, ngram_arrays in ngrams_by_key.items():
            counters[key].add(np.concatenate(ngram_arrays))
        if sum(len(counter.keys) for counter in counters.values()) > _MAX_COUNTER_KEYS:
            yield from flush_counters()
    yield from flush_counters()


def _score_sample(
    examples: DataFrame, models: InMemoryModels | TableBackedModels, sample_size: int
) -> pa.Table:
    def to_score_columns(entropies: np.ndarray, lengths: np.ndarray) -> Columns:
        return (
            to_list_array(
                entropies.ravel(), np.arange(len(lengths) + 1) * entropies.shape[1]
            ),
            lengths,
        )

    examples = examples.filter(F.col("lang").isin(models.languages))
    scores = models.judged(
        examples, "text", to_score_columns, "entropies array<double>, length long"
    )
    scores = scores.select(
        "lang", "entropies", "length", F.xxhash64("text").alias("lot")
    )
    sample = scores.distinct().orderBy("lot", "lang").limit(sample_size).toArrow()
    return sample.filter(pc.field("length") > 0)


def _fit_calibration(
    languages: list[str], sample: pa.Table, false_rejections: float
) -> Calibration:
    baselines = np.full(len(languages), np.inf)
    if not len(sample):
        return Calibration(languages, baselines)
    entropies = np.stack(sample["entropies"].to_numpy())
    lengths = sample["length"].to_numpy()
    row_ids = np.arange(len(sample))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()

    def compute_loss(sharpness: float) -> float:
        log_likelihood = _log_posteriors(entropies, lengths, sharpness)[
            row_ids, labels
        ].sum()
        return np.log(sharpness) ** 2 - log_likelihood

    for language in np.unique(labels):
        baselines[language] = np.median(entropies[labels == language, language])
    sharpness = min(np.geomspace(0.01, 10, 61), key=compute_loss)
    calibration = Calibration(languages, baselines, float(sharpness))
    excess = np.sort(calibration.excess(entropies, lengths))
    # Conformal quantile for the target false rejection rate; infinite if the sample is too small.
    rank = int(np.ceil((len(excess) + 1) * (1 - false_rejections)))
    return replace(calibration, tolerance=float(np.append(excess, np.inf)[rank - 1]))


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = (
        -sharpness * np.sqrt(np.minimum(lengths, _SETTLED_LENGTH))[:, None] * entropies
    )
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
