"""Toxicity scoring based on the clauses matched by the abuse grammar."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.abuse_grammar import ENGLISH_LEXICON, FACTORS, Clause, ClauseMatcher
from caseload.llm.batches import Columns, with_computed_columns
from caseload.llm.insult_lexicon import learn_insults
from caseload.operators.frames import aggregate
from caseload.operators.ordering import top_n_by_weight
from caseload.storage import scratch

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000

_LONG_TEXT_TOKENS = 500
_FIT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and grammar weights. The defaults work on English without fitting.

    An attack's score is its term weight times the factors assigned by the grammar, and a clause's
    score is the sum over its attacks. A text's log odds are the sum of its clause scores plus
    `bias`, minus a length penalty, since longer texts have more chance matches.
    """

    lexicon: Mapping[str, str] = field(default_factory=ENGLISH_LEXICON.copy)
    factors: Mapping[str, float] = field(default_factory=FACTORS.copy)
    term_weights: Mapping[str, float] = field(default_factory=dict)
    usual_weight: float = 3.0
    bias: float = -4.0
    length_allowance: float = 0.3

    def weigh(self, clause: Clause) -> float:
        """Return a matched clause's contribution to the log odds."""
        return sum(
            self.term_weights.get(term, self.usual_weight)
            * prod(map(self.factors.get, factor_names))
            for term, factor_names in clause.attacks
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `toxicity` (0 to 1) and `worst_clause` columns, replacing them if they exist.

    The score depends only on the text, which is not truncated, and repeated clauses count once.
    Null and empty texts score as having no matches, with a null `worst_clause`. Does not shuffle.
    """
    matcher = ClauseMatcher(model.lexicon)

    def score_batch(texts: pa.Array) -> Columns:
        clauses_per_text, n_tokens = matcher.match(texts)
        raw_scores = np.array(
            [sum(map(model.weigh, clauses)) for clauses in clauses_per_text]
        )
        log_odds = (
            model.bias + raw_scores - model.length_allowance * _length_feature(n_tokens)
        )
        worst_clauses = [
            max(clauses, key=model.weigh).text if clauses else None
            for clauses in clauses_per_text
        ]
        return _sigmoid(log_odds), worst_clauses

    return with_computed_columns(
        docs, text_column, score_batch, "toxicity double, worst_clause string"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    nested = docs.select(F.struct("*").alias("doc"))
    scored = score_toxicity(nested, model, f"doc.`{text_column}`")
    return scored.filter(F.col("toxicity") < threshold).select("doc.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Extend a model's insult lexicon and fit its weights to `labels` (an id and a 0/1 `toxic`).

    Samples at most `max_examples` labelled documents by id hash. Rows with a null id, label or
    text are ignored. Texts are deduplicated and labelled toxic if any duplicate is. With few
    examples the weights stay close to those of `base_model`, and with none they are unchanged.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.join(texts.select("id"), "id", "left_semi")
    sample = top_n_by_weight(
        valid_labels, "1 / abs(xxhash64(id) + 0.5D)", max_examples, "id", "toxic"
    )
    examples = texts.join(F.broadcast(sample), "id").filter("text IS NOT NULL")

    with scratch.working_folder(docs.sparkSession, "toxicity") as work_dir:
        examples = scratch.materialize(
            aggregate(examples, ["text"], toxic="any(toxic)"), work_dir
        )
        known_insults = [
            term for term, tag in base_model.lexicon.items() if tag == "insult"
        ]
        lexicon = {
            **dict.fromkeys(learn_insults(examples, known_insults, work_dir), "insult"),
            **base_model.lexicon,
        }
        return _fit_weights(
            replace(base_model, lexicon=lexicon),
            _extract_attack_features(examples, lexicon),
        )


def _length_feature(n_tokens: np.ndarray) -> np.ndarray:
    return np.log1p(n_tokens / _LONG_TEXT_TOKENS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_attack_features(
    examples: DataFrame, lexicon: Mapping[str, str]
) -> pa.Table:
    """Collect each example's label, token count and attack counts by (term, factor set)."""
    matcher = ClauseMatcher(lexicon)

    def count_attacks(texts: pa.Array) -> Columns:
        clauses_per_text, n_tokens = matcher.match(texts)
        counters = (
            Counter(attack for clause in clauses for attack in clause.attacks)
            for clauses in clauses_per_text
        )
        return n_tokens, [
            [
                (term, [name in factor_names for name in FACTORS], n)
                for (term, factor_names), n in counter.items()
            ]
            for counter in counters
        ]

    schema = "n_tokens long, attacks array<struct<term: string, factors: array<boolean>, n: int>>"
    features = with_computed_columns(
        examples, "text", count_attacks, schema
    ).withColumn("text", F.xxhash64("text"))
    # Sort deterministically so that the same examples produce exactly the same weights.
    return features.toArrow().sort_by("text")


def _fit_weights(base_model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Fit the weights by MAP estimation, with Gaussian priors on their log-scale deltas."""
    labels = examples["toxic"].to_numpy()
    length_feature = _length_feature(examples["n_tokens"].to_numpy())
    attacks_per_text = examples["attacks"].combine_chunks()
    text_indices = pc.list_parent_indices(attacks_per_text).to_numpy()
    attacks = attacks_per_text.flatten()
    encoded_terms = attacks.field("term").dictionary_encode()
    term_indices = encoded_terms.indices.to_numpy()
    terms = encoded_terms.dictionary.to_pylist()
    factor_mask = np.reshape(
        attacks.field("factors").flatten().cast(pa.float64()), (-1, len(FACTORS))
    )
    term_weights = np.array(
        [base_model.term_weights.get(term, base_model.usual_weight) for term in terms]
    )
    factors = np.array([base_model.factors[name] for name in FACTORS])
    base_weights = (
        attacks.field("n").to_numpy()
        * term_weights[term_indices]
        * (factors**factor_mask).prod(1)
    )

    # Parameter layout: deltas for the bias, length penalty, global term scale, factors and terms.
    split_indices = np.cumsum([1, 1, 1, len(factors)])
    prior_stds = np.concatenate(
        [[3.0, 1.5, 1.0], np.ones(len(factors)), np.full(len(terms), 0.3)]
    )

    def compute_gradient(deltas: np.ndarray) -> np.ndarray:
        bias_delta, length_delta, log_scale, factor_deltas, term_deltas = np.split(
            deltas, split_indices
        )
        weights = base_weights * np.exp(
            log_scale + factor_mask @ factor_deltas + term_deltas[term_indices]
        )
        length_penalty = (
            base_model.length_allowance * np.exp(length_delta) * length_feature
        )
        log_odds = (
            base_model.bias
            + bias_delta
            + np.bincount(text_indices, weights, len(labels))
            - length_penalty
        )
        residuals = labels - _sigmoid(log_odds)
        attack_grads = residuals[text_indices] * weights
        global_grads = [
            residuals.sum(),
            -residuals @ length_penalty,
            attack_grads.sum(),
        ]
        likelihood_grads = np.concatenate(
            [
                global_grads,
                attack_grads @ factor_mask,
                np.bincount(term_indices, attack_grads, len(terms)),
            ]
        )
        return likelihood_grads - deltas / prior_stds**2

    bias_delta, length_delta, log_scale, factor_deltas, term_deltas = np.split(
        _maximize_rprop(compute_gradient, len(prior_stds)), split_indices
    )
    scale = np.exp(log_scale).item()
    rescaled_weights = {
        term: weight * scale for term, weight in base_model.term_weights.items()
    }
    fitted_weights = zip(
        terms, (term_weights * scale * np.exp(term_deltas)).tolist(), strict=True
    )
    return replace(
        base_model,
        factors=dict(
            zip(FACTORS, (factors * np.exp(factor_deltas)).tolist(), strict=True)
        ),
        term_weights=rescaled_weights | dict(fitted_weights),
        usual_weight=base_model.usual_weight * scale,
        bias=base_model.bias + bias_delta.item(),
        length_allowance=base_model.length_allowance * np.exp(length_delta).item(),
    )


def _maximize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_params: int
) -> np.ndarray:
    """Run Rprop gradient ascent from zero. Each step size grows until its gradient changes sign."""
    params = np.zeros(n_params)
    step_sizes = np.full(n_params, 0.05)
    prev_signs = np.zeros(n_params)
    for _ in range(_FIT_STEPS):
        signs = np.sign(gradient_fn(params))
        step_sizes = np.minimum(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 0.2
        )
        params = params + signs * step_sizes
        prev_signs = signs
    return params
