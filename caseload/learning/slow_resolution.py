"""Predict which requests will be unresolved after two weeks, using features known at creation."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.learning.splits import assign_split
from caseload.models.marts import COHORT_MIN_AGE_DAYS, in_cohort
from caseload.operators.frames import aggregate
from caseload.schemas import KEY
from caseload.storage.files import to_json_text
from caseload.storage.scratch import materialize_with_count

# Features, weighted by expected effect size: under a shared regularization penalty,
# scaling a feature by k lets it shift the log-odds k times as far.
_FEATURE_WEIGHTS = {
    ("agency",): 8,
    ("agency", "complaint_type"): 3,
    ("agency", "borough"): 1,
    ("borough",): 1,
    ("channel",): 1,
    ("weekday",): 1,
}
_INPUT_COLUMNS = tuple(
    dict.fromkeys(
        column for feature_cols in _FEATURE_WEIGHTS for column in feature_cols
    )
)
# Standard deviation, in log-odds, of the prior on a feature of value 1.
_PRIOR_SD = 0.2
_HASHED_FEATURES = 1 << 14
_EXAMPLES_PER_TASK = 250_000


def predict_slow_resolution(enriched: DataFrame) -> DataFrame:
    """Return each request's split, `is_slow` label (if known) and predicted probability `p_slow`.

    Uses ridge logistic regression on hashed categorical features: the model has a fixed size,
    scoring needs no join, and unseen categories have no effect. It is fitted on counts per
    category combination, so the cost of an iteration does not grow with the number of requests.
    """
    is_slow = f"is_open OR resolution_hours > {24 * COHORT_MIN_AGE_DAYS}"
    requests, n_train = materialize_with_count(
        enriched.selectExpr("*", "weekday(created_day) AS weekday").selectExpr(
            KEY,
            f"{assign_split(in_cohort())} AS split",
            f"if(split = 'score', NULL, {is_slow}) AS is_slow",
            *_INPUT_COLUMNS,
        ),
        counting="split = 'train'",
    )
    if not n_train:
        return requests.selectExpr(KEY, "split", "is_slow", "0.5D AS p_slow")

    log_odds = _fit(requests.filter("split = 'train'"), n_train)
    return requests.select(
        KEY, "split", "is_slow", (1 / (1 + F.exp(-log_odds))).alias("p_slow")
    )


def _hash_feature(feature_cols: Sequence[str]) -> str:
    return f"xxhash64('{'*'.join(feature_cols)}', {', '.join(feature_cols)})"


def _fit(train_df: DataFrame, n_train: int) -> Column:
    """Fit the logistic regression and return its log-odds as a native column expression."""
    tokens = ", ".join(
        f"array_repeat({_hash_feature(feature_cols)}, {weight})"
        for feature_cols, weight in _FEATURE_WEIGHTS.items()
    )
    examples = aggregate(
        train_df, [*_INPUT_COLUMNS, "is_slow"], weight="double(count(*))"
    ).selectExpr("double(is_slow) AS label", "weight", f"concat({tokens}) AS tokens")
    examples, n_examples = materialize_with_count(examples)
    # Coalesce to keep iterations fast, and sort to make floating-point sums deterministic.
    examples = examples.coalesce(1 + n_examples // _EXAMPLES_PER_TASK)
    examples = examples.sortWithinPartitions("tokens", "label")
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (n_train * _PRIOR_SD**2),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(examples))

    # `HashingTF` and SQL's `hash` use the same MurmurHash3 for integers.
    feature_indices = F.expr(
        f"transform(concat({tokens}), token -> pmod(hash(token), {_HASHED_FEATURES}))"
    )
    coefficients_json = to_json_text(model.coefficients.toArray().tolist())
    coefficients = F.from_json(F.lit(coefficients_json), "array<double>")
    return F.aggregate(
        feature_indices,
        F.lit(model.intercept),
        lambda acc, index: acc + F.get(coefficients, index),
    )
