"""The build's 26 data tests: 21 column-level tests and five table-level tests on the marts.

Each test is an aggregate that counts failures, so all tests on a model run in a single pass.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import is_in, quoted
from caseload.models.marts import AGE_BUCKETS, BACKLOG, MARTS, RESOLUTION, VOLUME
from caseload.models.model_set import Models
from caseload.models.staging import BOROUGHS, UNSPECIFIED_BOROUGH, STATUSES
from caseload.operators.frames import aggregate
from caseload.schemas import KEY

RAW = "raw_requests"
STAGED = "stage_requests"
ENRICHED = "enrich_requests"

# The three models upstream of every mart, mapped to their attribute names in `Models`.
UPSTREAM_MODELS = {RAW: "requests", STAGED: "staged", ENRICHED: "enriched"}

GRAIN_TEST = "mart_grains_unique"

_STATUS_EXPR = "CASE WHEN n_failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END"


@dataclass(frozen=True)
class DataTest:
    """A data quality rule that a model must satisfy.

    `failures` and `checked` are aggregate expressions over the model that count violations and
    records checked. If a subquery is needed, `failures` is a callable that takes the models.
    """

    model: str
    name: str
    failures: str | Callable[[Models], Column]
    column: str | None = None
    severity: str = "error"
    checked: str = "count(*)"

    def result(self, models: Models) -> Column:
        """Build the aggregate expression that produces this test's result row."""
        failures = (
            self.failures(models) if callable(self.failures) else F.expr(self.failures)
        )
        column = quoted(self.column) if self.column else "string(NULL)"
        return F.expr(
            f"struct({quoted(self.model)} AS model, {quoted(self.name)} AS test, "
            f"{column} AS column_name, '{self.severity}' AS severity, {self.checked} AS n_checked)"
        ).withField("n_failures", failures)


def get_model_df(models: Models, model: str) -> DataFrame:
    """Look up a model's DataFrame by the name used in tests and reports."""
    return getattr(models, UPSTREAM_MODELS.get(model, model))


def not_null(model: str, *columns: str) -> list[DataTest]:
    """Create one test per column that counts each null as a failure."""
    return [
        DataTest(model, "not_null", f"count_if({column} IS NULL)", column)
        for column in columns
    ]


def accepted_values(
    model: str, column: str, values: Iterable[str], severity: str = "error"
) -> DataTest:
    """Create a test that counts each distinct non-null value outside `values` as a failure."""
    failures_expr = f"count(DISTINCT if({is_in(column, values)}, NULL, {column}))"
    return DataTest(model, "accepted_values", failures_expr, column, severity)


def unique(model: str, column: str) -> DataTest:
    """Create a test that counts each duplicated value as one failure."""
    return DataTest(
        model, "unique", partial(_count_duplicate_keys, model, [column]), column
    )


def _unique_grain_test(mart: str) -> DataTest:
    return DataTest(
        mart, GRAIN_TEST, partial(_count_duplicate_keys, mart, MARTS[mart].grain)
    )


def _count_duplicate_keys(model: str, key: Sequence[str], models: Models) -> Column:
    counts = aggregate(get_model_df(models, model), key, n="count(*)")
    return counts.selectExpr("count_if(n > 1)").scalar()


def _reconciliation_test(
    mart: str, name: str, column: str, get_source_df: Callable[[Models], DataFrame]
) -> DataTest:
    """Create a test that reports one failure unless `column` sums to the source row count."""
    total_expr = f"coalesce(sum({column}), 0)"

    def flag_mismatch(models: Models) -> Column:
        return (
            F.expr(total_expr) != get_source_df(models).selectExpr("count(*)").scalar()
        ).cast("bigint")

    return DataTest(mart, name, flag_mismatch, checked=total_expr)


COLUMN_TESTS = (
    *not_null(RAW, KEY, "created_date"),
    *not_null(STAGED, KEY, "created_at", "created_at_utc", "complaint_type"),
    unique(STAGED, KEY),
    accepted_values(STAGED, "borough", (*BOROUGHS, UNSPECIFIED_BOROUGH)),
    # A new upstream status value needs review, but should not block the daily refresh.
    accepted_values(STAGED, "status", STATUSES, severity="warn"),
    *not_null(ENRICHED, KEY, "created_day"),
    unique(ENRICHED, KEY),
    *not_null(VOLUME, "created_day", "borough", "n_requests"),
    *not_null(RESOLUTION, "agency", "complaint_type", "n_requests", "share_open"),
    *not_null(BACKLOG, "n_open"),
    accepted_values(BACKLOG, "age_bucket", AGE_BUCKETS),
)

CONSISTENCY_TESTS = (
    _reconciliation_test(
        VOLUME, "daily_volume_reconciles", "n_requests", lambda models: models.staged
    ),
    _reconciliation_test(
        BACKLOG,
        "backlog_reconciles",
        "n_open",
        lambda models: models.enriched.filter("is_open"),
    ),
    # One logical test, run per mart so that a failure blocks only the affected mart.
    *map(_unique_grain_test, MARTS),
    DataTest(
        RESOLUTION,
        "resolution_median_censoring",
        "count_if((median_hours IS NOT NULL) != (2 * n_closed >= n_requests))",
    ),
    DataTest(
        RESOLUTION,
        "resolution_quantiles_ordered",
        "count_if(median_hours < 0 OR p90_hours < median_hours)",
    ),
)

ALL_TESTS = COLUMN_TESTS + CONSISTENCY_TESTS


def run_tests(models: Models, tests: Iterable[DataTest]) -> DataFrame:
    """Return one row per test: `model`, `test`, `column_name`, `severity`, counts and `status`."""
    exprs_by_model: dict[str, list[Column]] = {}
    for test in tests:
        exprs_by_model.setdefault(test.model, []).append(test.result(models))
    model_results = (
        get_model_df(models, model).agg(F.array(*exprs).alias("results"))
        for model, exprs in exprs_by_model.items()
    )
    results = reduce(DataFrame.union, model_results).selectExpr("inline(results)")
    return results.selectExpr("*", f"{_STATUS_EXPR} AS status")


def aggregate_by_test(results: DataFrame) -> DataFrame:
    """Aggregate `run_tests` results across models, grouping by test and severity."""
    totals = aggregate(
        results,
        ["test", "severity"],
        n_checked="sum(n_checked)",
        n_failures="sum(n_failures)",
    )
    return totals.selectExpr(
        "test", "n_checked", "n_failures", f"{_STATUS_EXPR} AS status"
    )
