"""The models derived from a request table, each planned lazily on first access."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation

from caseload.models import marts
from caseload.models.enrichment import (
    TOTALS_AGGREGATES,
    TOTALS_SCHEMA,
    enrich,
    compute_request_totals,
)
from caseload.models.staging import stage
from caseload.operators.frames import (
    create_local_df,
    observe_metrics,
    collect_single_row,
    run_concurrently,
)
from caseload.storage.scratch import materialize

# Staged columns read by marts, tests, checks and exports. Excludes long text columns.
_ANALYSED_COLUMNS = (
    "unique_key",
    "created_at",
    "created_at_utc",
    "closed_at_utc",
    "has_invalid_closed_date",
    "agency",
    "complaint_type",
    "status",
    "borough",
    "published_at_utc",
    "_last_run_id",
    "_load_count",
)


class Models:
    """Staged and enriched requests, their totals and the three marts.

    Each model is a lazy view of `requests` unless a precomputed DataFrame is passed under its
    name, in which case downstream models read from that DataFrame.
    """

    def __init__(
        self,
        requests: DataFrame,
        min_age_days: int = marts.COHORT_MIN_AGE_DAYS,
        **computed: DataFrame,
    ):
        self.spark = requests.sparkSession
        self.requests = requests
        self.min_age_days = min_age_days
        self._computed = computed
        vars(self).update(computed)

    def using(self, **computed: DataFrame) -> Models:
        """Return a copy with the named models overridden by precomputed DataFrames."""
        return Models(
            self.requests, self.min_age_days, **{**self._computed, **computed}
        )

    def staged_once(self) -> Models:
        """Materialize the staged requests so that repeated reads parse the table only once.

        Totals are collected as observed metrics, avoiding a separate scan. Only the staged
        columns that the daily job reads are kept.
        """
        observation = Observation()
        string_exprs = {
            name: f"string({expr})" for name, expr in TOTALS_AGGREGATES.items()
        }
        observed = observe_metrics(stage(self.requests), observation, **string_exprs)
        staged = materialize(observed.selectExpr(*_ANALYSED_COLUMNS))
        return self.using(staged=staged, totals=self._totals_from(observation.get))

    def computing(self, *mart_names: str) -> Models:
        """Materialize the totals and the named marts for a job that reads them several times."""
        models = self
        if "totals" not in self._computed:
            string_totals = self.totals.selectExpr(
                *(f"string({name}) AS {name}" for name in TOTALS_AGGREGATES)
            )
            models = self.using(
                totals=self._totals_from(collect_single_row(string_totals))
            )
        pending_marts = [name for name in mart_names if name not in self._computed]
        mart_dfs = run_concurrently(
            self.spark, *(partial(models._materialized, name) for name in pending_marts)
        )
        return models.using(**dict(zip(pending_marts, mart_dfs, strict=True)))

    def _totals_from(self, string_totals: dict[str, str | None]) -> DataFrame:
        """Build typed totals from strings, as the end of 9999 in UTC overflows `datetime`."""
        df = create_local_df(
            self.spark,
            [string_totals],
            ", ".join(f"{name} string" for name in TOTALS_AGGREGATES),
        )
        return df.selectExpr(f"cast(struct(*) AS struct<{TOTALS_SCHEMA}>) AS t").select(
            "t.*"
        )

    def _materialized(self, name: str) -> DataFrame:
        return materialize(getattr(self, name))

    @cached_property
    def staged(self) -> DataFrame:
        """Typed and cleaned requests."""
        return stage(self.requests)

    @cached_property
    def totals(self) -> DataFrame:
        """One row of min/max timestamps and counts over the staged requests."""
        return compute_request_totals(self.staged)

    @cached_property
    def enriched(self) -> DataFrame:
        """Staged requests with their creation date, status flags and durations."""
        return enrich(self.staged, self.totals)

    @cached_property
    def daily_volume(self) -> DataFrame:
        """The volume mart."""
        return marts.daily_volume(self.enriched)

    @cached_property
    def resolution_time(self) -> DataFrame:
        """The resolution mart."""
        return marts.resolution_time(self.enriched, self.min_age_days)

    @cached_property
    def cohort_by_agency(self) -> DataFrame:
        """The resolution mart's agency rollup counts, without computing quantiles."""
        if marts.RESOLUTION in self._computed:
            rollups = self.resolution_time.filter("is_rollup")
            return rollups.selectExpr("agency", "n_requests", "n_closed")
        return marts.cohort_by_agency(self.enriched, self.min_age_days)

    @cached_property
    def backlog_aging(self) -> DataFrame:
        """The backlog mart."""
        return marts.backlog_aging(self.enriched)
