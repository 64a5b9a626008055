"""Single-pass approximate metrics using mergeable sketches that shuffle a few KB per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.times import SECONDS_PER_HOUR
from caseload.models.marts import (
    ALL,
    RESOLUTION_GRAIN,
    aggregate_with_agency_rollup,
    cohort,
)
from caseload.operators.frames import aggregate
from caseload.quality.lateness import LATE_PUBLICATION_HOURS, with_publication_lag
from caseload.schemas import KEY

# Bounds the rank error at 0.1%, a tenth of the documented tolerance.
_QUANTILE_ACCURACY = 1_000
# 2**16 registers have a standard error of 0.4%.
_HLL_BITS = 16


def _median_and_p90(value_expr: str) -> str:
    return f"percentile_approx({value_expr}, array(0.5D, 0.9D), {_QUANTILE_ACCURACY})"


def approx_resolution_time(enriched_df: DataFrame) -> DataFrame:
    """Approximate the resolution mart with exact counts and quantiles within 1% rank error."""
    infinity = "double('inf')"
    measures = {
        "n_requests": "count(*)",
        "n_closed": "count(resolution_hours)",
        "hours": _median_and_p90(f"coalesce(resolution_hours, {infinity})"),
    }
    return aggregate_with_agency_rollup(cohort(enriched_df), measures).selectExpr(
        *RESOLUTION_GRAIN,
        "n_requests",
        "n_closed",
        f"nullif(hours[0], {infinity}) AS median_hours",
        f"nullif(hours[1], {infinity}) AS p90_hours",
    )


def approx_publication_lag(parsed_df: DataFrame) -> DataFrame:
    """Estimate publication lag quantiles per creation day and for `(all)`, within 1% rank error."""
    lags_df = with_publication_lag(parsed_df).selectExpr(
        "cast(created_at AS date) AS created_day",
        f"lag_seconds / {SECONDS_PER_HOUR} AS hours",
    )
    rollup_df = lags_df.rollup("created_day").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if(hours > {LATE_PUBLICATION_HOURS}) AS n_late"),
        F.expr(f"{_median_and_p90('hours')} AS quantiles"),
    )
    return rollup_df.selectExpr(
        f"coalesce(string(created_day), '{ALL}') AS period",
        "n_rows",
        "n_late / n_rows AS share_late",
        "quantiles[0] AS p50_hours",
        "quantiles[1] AS p90_hours",
    )


def approx_distinct_keys(pages_df: DataFrame) -> DataFrame:
    """Return each run's row count with approximate per-run and cumulative distinct key counts.

    The cumulative union processes only one fixed-size HyperLogLog sketch per run.
    """
    sketches_df = aggregate(
        pages_df,
        ["run_id"],
        n_rows="count(*)",
        sketch=f"hll_sketch_agg({KEY}, {_HLL_BITS})",
    )
    return sketches_df.selectExpr(
        "run_id",
        "n_rows",
        "hll_sketch_estimate(sketch) AS n_keys",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY run_id)) AS n_keys_so_far",
    )
