"""Resolution metrics by agency. Window functions run over daily aggregates, never request rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.times import SECONDS_PER_HOUR
from caseload.models.enrichment import OUTCOME_KNOWN
from caseload.models.marts import COHORT_MIN_AGE_DAYS, in_cohort
from caseload.operators.frames import aggregate, filter_without_pushdown
from caseload.operators.quantiles import nearest_rank, order_statistics


def backlog_by_day(enriched_df: DataFrame) -> DataFrame:
    """Count created, closed and end-of-day open requests per agency for each day with activity."""
    created_event = "struct(created_day AS calendar_day, true AS enters)"
    closed_event = "struct(cast(closed_at AS date) AS calendar_day, false AS enters)"
    events_df = enriched_df.selectExpr(
        "agency",
        f"""inline(CASE WHEN is_open THEN array({created_event})
                        WHEN resolution_seconds IS NOT NULL THEN array({created_event}, {closed_event}) END)""",
    )
    return aggregate(
        events_df,
        ["agency", "calendar_day"],
        n_created="count_if(enters)",
        n_closed="count_if(NOT enters)",
    ).selectExpr(
        "*",
        "sum(n_created - n_closed) OVER (PARTITION BY agency ORDER BY calendar_day) AS n_open",
    )


def survival_curve(enriched_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unresolved share by agency and age in days.

    Open requests are right-censored at their current age, so recent requests can be included.
    """
    ages_df = filter_without_pushdown(enriched_df, OUTCOME_KNOWN).selectExpr(
        "agency",
        "is_open",
        "int(floor(if(is_open, open_age_days, resolution_hours / 24))) AS age_days",
    )
    risk_table_df = aggregate(
        ages_df,
        ["agency", "age_days"],
        n_closed="count_if(NOT is_open)",
        n_censored="count_if(is_open)",
    ).selectExpr(
        "agency",
        "age_days",
        "sum(n_closed + n_censored) OVER (PARTITION BY agency ORDER BY age_days DESC) AS n_at_risk",
        "n_closed",
        "n_censored",
    )
    cumulative_window = Window.partitionBy("agency").orderBy("age_days")
    return risk_table_df.withColumn(
        "share_unresolved",
        F.product(F.expr("1 - n_closed / n_at_risk")).over(cumulative_window),
    )


def closed_only_bias(
    enriched_df: DataFrame, min_age_days: int = COHORT_MIN_AGE_DAYS
) -> DataFrame:
    """Compare each agency's cohort median resolution time with that of all its closed requests.

    Both populations are ranked in a single pass by grouping on agency and population.
    """
    populations_expr = (
        f"array(if({in_cohort(min_age_days)}, 'cohort', NULL), "
        "if(resolution_seconds IS NULL, NULL, 'closed'))"
    )
    durations_df = enriched_df.selectExpr(
        "agency",
        f"explode({populations_expr}) AS population",
        "resolution_seconds AS value",
    ).filter("population IS NOT NULL")
    medians_df = order_statistics(
        aggregate(durations_df, durations_df.columns, frequency="count(*)"),
        ["agency", "population"],
        ranks={"median": nearest_rank(50)},
        counts={"n_open": "value IS NULL"},
    )

    def pivot_metric(population: str, metric_expr: str) -> str:
        return f"max({metric_expr}) FILTER (WHERE population = '{population}')"

    return (
        aggregate(
            medians_df,
            ["agency"],
            n_requests=pivot_metric("cohort", "n"),
            share_open=pivot_metric("cohort", "n_open / n"),
            median_hours=pivot_metric("cohort", f"median / {SECONDS_PER_HOUR}"),
            n_closed_all=f"coalesce({pivot_metric('closed', 'n')}, 0)",
            closed_only_median_hours=pivot_metric(
                "closed", f"median / {SECONDS_PER_HOUR}"
            ),
        )
        .filter("n_requests IS NOT NULL")
        .selectExpr(
            "*",
            "1 - try_divide(closed_only_median_hours, median_hours) AS understated_share",
        )
    )
