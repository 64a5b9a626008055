"""Anomaly detection for daily request volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.functions.times import SECONDS_PER_HOUR, local_to_utc
from caseload.models.model_set import Models
from caseload.operators.frames import aggregate, filter_without_pushdown, with_scalars

BASELINE_WEEKS = 4
MIN_BASELINE_WEEKS = 2
ANOMALY_TOLERANCE = 0.25

_HAS_BASELINE = f"baseline_weeks >= {MIN_BASELINE_WEEKS}"


def filter_complete_days(
    counts_df: DataFrame, totals_df: DataFrame, lag_df: DataFrame
) -> DataFrame:
    """Keep rows whose `created_day` is complete, adding `day_end_utc` and `lag_hours`.

    A day is considered complete if it ended at least the p90 publication lag before the latest
    source update. Later days are only partially published and would look like a drop in volume.
    """
    next_midnight = "cast(date_add(created_day, 1) AS timestamp_ntz)"
    days_df = with_scalars(
        counts_df.selectExpr("*", f"{local_to_utc(next_midnight)} AS day_end_utc"),
        lag_df.selectExpr("p90_hours AS lag_hours"),
        totals_df.select("source_updated_at_utc"),
    )
    complete_at = f"day_end_utc + bigint(round(lag_hours * {SECONDS_PER_HOUR})) * INTERVAL 1 SECOND"
    complete_days_df = filter_without_pushdown(
        days_df, f"{complete_at} <= source_updated_at_utc"
    )
    return complete_days_df.drop("source_updated_at_utc")


def get_complete_day_counts(models: Models, lag_df: DataFrame) -> DataFrame:
    """Return request counts for the days expected to be fully published."""
    counts_df = aggregate(
        models.daily_volume, ["created_day"], n_requests="sum(n_requests)"
    )
    return filter_complete_days(counts_df, models.totals, lag_df)


def _with_baseline(counts_df: DataFrame, segment_columns: Sequence[str]) -> DataFrame:
    """Compare each day with the mean of the same weekday in prior weeks, ignoring missing days.

    Each window partition has one row per week, so its size depends on the date range rather than
    the data volume.
    """
    baseline_window = f"""(PARTITION BY {", ".join([*segment_columns, "weekday(created_day)"])}
                   ORDER BY unix_date(created_day)
                   RANGE BETWEEN {7 * BASELINE_WEEKS} PRECEDING AND 7 PRECEDING)"""
    return counts_df.selectExpr(
        "created_day",
        *segment_columns,
        "n_requests",
        f"cast(count(*) OVER {baseline_window} AS int) AS baseline_weeks",
        f"avg(n_requests) OVER {baseline_window} AS baseline_mean",
    ).selectExpr(
        "*",
        "n_requests / baseline_mean AS ratio",
        f"ratio NOT BETWEEN {1 - ANOMALY_TOLERANCE}D AND {1 + ANOMALY_TOLERANCE}D AS flagged",
    )


def detect_volume_anomalies(
    counts_df: DataFrame, segment_columns: Sequence[str] = ()
) -> DataFrame:
    """Compare each day that has enough history with its same-weekday baseline, per segment.

    Volume has strong weekly seasonality, so this baseline allows a much tighter tolerance than a
    simple mean.
    """
    return _with_baseline(counts_df, segment_columns).filter(_HAS_BASELINE)


def check_volume(complete_days_df: DataFrame) -> DataFrame:
    """Return a one-row volume check for the output of `get_complete_day_counts`.

    Only the latest evaluated day determines the status.
    """
    day_struct = (
        "struct(created_day, n_requests, baseline_mean, baseline_weeks, ratio, flagged)"
    )
    return aggregate(
        _with_baseline(complete_days_df, ()),
        [],
        n_complete_days="count(*)",
        last_complete_day="max(created_day)",
        n_evaluated=f"count_if({_HAS_BASELINE})",
        flagged_days=f"sort_array(collect_list(if({_HAS_BASELINE} AND flagged, created_day, NULL)))",
        latest=f"max(if({_HAS_BASELINE}, {day_struct}, NULL))",
    ).selectExpr(
        "if(latest IS NULL, 'info', if(latest.flagged, 'warn', 'pass')) AS status",
        "* EXCEPT (latest)",
        "latest.created_day AS latest_day",
        "latest.n_requests",
        "latest.ratio",
        "latest.baseline_mean",
        "latest.baseline_weeks",
    )
