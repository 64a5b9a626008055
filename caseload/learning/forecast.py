"""Forecast each borough's daily volume from its weekly seasonality."""

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate, with_scalars
from caseload.storage.scratch import materialize

HORIZON_DAYS = 7
# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 21
# Clip outliers, such as storms or outages, to within this fraction of the weekday median.
_OUTLIER_BAND = 0.1


def forecast_daily_volume(
    daily_by_borough: DataFrame, complete_days: DataFrame
) -> DataFrame:
    """Forecast the week after the last complete day per borough, and backtest the week up to it.

    Each forecast is the citywide baseline for that weekday times the borough's share. Each week
    is trained only on data up to its `origin`, the day before the week starts.
    """
    last_day = complete_days.selectExpr("max(created_day) AS last_day")
    daily = materialize(with_scalars(daily_by_borough, last_day)).filter(
        "last_day IS NOT NULL"
    )
    history = daily.selectExpr(
        "*",
        "weekday(created_day) AS weekday",
        f"explode(array(last_day - {HORIZON_DAYS}, last_day)) AS origin",
    ).filter("created_day <= origin")
    recency_weight = f"pow(0.5D, datediff(origin, created_day) / {HALF_LIFE_DAYS})"
    history = history.selectExpr("*", f"greatest({recency_weight}, 1e-100) AS weight")

    target_dates = f"sequence(last_day - {HORIZON_DAYS - 1}, last_day + {HORIZON_DAYS})"
    targets = (
        daily.select("borough", "last_day")
        .distinct()
        .selectExpr("*", f"explode({target_dates}) AS created_day")
        .selectExpr(
            "*",
            "weekday(created_day) AS weekday",
            f"if(created_day > last_day, last_day, last_day - {HORIZON_DAYS}) AS origin",
        )
    )
    baselines = _city_weekday_baselines(history)
    blended_share = "trust * coalesce(try_element_at(own_shares, weekday), 0) + (1 - trust) * usual_share"
    return (
        targets.join(baselines, ["origin", "weekday"], "left")
        .join(_borough_shares(history, baselines), ["origin", "borough"], "left")
        .join(daily.drop("last_day"), ["borough", "created_day"], "left")
        .selectExpr(
            "borough",
            "created_day",
            "if(created_day > last_day, NULL, coalesce(n, 0)) AS actual",
            f"coalesce(typical * ({blended_share}), 0D) AS forecast",
        )
    )


def _city_weekday_baselines(history: DataFrame) -> DataFrame:
    """Compute total weight (`seen`) and citywide baseline (`typical`) per origin and weekday."""
    weekday_window = "PARTITION BY origin, weekday"
    in_upper_half = f"2 * sum(weight) OVER ({weekday_window} ORDER BY n) >= sum(weight) OVER ({weekday_window})"
    daily_totals = (
        aggregate(history, ["origin", "weekday", "created_day", "weight"], n="sum(n)")
        .selectExpr("*", f"{in_upper_half} AS in_upper_half")
        .selectExpr(
            "*", f"min(if(in_upper_half, n, NULL)) OVER ({weekday_window}) AS usual"
        )
    )
    clipped = f"greatest(least(n, usual * {1 + _OUTLIER_BAND}D), usual * {1 - _OUTLIER_BAND}D)"
    baselines = aggregate(
        daily_totals,
        ["origin", "weekday"],
        seen="sum(weight)",
        typical=f"sum(weight * {clipped}) / sum(weight)",
        mean_weight="sum(weight * weight) / sum(weight)",
    )
    return baselines.selectExpr(
        "*",
        "sum(seen) OVER (PARTITION BY origin) AS n_days",
        "count(*) OVER (PARTITION BY origin) AS n_weekdays",
        "avg(mean_weight) OVER (PARTITION BY origin) AS one_day",
    )


def _borough_shares(history: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each borough's share of citywide volume per origin, by weekday and overall.

    `trust` estimates the fraction of between-weekday variance that is not noise, using the
    week-to-week variance within each weekday as the noise estimate.
    """
    daily_shares = history.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY origin, created_day) AS share"
    )
    weighted_sums = aggregate(
        daily_shares,
        ["origin", "borough", "weekday"],
        total="sum(weight * share)",
        squares="sum(weight * share * share)",
    )
    explained_sum_sq = "sum(total * total / seen)"
    return aggregate(
        weighted_sums.join(baselines, ["origin", "weekday"]),
        ["origin", "borough", "n_days", "n_weekdays", "one_day"],
        own_shares="map_from_entries(collect_list(struct(weekday, total / seen)))",
        usual_share="sum(total) / n_days",
        within=f"try_divide(sum(squares) - {explained_sum_sq}, n_days - n_weekdays * one_day)",
        across=f"try_divide({explained_sum_sq} - pow(sum(total), 2) / n_days, (n_weekdays - 1) * one_day)",
    ).selectExpr(
        "origin",
        "borough",
        "own_shares",
        "usual_share",
        "least(greatest(1 - try_divide(within, across), 0), 1) AS trust",
    )
