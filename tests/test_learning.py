"""Test the ML models against simple baselines on holdout data and check for label leakage."""

import math
from collections.abc import Callable
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseload.learning import boroughs, forecast, queries, slow_resolution
from caseload.models.duckdb_sql import COHORT_SQL, STAGE_REQUESTS_SQL
from caseload.models.queries import load_models
from caseload.operators.frames import create_local_df
from caseload.quality.duckdb_sql import COMPLETE_DAYS_SQL
from tests import made_up
from tests.compare import collect_records, query_records

HOLDOUT_FILTER = "right(unique_key, 1) IN ('0', '1')"


@pytest.fixture(params=["typical", "large"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def join_with_staged(result_df, tables: str, *columns: str) -> pd.DataFrame:
    staged_pdf = pd.DataFrame(query_records(tables, STAGE_REQUESTS_SQL))[
        ["unique_key", *columns]
    ]
    joined_pdf = pd.DataFrame(collect_records(result_df)).merge(
        staged_pdf, validate="one_to_one"
    )
    assert len(joined_pdf) == len(staged_pdf)
    return joined_pdf


def test_slow_resolution_model_beats_agency_baseline(spark, tables):
    scored = join_with_staged(
        queries.predict_slow_resolution(spark, tables), tables, "agency"
    )
    labels = query_records(
        tables,
        f"SELECT unique_key, {HOLDOUT_FILTER}, is_open OR resolution_hours > 336 {COHORT_SQL}",
    )
    labelled = scored[scored.split != "score"]
    actual = zip(
        labelled.unique_key, labelled.split == "test", labelled.is_slow, strict=True
    )
    assert set(actual) == {tuple(label.values()) for label in labels}

    train, test = (
        labelled[labelled.split == split].astype({"is_slow": float})
        for split in ("train", "test")
    )
    baseline = test.agency.map(train.groupby("agency").is_slow.mean()).fillna(
        train.is_slow.mean()
    )
    assert scored.p_slow.between(0, 1).all()
    assert ((test.p_slow - test.is_slow) ** 2).mean() < (
        (baseline - test.is_slow) ** 2
    ).mean()


def test_holdout_labels_do_not_leak_into_slow_resolution_model(spark, awkward_tables):
    enriched_df = load_models(spark, awkward_tables).enriched
    relabelled_df = enriched_df.withColumn(
        "is_open", F.expr(f"is_open OR {HOLDOUT_FILTER}")
    )
    original_scores, relabelled_scores = (
        dict(
            slow_resolution.predict_slow_resolution(df)
            .select("unique_key", "p_slow")
            .collect()
        )
        for df in (enriched_df, relabelled_df)
    )
    assert relabelled_scores == pytest.approx(original_scores, abs=1e-6)


@pytest.mark.parametrize(
    "created", ["2025-11-10", "2025-10-01"], ids=["no cohort", "only slow ones"]
)
def test_scores_requests_with_empty_or_single_class_training_set(
    spark, tmp_path, created
):
    rows = [made_up.stored(2, created_date=created), made_up.stored(3, agency=None)]
    scored_df = queries.predict_slow_resolution(
        spark, made_up.write_tables(tmp_path, raw_requests=rows)
    )
    assert [0.5 <= row.p_slow <= 1 for row in scored_df.collect()] == [True, True]


def test_borough_imputation_beats_zip_code_baseline(spark, tables):
    imputed = join_with_staged(
        queries.impute_borough(spark, tables), tables, "incident_zip"
    )
    train, test = (imputed[imputed.split == split] for split in ("train", "test"))
    borough_by_zip = train.groupby("incident_zip").borough.agg(
        lambda values: values.mode()[0]
    )
    baseline = test.incident_zip.map(borough_by_zip).fillna(train.borough.mode()[0])

    assert ((imputed.split == "score") == (imputed.borough == "UNSPECIFIED")).all()
    assert set(imputed.predicted_borough) <= set(train.borough)
    assert (test.predicted_borough == test.borough).mean() > (
        baseline == test.borough
    ).mean()


def test_predicts_only_boroughs_seen_in_training(spark, awkward_tables):
    staged_df = load_models(spark, awkward_tables).staged
    for label, expected in (("QUEENS", "QUEENS"), ("UNSPECIFIED", None)):
        df = staged_df.withColumn(
            "borough", F.expr(f"if({HOLDOUT_FILTER}, 'BRONX', '{label}')")
        )
        assert {
            row.predicted_borough for row in boroughs.impute_borough(df).collect()
        } == {expected}


def test_backtest_error_is_comparable_to_weekday_mean_baseline(spark, tables):
    staged = pd.DataFrame(query_records(tables, STAGE_REQUESTS_SQL))
    counts = (
        staged.groupby([staged.borough, staged.created_at.dt.date]).size().to_dict()
    )
    last_day = max(
        row["created_day"] for row in query_records(tables, COMPLETE_DAYS_SQL)
    )
    rows = queries.forecast_daily_volume(spark, tables).collect()

    days = [last_day + timedelta(days=offset) for offset in range(-6, 8)]
    assert sorted(row[:2] for row in rows) == [
        (b, d) for b in sorted(set(staged.borough)) for d in days
    ]
    model_error = baseline_error = 0
    for borough, day, actual, predicted in rows:
        assert 0 <= predicted < math.inf
        assert actual == (counts.get((borough, day), 0) if day <= last_day else None)
        if actual is not None:
            lags = [
                counts.get((borough, day - timedelta(weeks=n)), 0) for n in (1, 2, 3, 4)
            ]
            model_error += abs(predicted - actual)
            baseline_error += abs(sum(lags) / 4 - actual)
    assert model_error <= 1.25 * baseline_error


def collect_forecasts(spark, volume_fn: Callable[[str, int], int]) -> list[float]:
    """Return forecasts for two boroughs, ordered by day and borough.

    `volume_fn` maps a borough and an offset from the last complete day to a request count.
    """
    last_day = date(2025, 11, 16)
    daily_counts = [
        {
            "created_day": last_day + timedelta(days=day),
            "borough": name,
            "n": volume_fn(name, day),
        }
        for name in ("BRONX", "QUEENS")
        for day in range(-90, 3)
    ]
    forecast_df = forecast.forecast_daily_volume(
        create_local_df(
            spark, daily_counts, "created_day date, borough string, n bigint"
        ),
        create_local_df(spark, [{"created_day": last_day}], "created_day date"),
    )
    return [
        row.forecast for row in forecast_df.orderBy("created_day", "borough").collect()
    ]


def test_forecast_reproduces_weekly_seasonality_per_borough(spark):
    def get_volume(borough: str, day: int) -> int:
        return 10 + 20 * (day % 7) if borough == "BRONX" else 90 - day % 7

    expected = [
        get_volume(borough, day)
        for day in range(-6, 8)
        for borough in ("BRONX", "QUEENS")
    ]
    assert collect_forecasts(spark, get_volume) == pytest.approx(expected)


def test_forecast_downweights_older_days(spark):
    assert all(
        100 < value < 102
        for value in collect_forecasts(spark, lambda _, day: 100 + 8 * (day < -50))
    )


def test_forecast_has_no_lookahead_leakage(spark):
    assert collect_forecasts(
        spark, lambda _, day: 900 if day > 0 else 50
    ) == pytest.approx([50] * 28)
    backtest = collect_forecasts(spark, lambda _, day: 900 if day > -7 else 50)[:14]
    assert backtest == pytest.approx([50] * 14)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_slow_resolution,
        queries.impute_borough,
        queries.forecast_daily_volume,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
