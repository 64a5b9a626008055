"""Predefined queries for the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from caseload.dashboard.datasets import daily_by_borough
from caseload.learning import boroughs, forecast, slow_resolution
from caseload.models.queries import load_models
from caseload.quality.lateness import compute_publication_lag
from caseload.quality.volume import get_complete_day_counts


def predict_slow_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each request's probability of still being unresolved after 14 days."""
    return slow_resolution.predict_slow_resolution(load_models(spark, sf_dir).enriched)


def impute_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each request's most likely borough from its coordinates and ZIP code."""
    return boroughs.impute_borough(load_models(spark, sf_dir).staged)


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each borough's daily volume for the coming week, and backtest the past week."""
    models = load_models(spark, sf_dir)
    complete_days = get_complete_day_counts(
        models, compute_publication_lag(models.staged)
    )
    return forecast.forecast_daily_volume(daily_by_borough(models), complete_days)
