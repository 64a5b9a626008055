"""Cluster requests into incidents by complaint type and proximity in space and time."""

from pyspark.sql import DataFrame

from caseload.functions.times import epoch_micros
from caseload.models.staging import UNSPECIFIED
from caseload.operators.proximity import cluster_points
from caseload.schemas import KEY
from caseload.storage.scratch import materialize

MAX_MINUTES = 60
# About fifty metres.
MAX_DEGREES = 0.0005


def cluster_incidents(
    staged_df: DataFrame,
    max_minutes: int = MAX_MINUTES,
    max_degrees: float = MAX_DEGREES,
) -> DataFrame:
    """Return each request's incident key (the earliest report's key) and incident report count.

    Reports with the same complaint type are linked when close in time, latitude and longitude;
    each connected component is an incident. A request with no type or no valid coordinates
    (null or 0 in the feed) forms a singleton incident.
    """
    coordinate_checks = (
        f"abs({axis}) > 0 AND abs({axis}) < double('inf')"
        for axis in ("latitude", "longitude")
    )
    linkable_expr = (
        f"complaint_type != '{UNSPECIFIED}' AND {' AND '.join(coordinate_checks)}"
    )
    reports_df = materialize(
        staged_df.selectExpr(
            f"{KEY} AS id",
            "complaint_type",
            f"{epoch_micros('created_at_utc')} AS micros",
            "latitude",
            "longitude",
            f"coalesce({linkable_expr}, false) AS linkable",
        )
    )
    clustered_df = cluster_points(
        reports_df.filter("linkable"),
        group=["complaint_type"],
        reach={
            "micros": max_minutes * 60e6,
            "latitude": max_degrees,
            "longitude": max_degrees,
        },
        order=["micros"],
    )
    singletons_df = reports_df.filter("NOT linkable").selectExpr("id", "id", "1L")
    return clustered_df.union(singletons_df).toDF(KEY, "incident_key", "n_reports")
