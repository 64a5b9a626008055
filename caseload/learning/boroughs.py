"""Impute a request's borough from its coordinates and ZIP code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.text import quoted
from caseload.learning.splits import assign_split
from caseload.models.staging import BOROUGHS, UNSPECIFIED_BOROUGH
from caseload.operators.frames import aggregate, with_scalars
from caseload.operators.skew import SALT_SET_AGGREGATE, join_salted, with_salt
from caseload.schemas import KEY
from caseload.storage.scratch import materialize

# Grid cell sizes from about 3.5 km down to 50 m, coarsest first.
_GRID_CELL_DEGREES = {
    "district": 2**-5,
    "quarter": 2**-7,
    "street": 2**-9,
    "block": 2**-11,
}
# Pseudocount, in requests, for smoothing a grid cell or ZIP code toward its parent area.
_PRIOR_WEIGHT = 1

_BOROUGH_NAMES = sorted(BOROUGHS)
_LOCATION_LEVELS = (*_GRID_CELL_DEGREES, "zip")


def impute_borough(staged: DataFrame) -> DataFrame:
    """Return each request's recorded borough, split and most likely borough given its location.

    The model is a single aggregation: training request counts by borough for each grid cell and
    ZIP code. Each cell's shares are smoothed toward its parent cell's, so boundaries are resolved
    as finely as the data allows. Grid cell and ZIP code are then combined as independent evidence.
    """
    cell_exprs = ", ".join(
        f"{_grid_cell_id(cell_degrees)} AS {level}"
        for level, cell_degrees in _GRID_CELL_DEGREES.items()
    )
    split = assign_split(f"borough != '{UNSPECIFIED_BOROUGH}'")
    requests = staged.selectExpr(
        KEY,
        "borough",
        f"{split} AS split",
        f"struct({cell_exprs}, incident_zip AS zip) AS spot",
    )
    requests = with_salt(materialize(requests), KEY)

    # Requests at the same location share a prediction, so score each location only once.
    train_counts = ", ".join(
        f"count_if(split = 'train' AND borough = '{name}')" for name in _BOROUGH_NAMES
    )
    locations = materialize(
        aggregate(
            requests, ["spot"], taught=f"array({train_counts})", **SALT_SET_AGGREGATE
        )
    )
    return join_salted(requests, _predict(locations), ["spot"]).drop("spot")


def _predict(locations: DataFrame) -> DataFrame:
    """Compute each location's `predicted_borough`, null only if the training set is empty."""
    counts = materialize(_count_boroughs(locations))
    city_prior = counts.filter("kind = 'city'").selectExpr(
        "transform(hits, n -> n / total) AS overall"
    )
    evidence = with_scalars(locations, city_prior).selectExpr(
        "*", "spot.*", "overall AS by_square", "overall AS by_zip"
    )
    for level in _GRID_CELL_DEGREES:
        evidence = _update_shares(evidence, "by_square", counts, level)
    evidence = _update_shares(evidence, "by_zip", counts, "zip")

    posterior = (
        "transform(overall, (share, i) -> try_divide(by_square[i] * by_zip[i], share))"
    )
    argmax = "int(array_position(posterior, array_max(posterior)))"
    borough_literals = ", ".join(map(quoted, _BOROUGH_NAMES))
    return evidence.selectExpr("*", f"{posterior} AS posterior").selectExpr(
        "spot",
        *SALT_SET_AGGREGATE,
        f"elt({argmax}, {borough_literals}) AS predicted_borough",
    )


def _grid_cell_id(cell_degrees: float) -> str:
    """Build a request's grid cell ID; null if either coordinate is missing or 0."""
    cell_id = f"concat(floor(latitude / {cell_degrees}D), ' ', floor(longitude / {cell_degrees}D))"
    return f"if(latitude != 0 AND longitude != 0, {cell_id}, NULL)"


def _count_boroughs(locations: DataFrame) -> DataFrame:
    """Count training requests, in total and by borough, per level (`kind`) and area (`place`)."""
    stack_args = ", ".join(f"'{level}', spot.{level}" for level in _LOCATION_LEVELS)
    areas = locations.filter("array_max(taught) > 0").selectExpr(
        "taught",
        f"stack({len(_LOCATION_LEVELS) + 1}, 'city', '', {stack_args}) AS (kind, place)",
    )
    borough_counts = [f"sum(taught[{index}])" for index in range(len(_BOROUGH_NAMES))]
    return aggregate(
        areas.filter("place IS NOT NULL"),
        ["kind", "place"],
        total=" + ".join(borough_counts),
        hits=f"array({', '.join(borough_counts)})",
    )


def _update_shares(
    locations: DataFrame, shares_col: str, counts: DataFrame, level: str
) -> DataFrame:
    """Update each location's borough shares in `shares_col` with the counts observed at `level`."""
    level_counts = counts.filter(f"kind = '{level}'").selectExpr(
        f"place AS {level}", "total", "hits"
    )
    smoothed = f"(n + {_PRIOR_WEIGHT} * share) / (total + {_PRIOR_WEIGHT})"
    updated = F.expr(
        f"coalesce(zip_with({shares_col}, hits, (share, n) -> {smoothed}), {shares_col})"
    )
    return (
        locations.join(level_counts, level, "left")
        .withColumn(shares_col, updated)
        .drop("total", "hits")
    )
