"""Export the dashboard datasets and summary metrics as JSON files."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.dashboard import datasets
from caseload.models.marts import RESOLUTION, VOLUME
from caseload.models.model_set import Models
from caseload.operators.frames import aggregate, collect_single_row, run_concurrently
from caseload.positions import utc_now, format_utc
from caseload.storage.files import Location, to_json_text

SUMMARY_TOP_TYPES = 5

# Builder function and sort columns for each dataset exported as a JSON array.
_LIST_DATASETS = {
    "daily_by_borough": (datasets.daily_by_borough, ("created_day", "borough")),
    "top_complaint_types": (datasets.top_complaint_types, ("rank_no",)),
    "resolution_by_agency": (datasets.resolution_by_agency, ("rank_no",)),
    "resolution_top_types": (datasets.resolution_top_types, ("rank_no",)),
    "backlog_by_agency": (datasets.backlog_by_agency, ("agency", "bucket_order")),
}
DATASETS = ("meta", *_LIST_DATASETS)

_JSON_RECORD_EXPR = (
    "to_json(struct(*), map('ignoreNullFields', 'false', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')) AS record"
)
_RECORDS_PER_WRITE = 1_000


def export_dashboard(
    models: Models,
    output_dir: Location,
    quality_report: dict[str, Any] | None = None,
    now: datetime | None = None,
) -> None:
    """Write one JSON file per dataset with explicit nulls, overwriting the previous export.

    An existing `quality.json` is stale, so it is overwritten with null if no report is provided.
    Other files in `output_dir` are left unchanged.
    """
    models = models.computing(VOLUME, RESOLUTION)
    meta_df = datasets.meta(models).withColumn(
        "generated_at_utc", F.lit(format_utc(now or utc_now()))
    )

    def write_meta() -> None:
        (output_dir / "meta.json").write_text(
            [collect_single_row(meta_df.selectExpr(_JSON_RECORD_EXPR))["record"]]
        )

    def write_dataset(name: str) -> None:
        build_dataset, sort_cols = _LIST_DATASETS[name]
        df = (
            build_dataset(models)
            .orderBy(*sort_cols)
            .withColumnRenamed("created_day", "day")
        )
        (output_dir / f"{name}.json").write_text(_iter_json_array(df))

    run_concurrently(
        models.spark,
        write_meta,
        *(partial(write_dataset, name) for name in _LIST_DATASETS),
    )
    report_file = output_dir / "quality.json"
    if quality_report is not None or report_file.exists():
        report_file.write_json(quality_report)


def _iter_json_array(df: DataFrame) -> Iterator[str]:
    """Yield a JSON array of aggregated records in chunks, fetching one partition at a time."""
    json_records = (
        row.record for row in df.selectExpr(_JSON_RECORD_EXPR).toLocalIterator()
    )
    yield "[" + next(json_records, "")
    while batch := list(islice(json_records, _RECORDS_PER_WRITE)):
        yield "".join(f",\n{record}" for record in batch)
    yield "]\n"


def describe_export(export_dir: Location) -> DataFrame:
    """Read an export and return the row count, request total and null count for each dataset."""
    paths = [(export_dir / f"{name}.json").path for name in DATASETS]
    json_array_expr = "if(startswith(value, '['), value, concat('[', value, ']'))"
    records_df = export_dir.spark.read.text(paths, wholetext=True).selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS dataset",
        f"explode_outer(from_json({json_array_expr}, 'array<map<string, string>>')) AS record",
    )
    return aggregate(
        records_df,
        ["dataset"],
        n_rows="count(record)",
        total="sum(bigint(coalesce(record.n_requests, record.n, '0')))",
        n_nulls="coalesce(sum(array_size(filter(map_values(record), v -> v IS NULL))), 0)",
    )


def write_summary(models: Models, runs_df: DataFrame, output_file: Location) -> None:
    """Write the warehouse's summary metrics and stream its run log into the same JSON file."""
    models = models.computing(RESOLUTION)

    def collect_records(df: DataFrame, *sort_cols: str) -> list[dict[str, Any]]:
        return [row.asDict() for row in df.orderBy(*sort_cols).collect()]

    sections = {
        "meta": lambda: collect_single_row(datasets.meta(models)),
        "resolution_cohort": lambda: collect_single_row(datasets.cohort_totals(models)),
        "resolution_by_agency": lambda: collect_records(
            datasets.resolution_by_agency(models), "rank_no"
        ),
        "top_complaint_types": lambda: collect_records(
            datasets.top_complaint_types(models, SUMMARY_TOP_TYPES), "rank_no"
        ),
    }
    results = zip(
        sections, run_concurrently(models.spark, *sections.values()), strict=True
    )
    fields = (
        f'"{name}": {to_json_text(value, indent=2)},\n' for name, value in results
    )
    run_log_chunks = _iter_json_array(runs_df.orderBy("started_at", "run_id"))
    output_file.write_text(chain(["{"], fields, ['"runs": '], run_log_chunks, ["}\n"]))
