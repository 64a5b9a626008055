"""Load fixture files into a dedicated warehouse, using the same rules as the feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from caseload.functions.times import timestamp_ntz_literal
from caseload.operators.counters import compute_run_counters
from caseload.operators.frames import (
    aggregate,
    arrow_batches_of,
    observe_metrics,
    run_concurrently,
)
from caseload.operators.merge import deduplicate_pages
from caseload.positions import make_run_id, utc_now, format_watermark_expr
from caseload.schemas import KEY, UPDATED_AT
from caseload.sources.fixtures import DECODING_BYTES, paginate_fixtures, parse_fixtures
from caseload.storage import request_table, scratch
from caseload.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_REJECTED_TABLE = "refused_fixtures"
_REJECTED_SCHEMA = "file_name string, refusal string"


class FeedWarehouse(ValueError):
    """Raised when the warehouse contains feed data that older fixture rows would overwrite."""


def fixture_name_expr(run_id_col: str) -> str:
    """Build SQL that extracts the file name from a fixture run ID.

    Fixture run IDs have the form `<load_id>:<file_name>`, so the runs within a load sort by file
    name and need no sequence number.
    """
    return f"substring({run_id_col}, instr({run_id_col}, ':') + 1)"


def read_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the files rejected by the latest load, each with its rejection reason."""
    return warehouse.snapshot().read(_REJECTED_TABLE, _REJECTED_SCHEMA)


def load_fixtures(
    warehouse: Warehouse, files: DataFrame, now: datetime | None = None
) -> dict[str, int]:
    """Load files in name order, logging one run each; return `loaded` and `refused` file counts.

    An invalid file is rejected entirely without blocking the others. No watermark is written,
    because the feed must never resume from fixture data.
    """
    if not warehouse.runs.read().filter("source = 'api'").isEmpty():
        raise FeedWarehouse(
            f"{warehouse.root} holds feed runs; load samples into another warehouse"
        )
    now = now or utc_now()
    load_id = make_run_id(now, "fixture")

    with scratch.working_folder(warehouse.spark, "fixtures") as scratch_dir:
        file_counts = Observation()
        parsed = observe_metrics(
            parse_fixtures(files),
            file_counts,
            loaded="count_if(refusal IS NULL)",
            refused="count(refusal)",
        )
        with arrow_batches_of(files.sparkSession, DECODING_BYTES):
            fixtures = scratch.materialize(parsed, scratch_dir, large_rows=True)
        rejected_files = fixtures.filter("refusal IS NOT NULL").select(
            "file_name", "refusal"
        )
        runs = fixtures.filter("refusal IS NULL").selectExpr(
            f"concat('{load_id}:', file_name) AS run_id",
            f"{timestamp_ntz_literal(now)} AS loaded_at",
            "fetched_at",
            "rows",
        )
        pages = warehouse.landing.land_bundle(paginate_fixtures(runs), load_id)

        snapshot = warehouse.snapshot()
        log_entries = _build_log_entries(
            runs, pages, request_table.read_requests(snapshot)
        )
        log_entries, *_ = run_concurrently(
            warehouse.spark,
            lambda: scratch.materialize(log_entries, scratch_dir),
            lambda: snapshot.replace(_REJECTED_TABLE, rejected_files),
            lambda: request_table.merge(snapshot, deduplicate_pages(pages)),
        )
        snapshot.commit()
        finished_at = timestamp_ntz_literal(max(now, utc_now()))
        warehouse.runs.record_all(
            log_entries.selectExpr("*", f"{finished_at} AS finished_at")
        )

    if file_counts.get["refused"]:
        log.warning(
            "%d fixture files were refused; see table %s",
            file_counts.get["refused"],
            _REJECTED_TABLE,
        )
    return file_counts.get


def _build_log_entries(
    runs: DataFrame, pages: DataFrame, stored_requests: DataFrame
) -> DataFrame:
    run_bounds = aggregate(
        pages,
        ["run_id"],
        window_start="concat(left(min(created_date), 10), 'T00:00:00')",
        watermark_after=format_watermark_expr(f"max(struct({UPDATED_AT}, {KEY}))"),
    )
    run_metadata = runs.selectExpr(
        "run_id",
        "'fixture' AS source",
        "'fixture' AS mode",
        "loaded_at AS started_at",
        "fetched_at AS source_as_of",
        "cast(NULL AS string) AS watermark_before",
        "0L AS rows_pruned",
        "'success' AS status",
    )
    return run_metadata.join(run_bounds, "run_id").join(
        compute_run_counters(pages, stored_requests), "run_id"
    )
