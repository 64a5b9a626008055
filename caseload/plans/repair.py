"""Repair drift that incremental loads cannot detect, without a backfill."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from caseload.operators.frames import observe_metrics
from caseload.operators.merge import with_load_metadata, build_upserted_rows
from caseload.positions import make_run_id, utc_now
from caseload.schemas import VALUE_COLUMNS
from caseload.sources.feed import Source, after_watermark, with_run_metadata
from caseload.storage import request_table
from caseload.storage.warehouse import Warehouse


class RepairResult(NamedTuple):
    """Counts of requests changed by a repair, by action."""

    removed: int
    overwritten: int
    inserted: int


def repair_drift(
    warehouse: Warehouse,
    source: Source,
    now: datetime | None = None,
    run_id: str | None = None,
) -> RepairResult:
    """Apply upstream deletes and upsert rows that the feed missed, in a single commit.

    Only source rows at or before the watermark are upserted; later rows are left to the daily
    load. A missing request is inserted only if it was created in the covered range. The watermark
    and covered range are unchanged. An incomplete source read raises an error and commits nothing.
    """
    now = now or utc_now()
    snapshot = warehouse.snapshot()
    watermark, covered_from = snapshot.state or (None, "")
    upstream = with_run_metadata(
        source.updated_since(""), run_id or make_run_id(now, "api"), now
    )

    is_stored = F.col("old__load_count").isNotNull()
    within_watermark = ~after_watermark(watermark)
    is_unchanged = F.expr(
        " AND ".join(f"{column} <=> old_{column}" for column in VALUE_COLUMNS)
    )
    action = (
        F.when(is_stored & F.col("_load_count").isNull(), "removed")
        .when(is_stored & within_watermark & ~is_unchanged, "overwritten")
        .when(
            ~is_stored & within_watermark & (F.col("created_date") >= covered_from),
            "inserted",
        )
    )
    joined = request_table.join_existing_rows(
        snapshot, with_load_metadata(upstream), "full"
    )
    action_counts = Observation()
    drifted = observe_metrics(
        joined.withColumn("action", action),
        action_counts,
        **{name: f"count_if(action = '{name}')" for name in RepairResult._fields},
    ).filter("action IS NOT NULL")
    request_table.overwrite(
        snapshot, build_upserted_rows(drifted).fillna({"_load_count": 0})
    )
    snapshot.commit()
    return RepairResult(**action_counts.get)
