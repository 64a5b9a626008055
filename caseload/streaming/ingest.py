"""Streaming ingestion of captured source responses into the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseload.schemas import RESPONSE_SCHEMA, PAGE_KEY
from caseload.sources import answers
from caseload.storage.daily_table import DayPartitionedTable
from caseload.storage.files import Location
from caseload.storage.page_lists import RUN_DAY
from caseload.storage.scratch import materialize
from caseload.storage.warehouse import Snapshot, Warehouse
from caseload.streaming.runner import start_stream

_REQUESTED_PAGES = DayPartitionedTable(
    "pages_asked", answers.PAGE_SUMMARY_SCHEMA, RUN_DAY
)


def land_answers(snapshot: Snapshot, batch: DataFrame, work: Location) -> None:
    """Write the pages completed by a micro-batch of responses to the landing zone.

    Each run's responses must arrive in page and attempt order. A small per-page summary is
    persisted across batches to detect pages that already have a response and runs that have
    stopped, which makes replaying a batch idempotent.
    """
    run_ids_df = batch.select("run_id").distinct()
    days = _REQUESTED_PAGES.days_of(batch)

    def read_requested_pages() -> DataFrame:
        return _REQUESTED_PAGES.read(snapshot, days).join(
            run_ids_df, "run_id", "left_semi"
        )

    existing_df = read_requested_pages()
    _REQUESTED_PAGES.append(snapshot, answers.summarize_pages(batch))
    summaries_df = materialize(answers.combine_summaries(read_requested_pages()), work)

    processed_df = existing_df.filter("answer IS NOT NULL")
    classified_df = answers.classify_pages(summaries_df).join(
        processed_df, list(PAGE_KEY), "left_anti"
    )
    if bundle_name := answers.make_bundle_name(classified_df):
        snapshot.warehouse.landing.land_bundle(
            answers.get_accepted_rows(batch, classified_df), bundle_name
        )


def start_ingesting(
    warehouse: Warehouse, inbox: Location, every: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests responses arriving as Parquet files in `inbox`."""
    stream_df = warehouse.spark.readStream.schema(RESPONSE_SCHEMA).parquet(inbox.path)
    return start_stream(warehouse, "ingest", stream_df, land_answers, every)
