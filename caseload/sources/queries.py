"""Predefined queries over the change feed, landed pages, API responses and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators import counters, merge
from caseload.operators.frames import aggregate
from caseload.schemas import KEY, PAGE_KEY, UPDATED_AT
from caseload.sources import answers, fixtures
from caseload.sources.feed import (
    PagedChanges,
    with_run_metadata,
    compute_page_watermarks,
)
from caseload.sources.saved_tables import (
    AS_OF,
    WINDOW_START,
    SavedTables,
    deterministic_run_id,
)
from caseload.storage import scratch

SMALL_PAGE_SIZE = 1_000


def keyset_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the source rows not yet ingested: in the warehouse's window, after its watermark."""
    tables = SavedTables(spark, sf_dir)
    state = tables.state()
    if state is None:
        return tables.source().read().limit(0)
    return tables.source().changes(state.covered_from, state.watermark).rows


def page_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every source row its exact feed position and page number, at 1,000 rows per page."""
    sort_keys = SavedTables(spark, sf_dir).source().read().select(KEY, UPDATED_AT)
    return PagedChanges(sort_keys, SMALL_PAGE_SIZE).read().drop("row_no")


def land_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the source window in pages, replay page 1, and summarize each landed page."""
    tables = SavedTables(spark, sf_dir)
    landing = tables.empty_warehouse().landing
    pages = PagedChanges(tables.source().window(WINDOW_START), SMALL_PAGE_SIZE)
    for batch in (pages.read(), pages.read(first=1, last=1)):
        landing.land(
            with_run_metadata(batch, deterministic_run_id(), AS_OF), in_page_order=True
        )
    return compute_page_watermarks(landing.read())


def landed_page_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and watermark of each landed page."""
    return compute_page_watermarks(SavedTables(spark, sf_dir).landed_pages())


def landing_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the saved pages to a landing zone, expire old runs, and report retention per run."""
    tables = SavedTables(spark, sf_dir)
    landing = tables.empty_warehouse().landing
    pages = tables.landed_pages()
    landing.land(pages)
    landing.expire(AS_OF)
    before = aggregate(
        pages, ["run_id"], n_pages="count(DISTINCT page_no)", n_rows="count(*)"
    )
    after = aggregate(landing.read(), ["run_id"], n_left="count(*)")
    return before.join(after, "run_id", "left").selectExpr(
        *before.columns,
        "n_left IS NULL AS dropped",
        "coalesce(n_left, 0) AS n_rows_left",
    )


def dedupe_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each landed page, keeping the latest version of each request."""
    return merge.deduplicate_within_pages(SavedTables(spark, sf_dir).landed_pages())


def upsert_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each landed page's insert and update counts, and the table size after its upsert."""
    tables = SavedTables(spark, sf_dir)
    target = tables.requests()
    page_counts = scratch.materialize(
        counters.compute_page_counters(tables.landed_pages(), target)
    )
    return counters.with_table_size(page_counts, target)


def _validated_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    summaries = answers.summarize_pages(SavedTables(spark, sf_dir).answers())
    return answers.classify_pages(scratch.materialize(summaries))


def fresh_page_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each requested page's first fresh attempt and whether the page can be loaded."""
    return _validated_pages(spark, sf_dir).select(
        *PAGE_KEY, F.col("answer.attempt"), "outcome"
    )


def parse_response_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every well-formed API response, fresh or stale, into rows of string values."""
    return answers.explode_response_rows(SavedTables(spark, sf_dir).answers())


def response_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fetch run's final status, progress and observed dataset versions."""
    return answers.summarize_run_outcomes(_validated_pages(spark, sf_dir)).selectExpr(
        "run_id",
        "status",
        "started_at",
        "stale_answers",
        "pages",
        "rows_fetched",
        "rows_rejected",
        "watermark_after",
        "source_versions",
    )


def make_fixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the fixed 1% key sample of the source window as a fixture, and read it back."""
    folder = scratch.create_temp_folder(spark, "sample")
    fixtures.save_sample(
        SavedTables(spark, sf_dir).source(), folder, WINDOW_START, AS_OF
    )
    return fixtures.read_sample(folder)
