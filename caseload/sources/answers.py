"""Validation and parsing of raw API responses.

The source serves responses from replicas. A lagging replica returns an empty result, just as when
there are no new changes, and only the `out_of_date` flag distinguishes the two. Page requests are
therefore retried. Since the watermark cannot skip a page, a run stops at its first page without a
usable response.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate, collect_single_row
from caseload.operators.skew import with_group_aggregates
from caseload.positions import run_id_prefix, format_watermark_expr
from caseload.schemas import FEED_ORDER, KEY, PAGE_KEY, SOURCE_COLUMNS, UPDATED_AT
from caseload.sources.json_rows import (
    source_field_expr,
    source_column_exprs,
    with_parsed_rows,
)

MAX_ATTEMPTS = 6

IS_STALE = "coalesce(lower(out_of_date) = 'true', false)"
_IS_USABLE_RESPONSE = f"(NOT {IS_STALE} AND attempt <= {MAX_ATTEMPTS})"

PAGE_SUMMARY_SCHEMA = (
    "run_id string, page_no int, requested_at timestamp_ntz, stale_answers bigint, "
    "answer struct<attempt: int, source_version: string, n_rows: int, n_keyless: int, "
    f"last_row: struct<{UPDATED_AT}: string, {KEY}: string>>"
)


def explode_response_rows(
    responses_df: DataFrame, beside: Sequence[str] = (*PAGE_KEY, "attempt")
) -> DataFrame:
    """Explode each well-formed response body into rows, with a 1-based position in `row_no`."""
    return (
        with_parsed_rows(responses_df, "body", SOURCE_COLUMNS)
        # With an inner explode, Catalyst would infer a filter that parses each body twice more.
        .selectExpr(*beside, "posexplode_outer(elements) AS (place, element)")
        .filter("place IS NOT NULL")
        .selectExpr(*beside, "place + 1 AS row_no", *source_column_exprs("element"))
    )


def summarize_pages(responses_df: DataFrame) -> DataFrame:
    """Return one summary row per page. `answer` describes the first non-stale attempt, if any.

    Response bodies are summarized map-side and never shuffled. `n_rows` is null for a malformed
    body.
    """
    updated_at, key = (source_field_expr("e", column) for column in FEED_ORDER)
    valid_elements = (
        f"filter(elements, e -> {updated_at} IS NOT NULL AND {key} IS NOT NULL)"
    )
    feed_positions = f"transform({valid_elements}, e -> struct({updated_at} AS {UPDATED_AT}, {key} AS {KEY}))"
    response_struct = f"""struct(
        attempt,
        source_version,
        array_size(elements) AS n_rows,
        array_size(filter(elements, e -> {key} IS NULL)) AS n_keyless,
        try_element_at({feed_positions}, -1) AS last_row)"""
    candidates_df = responses_df.selectExpr(
        "*", f"if({_IS_USABLE_RESPONSE}, body, NULL) AS fresh_body"
    )
    attempts_df = with_parsed_rows(candidates_df, "fresh_body", FEED_ORDER).selectExpr(
        *PAGE_KEY,
        "requested_at",
        f"bigint({IS_STALE}) AS stale_answers",
        f"if({_IS_USABLE_RESPONSE}, {response_struct}, NULL) AS answer",
    )
    return combine_summaries(attempts_df)


def combine_summaries(summaries_df: DataFrame) -> DataFrame:
    """Aggregate the summaries of different attempts into one summary per page."""
    return aggregate(
        summaries_df,
        PAGE_KEY,
        requested_at="min(requested_at)",
        stale_answers="sum(stale_answers)",
        answer="min_by(answer, answer.attempt)",
    )


def classify_pages(summaries_df: DataFrame) -> DataFrame:
    """Add each page's `outcome`, and its run's start time as `loaded_at`.

    The outcome is accepted, stale or broken, or skipped for pages after the run's first unusable
    page. `summaries_df` is read twice and should be materialized.
    """
    is_unusable = "answer.n_rows IS NULL"
    pages_df = with_group_aggregates(
        summaries_df,
        ["run_id"],
        "page_no",
        stop=f"min(if({is_unusable}, page_no, NULL))",
        loaded_at="min(requested_at)",
    )
    outcome_expr = f"""CASE WHEN page_no > stop THEN 'skipped'
                       WHEN answer IS NULL THEN 'stale'
                       WHEN {is_unusable} THEN 'broken'
                       ELSE 'accepted' END"""
    return pages_df.selectExpr("* EXCEPT (stop)", f"{outcome_expr} AS outcome")


def get_accepted_rows(responses_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return the rows of accepted pages. A page's rows come from one body, so are co-located."""
    accepted_df = classified_df.filter("outcome = 'accepted'").selectExpr(
        *PAGE_KEY, "answer.attempt", "loaded_at"
    )
    bodies_df = responses_df.filter(_IS_USABLE_RESPONSE).join(
        accepted_df, [*PAGE_KEY, "attempt"]
    )
    return explode_response_rows(bodies_df, beside=[*PAGE_KEY, "loaded_at"])


def make_bundle_name(classified_df: DataFrame) -> str | None:
    """Derive a deterministic name from the accepted pages, so a retry finds the same bundle."""
    digest_df = aggregate(
        classified_df.filter("outcome = 'accepted'"),
        [],
        latest="max(requested_at)",
        digest="hex(bit_xor(xxhash64(run_id, page_no, answer.attempt)))",
    )
    latest_requested_at, digest = collect_single_row(digest_df).values()
    return (
        latest_requested_at
        and f"{run_id_prefix(latest_requested_at)}Z-answers-{digest}"
    )


def summarize_run_outcomes(classified_df: DataFrame) -> DataFrame:
    """Return each run's status and accepted-page metrics. `last_row` is the run's watermark."""
    pages_df = classified_df.selectExpr(
        "*", "if(outcome = 'accepted', answer, NULL) AS taken"
    )
    version_expr = "if(taken IS NULL, NULL, coalesce(taken.source_version, 'unknown'))"
    return aggregate(
        pages_df,
        ["run_id"],
        status="""CASE WHEN bool_or(outcome = 'stale') THEN 'stale_source'
                       WHEN bool_or(outcome = 'broken') THEN 'failed'
                       ELSE 'success' END""",
        started_at="min(requested_at)",
        finished_at="max(requested_at)",
        stale_answers="sum(stale_answers)",
        pages="count_if(taken.n_rows > 0)",
        rows_fetched="coalesce(sum(taken.n_rows), 0)",
        rows_rejected="coalesce(sum(taken.n_keyless), 0)",
        last_row="max_by(taken.last_row, if(taken.last_row IS NULL, NULL, page_no))",
        source_versions=f"sort_array(collect_set({version_expr}))",
    ).selectExpr("*", f"{format_watermark_expr('last_row')} AS watermark_after")
