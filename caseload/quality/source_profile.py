"""Profiling of how the source publishes updates.

All rows in an update batch share one timestamp, so the watermark needs the key as a tiebreaker.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.numbers import round_double
from caseload.functions.times import SECONDS_PER_DAY, whole_seconds_between
from caseload.operators.frames import (
    aggregate,
    create_local_df,
    filter_without_pushdown,
    with_scalars,
)
from caseload.operators.ordering import with_rank
from caseload.positions import midnight_before, utc_now, format_utc
from caseload.schemas import UPDATED_AT
from caseload.sources.answers import IS_STALE
from caseload.sources.feed import Source
from caseload.storage.files import Location

PROFILE_DAYS = 10
TOP_N_BATCHES = 10


def largest_batches(requests_df: DataFrame, top_n: int = TOP_N_BATCHES) -> DataFrame:
    """Return the `top_n` update batches by row count, with totals across all batches."""
    timestamps_df = requests_df.selectExpr(f"{UPDATED_AT} AS updated_at")
    batches_df = aggregate(timestamps_df, ["updated_at"], n_rows="count(*)")
    totals_df = aggregate(
        batches_df, [], n_batches="count(*)", rows_updated="sum(n_rows)"
    )
    top_batches_df = with_rank(batches_df, [F.desc("n_rows"), "updated_at"], top_n)
    share_expr = round_double("sum(n_rows) OVER () / rows_updated", 4)
    return with_scalars(top_batches_df, totals_df).selectExpr(
        "*", f"{share_expr} AS share_in_largest"
    )


def write_profile(
    source: Source,
    output_file: Location,
    lookback_days: int = PROFILE_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Write the `largest_batches` of the last `lookback_days` as JSON, and return them."""
    now = now or utc_now()
    since = midnight_before(now, lookback_days)
    profile_df = largest_batches(source.updated_since(since))
    batches = [batch.asDict() for batch in profile_df.orderBy("rank_no").collect()]
    totals = batches[0] if batches else {"n_batches": 0, "rows_updated": 0}
    output_file.write_json(
        {
            "checked_at_utc": format_utc(now),
            "updated_since": since,
            **{
                name: totals.get(name)
                for name in ("n_batches", "rows_updated", "share_in_largest")
            },
            "largest_batches": [
                {"updated_at": batch["updated_at"], "n_rows": batch["n_rows"]}
                for batch in batches
            ],
        }
    )
    return create_local_df(output_file.spark, batches, profile_df.schema.toDDL())


def replica_staleness(responses_df: DataFrame) -> DataFrame:
    """Return the share of stale responses per UTC hour, to show when replicas have caught up."""
    staleness_df = responses_df.selectExpr(
        "cast(requested_at AS date) AS day",
        "hour(requested_at) AS hour",
        f"{IS_STALE} AS is_stale",
    )
    counts_df = aggregate(
        staleness_df,
        ["day", "hour"],
        n_answers="count(*)",
        n_stale="count_if(is_stale)",
    )
    return counts_df.selectExpr("*", "n_stale / n_answers AS share_stale")


def last_change_ages(parsed_df: DataFrame) -> DataFrame:
    """Count requests by age in whole days at their last update, with the cumulative share.

    Updates that arrive after a request has left the rolling window are never loaded, so this
    distribution shows how long the window needs to be.
    """
    age_seconds = whole_seconds_between("created_at_utc", "source_updated_at_utc")
    ages_df = filter_without_pushdown(
        parsed_df.selectExpr(
            f"int(floor({age_seconds} / {SECONDS_PER_DAY})) AS age_days"
        ),
        "age_days IS NOT NULL",
    )
    return aggregate(ages_df, ["age_days"], n_requests="count(*)").selectExpr(
        "*",
        "sum(n_requests) OVER (ORDER BY age_days) / sum(n_requests) OVER () AS share_so_far",
    )
