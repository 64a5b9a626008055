"""Global row numbering, ranking and top-N selection."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.storage.files import Location
from caseload.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class NumberedRows:
    """Assign consecutive 1-based row numbers in ascending `order`, exposed as column `name`.

    Spark range-partitions on all sort columns, so a skewed leading value is still spread across
    many tasks. Each row number is a partition-local index plus the total size of the preceding
    partitions. Range boundaries are sampled, so the sorted rows are materialized first to keep
    the numbering stable across reads and task retries.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        name: str,
        within: Location | None = None,
    ):
        indexed_df = rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1} AS _place",
        )
        self._name = name
        self._placed = materialize(indexed_df, within)
        partition_sizes = dict(self._placed.groupBy("_range").count().collect())
        partition_ids = range(max(partition_sizes, default=-1) + 1)
        self._offsets = list(
            accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
        )
        self.total = self._offsets[-1]

    def between(self, first: int, last: int) -> DataFrame:
        """Return rows `first` through `last` inclusive, skipping the files of other partitions."""
        first_partition, last_partition = (
            bisect_left(self._offsets, n) - 1 for n in (first, last)
        )
        offset_expr = f"get(from_json('{self._offsets}', 'array<bigint>'), _range)"
        return (
            self._placed.filter(
                f"_range BETWEEN {first_partition} AND {last_partition}"
            )
            .selectExpr(
                "* EXCEPT (_range, _place)",
                f"{offset_expr} + _place + 1 AS {self._name}",
            )
            .filter(f"{self._name} BETWEEN {first:d} AND {last:d}")
        )


def with_rank(
    report_df: DataFrame, order: Sequence[Column | str], top_n: int | None = None
) -> DataFrame:
    """Prepend a 1-based `rank_no` column, keeping only the first `top_n` rows if given.

    Ranking runs in a single task. With `top_n`, it receives at most that many rows per partition;
    otherwise the input must already be aggregated to report size.
    """
    if top_n is not None:
        report_df = report_df.orderBy(*order).limit(top_n)
    return report_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )


def top_n_by_weight(
    rows: DataFrame, weight: str, n: int, *tiebreakers: str
) -> DataFrame:
    """Return the top `n` rows by positive `weight`, in descending order. Scans `rows` twice.

    A plain limit sends `n` rows from every partition to one task, which does not scale when both
    `n` and the partition count are large. A weight histogram gives a lower bound to prefilter on.
    """
    bucket = F.expr(f"floor(16 * log2({weight}))")
    histogram = sorted(rows.groupBy(bucket).count().collect(), reverse=True)
    cutoff_index = bisect_left(list(accumulate(size for _, size in histogram)), n)
    if cutoff_index < len(histogram):
        rows = rows.filter(bucket >= histogram[cutoff_index][0])
    return rows.orderBy(F.expr(weight).desc(), *tiebreakers).limit(n)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, sorted by the SQL sort keys in `order`.

    Spark applies a `row_number() = 1` filter in every map task before the shuffle, so each group
    shuffles one row per task regardless of its size. Unlike `max_by` over a struct, this form
    allows unused columns to be pruned at the scan.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
