"""Exact order statistics for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate

_CELL_BITS = 12
_MAX_LONG = 2**63 - 1


def nearest_rank(percent: int) -> str:
    """Build SQL for the nearest rank, `ceil(n * percent / 100)`, in exact integer arithmetic."""
    return f"(n * {percent:d} + 99) DIV 100"


def order_statistics(
    histogram: DataFrame,
    groups: Sequence[str],
    ranks: Mapping[str, str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Compute the values at the given ranks in each group.

    `histogram` has non-null `groups` columns, an integer `value` and its `frequency`. Null values
    represent censored observations and rank last. `ranks` maps each output column to a 1-based
    rank expression in terms of the group size `n`. `counts` maps each output column to a
    condition on `value`. The result has one row per group with its size `n`, the number of
    observations matching each condition, and the value at each rank.

    Values are binned into cells of width 4,096. A running total over the per-cell counts
    identifies the cells containing a requested rank, and only those cells are sorted by value.
    """
    cell_keys = [*groups, "cell"]
    binned = histogram.selectExpr(
        "*", f"shiftright(coalesce(value, {_MAX_LONG}), {_CELL_BITS}) AS cell"
    ).repartition(*cell_keys)

    count_conditions = {"n": "true", **counts}
    cell_counts = aggregate(
        binned,
        cell_keys,
        **{
            f"cell_{name}": f"sum(if({condition}, frequency, 0))"
            for name, condition in count_conditions.items()
        },
    )
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    rank_conditions = (
        f"({rank}) - below BETWEEN 1 AND cell_n" for rank in ranks.values()
    )
    target_cells = cell_counts.selectExpr(
        *cell_keys,
        "cell_n",
        f"sum(cell_n) OVER ({partition_clause} ORDER BY cell) - cell_n AS below",
        *(
            f"sum(cell_{name}) OVER ({partition_clause}) AS {name}"
            for name in count_conditions
        ),
    ).filter(" OR ".join(rank_conditions))

    cell_window = f"PARTITION BY {', '.join(cell_keys)} ORDER BY value NULLS LAST"
    ranked_values = binned.join(target_cells, cell_keys).selectExpr(
        "*", f"below + sum(frequency) OVER ({cell_window}) AS last_rank"
    )
    return aggregate(
        ranked_values,
        groups,
        **{name: f"coalesce(max({name}), 0)" for name in count_conditions},
        **{
            name: f"min(if(last_rank >= {rank}, value, NULL))"
            for name, rank in ranks.items()
        },
    )


def interpolated_quantiles(
    histogram: DataFrame,
    groups: Sequence[str],
    percents: Mapping[str, int],
    counts: Mapping[str, str],
) -> DataFrame:
    """Compute linearly interpolated percentiles per group. See `order_statistics` for the inputs."""
    ranks, quantile_exprs = {}, []
    for name, percent in percents.items():
        scaled_index = f"(n - 1) * {percent:d}"
        ranks[f"{name}_low"] = f"{scaled_index} DIV 100 + 1"
        ranks[f"{name}_high"] = f"({scaled_index} + 99) DIV 100 + 1"
        weight = f"({scaled_index} % 100 / 100)"
        quantile_exprs.append(
            f"{name}_low + ({name}_high - {name}_low) * {weight} AS {name}"
        )
    stats = order_statistics(histogram, groups, ranks, counts)
    return stats.selectExpr(*groups, "n", *counts, *quantile_exprs)
