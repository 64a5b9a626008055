"""Salted joins that attach group aggregates to rows without sending a hot key to a single task.

Rows are salted, and the group aggregation also collects the salts present in each group. The
aggregates are replicated for only those salts, so a skewed group is spread across many tasks
while a small group adds almost no overhead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate

_NUM_SALTS = 1_024

# Aggregate expression that collects each group's distinct salts from `with_salt` output.
SALT_SET_AGGREGATE = {"_salts": "collect_set(_salt)"}


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a salt by hashing `salt_by`, which should vary within groups. Stable across retries."""
    return df.selectExpr("*", f"smallint(pmod(hash({salt_by}), {_NUM_SALTS})) AS _salt")


def join_salted(
    salted_df: DataFrame,
    aggregates_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join salted rows to one row per non-null key, which must include `SALT_SET_AGGREGATE`."""
    replicated_df = aggregates_df.selectExpr(
        "* EXCEPT (_salts)", "explode(_salts) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], salt_by: str, /, **agg_exprs: str
) -> DataFrame:
    """Add group aggregates to each row, like a window aggregation. Scans `df` twice."""
    df = with_salt(df, salt_by)
    return join_salted(
        df, aggregate(df, group_cols, **SALT_SET_AGGREGATE, **agg_exprs), group_cols
    )
