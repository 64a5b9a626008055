"""SCD Type 2 validity intervals (spells): periods during which a key's value is unchanged."""

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate


def build_validity_intervals(versions: DataFrame, chunk_expr: str) -> DataFrame:
    """Collapse consecutive versions (`key`, `at`, `value`) with equal values into intervals.

    Returns `key`, a 1-based `spell_no`, `value`, `valid_from`, `valid_to`, `n_versions` and
    `next_value`. Input columns must be non-null, and `at` must be unique within a key.

    Keys may be heavily skewed, so no window spans all of a key's rows. Each history is partitioned
    by `chunk_expr`, which must be non-decreasing in `at`. Changes are detected within each chunk,
    and intervals are merged across chunk boundaries using only one summary row per chunk.
    """
    chunk_window = "OVER (PARTITION BY key, chunk ORDER BY at)"
    flagged_versions = versions.selectExpr(
        "*", f"coalesce({chunk_expr}, '') AS chunk"
    ).selectExpr(
        "*",
        f"row_number() {chunk_window} AS place",
        f"coalesce(value != lag(value) {chunk_window}, false) AS changes",
    )
    chunk_summaries = aggregate(
        flagged_versions,
        ["key", "chunk"],
        size="count(*)",
        n_changes="count_if(changes)",
        head="min(struct(place, at, value))",
        first_change="min(if(changes, struct(place, at, value), NULL))",
        first_value="min_by(value, place)",
        last_value="max_by(value, place)",
    )

    interval_starts = flagged_versions.join(
        _with_chunk_boundaries(chunk_summaries), ["key", "chunk"]
    ).filter("if(place = 1, head_starts_spell, changes)")
    next_in_chunk = (
        f"lead(struct(versions_before + place AS version_no, at, value)) {chunk_window}"
    )
    return interval_starts.selectExpr(
        "*",
        f"cast(spells_before + row_number() {chunk_window} AS int) AS spell_no",
        f"coalesce({next_in_chunk}, later_start) AS next_start",
    ).selectExpr(
        "key",
        "spell_no",
        "value",
        "at AS valid_from",
        "next_start.at AS valid_to",
        "coalesce(next_start.version_no, versions + 1) - (versions_before + place) AS n_versions",
        "next_start.value AS next_value",
    )


def _with_chunk_boundaries(chunk_summaries: DataFrame) -> DataFrame:
    """Compute each chunk's offsets and boundary flag, and the first interval start after it."""
    preceding_window = "OVER (PARTITION BY key ORDER BY chunk)"
    # Sort descending so the frame only grows and each row is aggregated once.
    following_window = """OVER (PARTITION BY key ORDER BY chunk DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    start_expr = """struct(versions_before + first_start.place AS version_no,
                      first_start.at, first_start.value)"""
    return (
        chunk_summaries.selectExpr(
            "*",
            f"sum(size) {preceding_window} - size AS versions_before",
            f"first_value IS DISTINCT FROM lag(last_value) {preceding_window} AS head_starts_spell",
        )
        .selectExpr(
            "*",
            "n_changes + int(head_starts_spell) AS n_starts",
            "if(head_starts_spell, head, first_change) AS first_start",
        )
        .selectExpr(
            "key",
            "chunk",
            "head_starts_spell",
            "versions_before",
            "sum(size) OVER (PARTITION BY key) AS versions",
            f"sum(n_starts) {preceding_window} - n_starts AS spells_before",
            f"min(if(first_start IS NULL, NULL, {start_expr})) {following_window} AS later_start",
        )
    )
