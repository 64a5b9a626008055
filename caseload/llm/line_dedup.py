"""Remove boilerplate lines repeated across a site's pages, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.operators.broadcasts import BROADCAST_THRESHOLD_BYTES
from caseload.operators.frames import aggregate
from caseload.operators.skew import SALT_SET_AGGREGATE, join_salted, with_salt
from caseload.storage import scratch
from caseload.storage.files import Location

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_TRIM_CHARS = " \t\r\x0b\x0c\xa0"
# Array and map lookups are linear scans in Spark, so bucket a site's lines for a two-level lookup.
_LOOKUP_BUCKETS = 256


def drop_boilerplate_lines(
    pages: DataFrame,
    host_column: str = "host",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than `ratio` of a host's pages.

    A line must also appear on at least `min_pages` pages, or a small site would lose all its text.
    Lines are split on line feeds and trimmed before comparison. Blank lines are always kept.

    Returns all rows and columns, with the text cleaned and `n_lines` and `n_lines_removed` added
    or replaced. Every row counts as a page, including duplicates and rows without text. A null
    text stays null and has no lines. Null hosts are treated as one site.

    With `copies_count_once`, a site's pages with the same set of lines count as one. Use it on
    input that has not been deduplicated, or a heavily duplicated article is treated as boilerplate.
    """
    keyed = pages.select(
        F.struct("*").alias("page"),
        F.col(text_column).alias("text"),
        F.xxhash64(host_column).alias("site"),
    )
    with scratch.working_folder(pages.sparkSession, "lines") as work_dir:
        boilerplate, size_metrics = scratch.materialize_with_metrics(
            _boilerplate_by_site(keyed, ratio, min_pages, copies_count_once, work_dir),
            total="coalesce(sum(64 + 32 * size(flatten(map_values(boilerplate)))), 0)",
        )
    if size_metrics["total"] <= broadcast_bytes:
        joined = keyed.join(F.broadcast(boilerplate), "site", "left")
    else:
        salted = with_salt(keyed, "to_json(page)")
        per_site = aggregate(salted, ["site"], **SALT_SET_AGGREGATE).join(
            boilerplate, "site"
        )
        joined = join_salted(salted, per_site, ["site"], "left")

    def is_content(line: Column) -> Column:
        key = _line_key(line)
        is_boilerplate = F.array_contains(
            F.try_element_at("boilerplate", _bucket(key)), key
        )
        return ~F.coalesce(is_boilerplate, F.lit(False))

    cleaned = joined.select(
        "page", "boilerplate", _split_lines().alias("lines")
    ).select("page", "lines", F.filter("lines", is_content).alias("kept"))
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    columns = {name: F.col("page")[name] for name in pages.columns} | {
        text_column: F.array_join("kept", "\n"),
        "n_lines": n_lines,
        "n_lines_removed": n_lines - n_kept,
    }
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _bucket(key: Column) -> Column:
    return F.pmod(key, F.lit(_LOOKUP_BUCKETS))


def _boilerplate_by_site(
    pages: DataFrame,
    ratio: float,
    min_pages: int,
    copies_count_once: bool,
    work_dir: Location,
) -> DataFrame:
    """Return each site's boilerplate line keys as a map from bucket to array of keys.

    Regardless of page count, a site's key count is at most its mean lines per page over `ratio`.
    """
    # Add a blank line to every page so that the same aggregation also gives per-site page counts.
    blank_key = _line_key(F.lit(""))
    keys = F.transform(F.coalesce(_split_lines(), F.array()), _line_key)
    line_sets = pages.select(
        "site", F.array_union(keys, F.array(blank_key)).alias("lines")
    )
    if copies_count_once:
        line_sets = line_sets.withColumn("lines", F.sort_array("lines")).distinct()
    page_lines = line_sets.select("site", F.explode("lines").alias("line"))
    counts = aggregate(page_lines, ["site", "line"], n_pages="count(*)")
    counts = scratch.materialize(counts.filter(F.col("n_pages") >= min_pages), work_dir)

    totals = counts.filter(F.col("line") == blank_key).selectExpr(
        "site", "n_pages AS site_pages"
    )
    salted_lines = with_salt(counts.filter(F.col("line") != blank_key), "line")
    per_site = aggregate(salted_lines, ["site"], **SALT_SET_AGGREGATE).join(
        totals, "site"
    )
    line_stats = join_salted(salted_lines, per_site, ["site"])
    frequent_lines = line_stats.filter(F.col("n_pages") / F.col("site_pages") > ratio)
    bucketed = frequent_lines.withColumn("bucket", _bucket(F.col("line")))
    buckets = aggregate(bucketed, ["site", "bucket"], lines="collect_list(line)")
    entries = "collect_list(struct(bucket, lines))"
    return aggregate(buckets, ["site"], boilerplate=f"map_from_entries({entries})")
