"""Fixtures: JSON samples of the source that let the whole job run offline.

Each file holds one object, `{"source", "sample", "fetched_at", "rows"}`, and is gzip-compressed if
its name ends in `.gz`. A file is read by a single task, so large samples span multiple files. Every
file after the first also has `first_row_no`, the position of its first row in the whole sample.
"""

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.times import readable_stamp
from caseload.operators.frames import aggregate, create_local_df
from caseload.positions import format_utc
from caseload.schemas import FEED_FIELDS, FEED_ORDER, FIXTURE_FILE_SCHEMA, KEY
from caseload.shipping import ship_package
from caseload.sources.feed import PagedChanges, Source
from caseload.sources.json_rows import (
    source_field_expr,
    parse_json_strict,
    row_schema,
    source_column_exprs,
    values_as_text,
)
from caseload.storage.files import Location

FIXTURE_PAGE_SIZE = 1_000
ROWS_PER_FILE = 10_000
# Keys are sequential, so one suffix gives a uniform 1% sample across days, boroughs and agencies.
SAMPLE_KEY_SUFFIX = "00"
# Approximate limit on the file bytes, and on the decoded text, held by a Python worker at once.
DECODING_BYTES = 1 << 20


class SampleTooLarge(ValueError):
    """The sample reached its row limit."""


def read_fixture_files(folder: Location) -> DataFrame:
    """Read the name and bytes of a fixture file, or of every file directly in a folder.

    Spark skips empty and hidden files. These are returned with null bytes so they fail validation.
    """
    loaded_files = folder.spark.read.load(folder.path, format="binaryFile").selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )
    names = {child.name for child in folder.children(hidden_too=True)} - {"_SUCCESS"}
    entries = [{"file_name": name} for name in names]
    all_files = create_local_df(folder.spark, entries, FIXTURE_FILE_SCHEMA)
    return loaded_files.union(
        all_files.join(loaded_files.select("file_name"), "file_name", "left_anti")
    )


def _decode_fixture(name: str, content: bytes | None) -> str | None:
    """Return a file's JSON with all values as strings, or None if it cannot be decoded.

    Runs in Python because Spark SQL has no gzip function.
    """
    content = content or b""
    try:
        text = (gzip.decompress(content) if name.endswith(".gz") else content).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
    return values_as_text(text, opening="{", depth=3)


def _decoded_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield `_decode_fixture` results in chunks, as a small batch can expand to a lot of text."""
    for names, contents in batches:
        chunk, chunk_size = [], 0
        for name, content in zip(names, contents, strict=True):
            chunk.append(_decode_fixture(name.as_py(), content.as_py()))
            chunk_size += len(chunk[-1] or "")
            if chunk_size >= DECODING_BYTES:
                yield pa.array(chunk, pa.string())
                chunk, chunk_size = [], 0
        if chunk:
            yield pa.array(chunk, pa.string())


def parse_fixtures(files: DataFrame) -> DataFrame:
    """Parse each file into a row with `fetched_at`, `rows` and, if invalid, a `refusal` reason."""
    ship_package(files.sparkSession)
    decode_udf = F.arrow_udf(_decoded_batches, "string")
    document = parse_json_strict(
        decode_udf("file_name", "file_bytes"),
        f"struct<fetched_at: string, first_row_no: string, rows: array<{row_schema()}>>",
    )
    required = (*FEED_ORDER, "created_date")
    is_incomplete = " OR ".join(
        f"{source_field_expr('r', column)} IS NULL" for column in required
    )
    error_expr = f"""
        CASE WHEN unread THEN 'is empty, hidden or no file'
             WHEN saved IS NULL THEN 'cannot be decoded'
             WHEN fetched_at IS NULL THEN 'has no readable fetched_at'
             WHEN coalesce(array_size(rows), 0) = 0 THEN 'has no rows'
             WHEN exists(rows, r -> {is_incomplete}) THEN 'has a row without key, stamp or date'
        END"""
    return (
        files.select(
            "file_name", F.expr("file_bytes IS NULL AS unread"), document.alias("saved")
        )
        .selectExpr(
            "*", f"{readable_stamp('saved.fetched_at')} AS fetched_at", "saved.rows"
        )
        .selectExpr(
            "file_name",
            "fetched_at",
            "saved.first_row_no",
            "rows",
            f"{error_expr} AS refusal",
        )
    )


def explode_fixture_rows(fixtures: DataFrame) -> DataFrame:
    """Explode parsed fixtures into rows, keeping file-level columns; `place` is a 0-based index."""
    file_columns = [column for column in fixtures.columns if column != "rows"]
    return (
        fixtures.selectExpr(*file_columns, "posexplode_outer(rows) AS (place, element)")
        .filter("place IS NOT NULL")
        .selectExpr(*file_columns, "place", *source_column_exprs("element"))
    )


def paginate_fixtures(
    fixtures: DataFrame, page_size: int = FIXTURE_PAGE_SIZE
) -> DataFrame:
    """Sort each file's rows in feed order and paginate them; ties keep their original order.

    Each file is already in a single task's memory, so sorting it there avoids a shuffle.
    """
    updated_at, key = (source_field_expr("r", column) for column in FEED_ORDER)
    sortable = f"transform(rows, (r, i) -> struct({updated_at} AS stamp, {key} AS key, i, r AS element))"
    sorted_fixtures = fixtures.withColumn(
        "rows", F.expr(f"sort_array({sortable}).element")
    )
    return explode_fixture_rows(sorted_fixtures).selectExpr(
        "*",
        f"cast(place DIV {page_size:d} + 1 AS int) AS page_no",
        f"place % {page_size:d} + 1 AS row_no",
    )


def save_sample(
    source: Source,
    folder: Location,
    window_start: str,
    fetched_at: datetime,
    row_limit: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write a window's fixed 1% sample to an empty folder as `.json.gz`; return the row count.

    Rows are in feed order within and across files, and identical rows produce identical bytes.
    Reaching `row_limit` is an error, because a truncated sample would miss the latest changes.
    """
    if folder.children():
        raise FileExistsError(
            f"{folder} is not empty: files of two samples would load as one"
        )
    sample = source.window(window_start).filter(F.col(KEY).endswith(SAMPLE_KEY_SUFFIX))
    pages = PagedChanges(sample, rows_per_file)
    if row_limit is not None and pages.n_rows >= row_limit:
        raise SampleTooLarge(
            f"{pages.n_rows} rows reach the limit of {row_limit}; shorten the window"
        )

    record_fields = ", ".join(
        f"{column} AS `{field}`" for column, field in FEED_FIELDS.items()
    )
    sortable = f"struct(row_no, struct({record_fields}) AS element)"
    files = aggregate(
        pages.read(), ["page_no"], rows=f"sort_array(collect_list({sortable})).element"
    )
    if pages.n_rows == 0:
        files = folder.spark.sql("SELECT 1 AS page_no, array() AS rows")
    documents = files.select(
        "page_no",
        F.lit(source.name).alias("source"),
        F.lit(f"{KEY} like '%{SAMPLE_KEY_SUFFIX}'").alias("sample"),
        F.lit(format_utc(fetched_at)).alias("fetched_at"),
        F.expr(f"nullif((page_no - 1L) * {rows_per_file:d} + 1, 1) AS first_row_no"),
        "rows",
    )
    writer = (
        documents.orderBy("page_no")
        .drop("page_no")
        .write.option("maxRecordsPerFile", 1)
    )
    writer.json(folder.path, mode="append", compression="gzip", ignoreNullFields=True)
    return pages.n_rows


def read_sample(folder: Location) -> DataFrame:
    """Read the output of `save_sample`; `row_no` is each row's position in the whole sample."""
    return explode_fixture_rows(parse_fixtures(read_fixture_files(folder))).selectExpr(
        "coalesce(bigint(first_row_no), 1) + place AS row_no",
        "fetched_at",
        *FEED_FIELDS,
    )
