"""Tests for saving and loading samples, using a sequential pure-Python loader as the reference."""

import gzip
import json
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseload.operators.frames import create_local_df
from caseload.plans import queries
from caseload.plans.duckdb_sql import REFRESHED_WAREHOUSE_SQL
from caseload.plans.load_fixtures import (
    FeedWarehouse,
    load_fixtures,
    read_rejected_files,
)
from caseload.schemas import (
    FEED_FIELDS,
    FIXTURE_FILE_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
)
from caseload.sources import fixtures
from caseload.sources.feed import TableSource
from caseload.sources.fixtures import (
    SampleTooLarge,
    read_fixture_files,
    read_sample,
    save_sample,
)
from caseload.sources.saved_tables import WINDOW_START, SavedTables
from caseload.storage.files import Location
from caseload.storage.request_table import read_requests
from caseload.storage.run_log import Run
from tests import made_up
from tests.compare import assert_matches_sql, assert_same_records, collect_records

LOG_COLUMNS = (
    *("source_as_of", "window_start", "pages", "rows_fetched", "rows_duplicate_in_run"),
    *("rows_inserted", "rows_updated", "watermark_after"),
)


def decode(file_name: str, content: bytes) -> tuple[datetime, list[dict]] | None:
    try:
        text = (
            gzip.decompress(content) if file_name.endswith(".gz") else content
        ).decode()
        payload = json.loads(text, parse_int=str, parse_float=str)
        fetched_at = datetime.fromisoformat(
            payload["fetched_at"].replace("Z", "").strip()
        )
    except (OSError, EOFError, zlib.error, ValueError, KeyError, AttributeError):
        return None
    rows = [
        {name: row.get(field) for name, field in FEED_FIELDS.items()}
        for row in payload["rows"]
    ]
    required_values = [
        row[name]
        for row in rows
        for name in ("unique_key", "_sys_updated_at", "created_date")
    ]
    return (fetched_at, rows) if rows and None not in required_values else None


def load_sequentially(tables_dir: str) -> tuple[list[dict], list[dict]]:
    """Load fixture files one at a time and return the expected request table and run log."""
    requests, run_log = {}, []
    files = pq.read_table(f"{tables_dir}/fixture_files.parquet").to_pylist()
    for name, content in sorted(tuple(file.values()) for file in files):
        if not (decoded := decode(name, content)):
            run_log.append(
                {"file_name": name, "status": "refused", **dict.fromkeys(LOG_COLUMNS)}
            )
            continue
        fetched_at, rows = decoded
        rows.sort(key=lambda row: (row["_sys_updated_at"], row["unique_key"]))
        pages = [
            {row["unique_key"]: row for row in rows[start : start + 1_000]}
            for start in range(0, len(rows), 1_000)
        ]
        count_before = len(requests)
        for key, row in (item for page in pages for item in page.items()):
            load_count = requests[key]["_load_count"] + 1 if key in requests else 1
            requests[key] = {
                **row,
                "last_file": name,
                "source_as_of": fetched_at,
                "_load_count": load_count,
            }
        rows_inserted = len(requests) - count_before
        entry = (
            fetched_at,
            min(row["created_date"] for row in rows)[:10] + "T00:00:00",
            len(pages),
            len(rows),
            len(rows) - len({row["unique_key"] for row in rows}),
            rows_inserted,
            sum(map(len, pages)) - rows_inserted,
            f"{rows[-1]['_sys_updated_at']}|{rows[-1]['unique_key']}",
        )
        run_log.append(
            {
                "file_name": name,
                "status": "success",
                **dict(zip(LOG_COLUMNS, entry, strict=True)),
            }
        )
    return list(requests.values()), run_log


@pytest.fixture
def source(spark, tmp_path):
    rows = [
        made_up.make_request(key, descriptor=f' "{key}"\n\U0001f600')
        for key in range(50, 1_200, 50)
    ]
    return TableSource(
        spark, made_up.write_parquet(tmp_path / "source.parquet", rows, SOURCE_SCHEMA)
    )


def test_request_table_matches_sequential_load(spark, tables):
    assert_same_records(
        collect_records(queries.load_fixture(spark, tables)),
        load_sequentially(tables)[0],
    )


def test_run_log_matches_sequential_load(spark, tables):
    assert_same_records(
        collect_records(queries.fixture_run_log(spark, tables)),
        load_sequentially(tables)[1],
    )


def test_offline_refresh_summarizes_loaded_table(spark, tables, tmp_path):
    requests, run_log = load_sequentially(tables)
    successful_runs = [entry for entry in run_log if entry["status"] == "success"]
    summary_df = queries.offline_refresh(spark, tables)
    if not successful_runs:
        assert summary_df.isEmpty()
        return

    last_run = successful_runs[-1]
    fixture_columns = ("last_file", "source_as_of", "n_files")
    assert summary_df.select(*fixture_columns).first() == (
        last_run["file_name"],
        last_run["source_as_of"],
        len(successful_runs),
    )
    expected_tables = made_up.write_tables(
        tmp_path,
        raw_requests=[made_up.stored(None, **row) for row in requests],
        extract_runs=[made_up.run(source="fixture", mode="fixture", **last_run)],
    )
    assert_matches_sql(
        summary_df.drop(*fixture_columns), expected_tables, REFRESHED_WAREHOUSE_SQL
    )


def test_multi_file_sample_loads_fully_without_setting_watermark(
    spark, source, warehouse, tmp_path
):
    sample_dir = Location(spark, tmp_path / "sample")
    assert (
        save_sample(source, sample_dir, WINDOW_START, made_up.NOW, rows_per_file=4)
        == 11
    )
    saved_rows = read_sample(sample_dir).select("row_no", "unique_key").collect()
    assert sorted(saved_rows) == list(
        enumerate(sorted(map(str, range(100, 1_200, 100))), start=1)
    )

    assert load_fixtures(warehouse, read_fixture_files(sample_dir)) == {
        "loaded": 3,
        "refused": 0,
    }
    assert warehouse.snapshot().state is None
    assert_same_records(
        collect_records(read_requests(warehouse.snapshot()).select(*SOURCE_COLUMNS)),
        collect_records(source.read().filter("unique_key LIKE '%00'")),
    )


def test_saved_sample_is_deterministic_and_uses_source_field_names(
    spark, source, tmp_path
):
    contents = []
    for name in ("first", "second"):
        save_sample(source, Location(spark, tmp_path / name), WINDOW_START, made_up.NOW)
        contents += [file.read_bytes() for file in (tmp_path / name).glob("*.json.gz")]

    first, second = contents
    payload = json.loads(gzip.decompress(first))
    assert first == second
    assert list(payload) == ["source", "sample", "fetched_at", "rows"]
    assert {":id", ":created_at", ":updated_at"} <= payload["rows"][0].keys()
    with pytest.raises(FileExistsError):
        save_sample(
            source, Location(spark, tmp_path / "first"), WINDOW_START, made_up.NOW
        )


def test_files_skipped_by_spark_are_reported_as_rejected(spark, warehouse, tmp_path):
    content = made_up.make_fixture_file("a.json", [made_up.make_request(1)])[
        "file_bytes"
    ]
    (tmp_path / "in").mkdir()
    for name, file_bytes in {
        "a 1%.json": content,
        "empty.json": b"",
        "_b.json": content,
    }.items():
        (tmp_path / "in" / name).write_bytes(file_bytes)
    files_df = read_fixture_files(Location(spark, tmp_path / "in"))

    assert load_fixtures(warehouse, files_df) == {"loaded": 1, "refused": 2}
    assert dict(read_rejected_files(warehouse).collect()).keys() == {
        "empty.json",
        "_b.json",
    }


def test_large_decompressed_batch_is_split_into_bounded_chunks():
    texts = [
        json.dumps({"rows": [{"descriptor": f"{n:02d}" * 100_000}]}) for n in range(40)
    ]
    contents = [*(gzip.compress(text.encode()) for text in texts), None]
    batch = pa.array([f"{n}.json.gz" for n in range(41)]), pa.array(contents)

    chunks = list(fixtures._decoded_batches(iter([batch, batch])))
    assert pa.chunked_array(chunks).to_pylist() == [*texts, None] * 2
    assert max(chunk.nbytes for chunk in chunks) < 2 * fixtures.DECODING_BYTES


def test_load_limits_arrow_batch_size(spark, warehouse, monkeypatch):
    def decode_with_size_check(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for names, contents in batches:
            if contents.nbytes > 2 * fixtures.DECODING_BYTES:
                raise MemoryError(f"{len(names)} files at once")
            yield from fixtures._decoded_batches(iter([(names, contents)]))

    monkeypatch.setattr(fixtures, "_decoded_batches", decode_with_size_check)
    fixture_files = [
        made_up.make_fixture_file(
            f"{n}.json", [made_up.make_request(n, descriptor="x" * 200_000)]
        )
        for n in range(20)
    ]
    files_df = create_local_df(spark, fixture_files, FIXTURE_FILE_SCHEMA).coalesce(1)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")

    assert load_fixtures(warehouse, files_df) == {"loaded": 20, "refused": 0}
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_sample_reaching_row_limit_is_not_saved(spark, source, tmp_path):
    with pytest.raises(SampleTooLarge):
        save_sample(
            source,
            Location(spark, tmp_path / "out"),
            WINDOW_START,
            made_up.NOW,
            row_limit=11,
        )
    assert not (tmp_path / "out").exists()


def test_fixture_load_rejects_warehouse_populated_from_feed(
    spark, warehouse, awkward_tables
):
    warehouse.runs.record(Run(**made_up.run()))
    with pytest.raises(FeedWarehouse):
        load_fixtures(warehouse, SavedTables(spark, awkward_tables).fixture_files())
    assert warehouse.snapshot().version == 0
