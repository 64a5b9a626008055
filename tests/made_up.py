"""Test data builders. All requests, API responses and malformed text are synthetic."""

import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from caseload import schemas

NOW = datetime(2025, 11, 30, 7, 30)
SAVED_AT = datetime(2025, 11, 20, 7, 30)
SAVED_RUN = "20251120T073000Z-api-aaaaaa"

_SCHEMAS = {
    "source_requests": schemas.SOURCE_SCHEMA,
    "raw_requests": schemas.REQUEST_SCHEMA,
    "landed_pages": schemas.PAGE_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "fixture_files": schemas.FIXTURE_FILE_SCHEMA,
    "extract_state": schemas.STATE_SCHEMA,
    "extract_runs": schemas.RUN_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def stamp(day: int, hour: int = 2) -> str:
    return f"2025-11-{day:02d}T{hour:02d}:10:00.000Z"


def make_request(key, **changes) -> dict:
    return {
        **dict.fromkeys(schemas.SOURCE_COLUMNS),
        "unique_key": None if key is None else str(key),
        "_sys_id": f"row-{key}",
        "_sys_created_at": stamp(11),
        "_sys_updated_at": stamp(19),
        "created_date": "2025-11-10T08:00:00.000",
        "agency": "PARKS",
        "complaint_type": "Fallen Branch",
        "status": "Open",
        "borough": "QUEENS",
        **changes,
    }


def stored(key, **changes) -> dict:
    load_metadata = {
        "_first_loaded_at": SAVED_AT,
        "_last_loaded_at": SAVED_AT,
        "_last_run_id": SAVED_RUN,
    }
    return make_request(key, **{**load_metadata, "_load_count": 1, **changes})


def make_landed_row(day: int, page_no: int, key, **changes) -> dict:
    page_metadata = {
        "run_id": f"202511{day:02d}T073000Z-api-bbbbbb",
        "page_no": page_no,
    }
    return {
        **page_metadata,
        "loaded_at": datetime(2025, 11, day, 7, 30),
        **make_request(key, **changes),
    }


def run(**changes) -> dict:
    counters = "pages rows_fetched rows_duplicate_in_run rows_inserted rows_updated rows_pruned"
    return {
        "run_id": SAVED_RUN,
        "source": "api",
        "mode": "incremental",
        "started_at": SAVED_AT,
        "source_as_of": SAVED_AT,
        "window_start": "2025-10-06T00:00:00",
        **dict.fromkeys(counters.split(), 0),
        "status": "success",
        **changes,
    }


def to_api_record(row: dict) -> dict:
    """Convert a request row to an API record, using source field names and omitting nulls."""
    return {
        field: row[column]
        for column, field in schemas.FEED_FIELDS.items()
        if row[column] is not None
    }


def answer(run_id: str, page_no: int, attempt: int, body, **changes) -> dict:
    return {
        "run_id": run_id,
        "page_no": page_no,
        "attempt": attempt,
        "requested_at": NOW + timedelta(minutes=page_no, seconds=attempt),
        "body": (
            json.dumps([to_api_record(row) for row in body])
            if isinstance(body, list)
            else body
        ),
        **changes,
    }


def make_fixture_file(
    name: str, rows: list[dict], fetched_at: str | None = "2025-11-21T04:00:00Z"
) -> dict:
    payload = json.dumps(
        {"fetched_at": fetched_at, "rows": [to_api_record(row) for row in rows]}
    ).encode()
    return {
        "file_name": name,
        "file_bytes": gzip.compress(payload) if name.endswith(".gz") else payload,
    }


def write_parquet(path: Path, rows: list[dict], schema: str) -> str:
    columns = (column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in _SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


_EDGE_CASE_TIMESTAMPS = (
    *(None, "", "N/A", "2025", "2025-11", "2025-11-03T08", "2025-11-31", "11/03/2025"),
    *(
        "2025-11-03T24:00",
        "2025-11-03T08:15:60",
        "2025-11-03T08:15:00.1234567",
        "2025-11-3",
    ),
    *(
        "2025-11-03T08:15:00+01:00",
        "\u00a02025-11-03",
        "2025-11-03\u2028",
        "2025-10-31",
    ),
    *("\t2025-11-03 08:15\n", "2025-10-31T00:00:00", "2025-10-30T23:59:59.999999"),
    *(
        "2025-11-02T00:59:59.9",
        "2025-11-02T01:00",
        "2025-11-02T01:30",
        "2025-11-02T02:00",
    ),
    *(
        "2025-03-09T01:59:59",
        "2025-03-09T02:30",
        "2025-03-09T03:15",
        "1900-01-01T00:00:00.5",
    ),
)
_EDGE_CASE_LABELS = (
    None,
    "",
    " ",
    "\u3000",
    "\t",
    "(all)",
    "Ünïcode",
    "\U0001f600",
    "\uffee",
    "a|b'c\"",
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "0",
    "-0.0",
    "+.5",
    "5.",
    " 4.07e1\t",
    "40.7d",
    "NaN",
    "0x1p3",
    "1_0",
    "4,7",
)


def _make_edge_case_request(rng: Random, key: str, last_day: int) -> dict:
    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    created_at = datetime(2025, 10, 8) + timedelta(
        hours=12 * rng.randrange(2 * (last_day + 22))
    )
    created_at += timedelta(milliseconds=rng.choice((0, 0, 900, 1_800_000, 3_600_000)))
    closed_at = created_at + timedelta(
        seconds=rng.choice((-5, 0, 0.2, 18, 3_618, 86_400, 1_500_000))
    )
    published_at = created_at + timedelta(
        hours=rng.choice((-1, 20, 30, 41.5, 76, 77, 78))
    )
    return make_request(
        key,
        _sys_created_at=maybe_edge_case(
            f"{published_at.isoformat()}Z", _EDGE_CASE_TIMESTAMPS
        ),
        _sys_updated_at=maybe_edge_case(
            stamp(last_day - rng.randrange(12)), ("", "2025", "2025-11-20")
        ),
        created_date=maybe_edge_case(created_at.isoformat(), _EDGE_CASE_TIMESTAMPS),
        closed_date=maybe_edge_case(closed_at.isoformat(), _EDGE_CASE_TIMESTAMPS),
        agency=maybe_edge_case(
            rng.choice(("PARKS", "PARKS", " parks\u00a0", "ROADS", "WATER")),
            _EDGE_CASE_LABELS,
        ),
        agency_name=rng.choice(_EDGE_CASE_LABELS),
        complaint_type=maybe_edge_case(
            rng.choice(("Noise", "Noise", "noise", "(all)")), _EDGE_CASE_LABELS
        ),
        descriptor=maybe_edge_case(
            ' "k": 1.50, \\"q\\" [{\n' * rng.choice((1, 300)), _EDGE_CASE_LABELS
        ),
        status=maybe_edge_case(
            rng.choice(("Closed", "Closed", " Closed", "Open", "CLOSED")),
            _EDGE_CASE_LABELS,
        ),
        resolution_action_updated_date=rng.choice(_EDGE_CASE_TIMESTAMPS),
        borough=maybe_edge_case(
            rng.choice(("Kings", "the bronx ", "QUEENS", "\tQUEENS")), _EDGE_CASE_LABELS
        ),
        incident_zip=rng.choice(
            ("00123", "\u200300124-1234", "1234", "００１２３", "", None)
        ),
        open_data_channel_type=maybe_edge_case("phone", _EDGE_CASE_LABELS),
        latitude=maybe_edge_case(
            f"{40.7 + rng.randrange(4) * 0.0005:.4f}", _EDGE_CASE_NUMBERS
        ),
        longitude=maybe_edge_case(
            f"{-73.9 + rng.randrange(4) * 0.0005:.4f}", _EDGE_CASE_NUMBERS
        ),
    )


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write input tables with many nulls, ties, boundary values, duplicates and malformed values."""
    rng = Random(seed)
    keys = [
        *(str(99_999_700 + n) for n in range(600)),
        "",
        " 100",
        "100 ",
        "é00",
        "\U0001f600",
        "\uffee",
    ]

    def make_version(key: str | None, last_day: int = 29) -> dict:
        row = _make_edge_case_request(rng, key, last_day)
        return {**row, "_sys_updated_at": None} if rng.random() < 0.05 else row

    def sample_skewed_key() -> str:
        return keys[0] if rng.random() < 0.3 else rng.choice(keys)

    landed_rows = []
    for day, page_no in (
        (21, 1),
        (21, 2),
        (21, 10),
        (23, 1),
        (26, 3),
        (26, 4),
        (29, 1),
    ):
        rows = (
            make_landed_row(day, page_no, None, **make_version(sample_skewed_key()))
            for _ in range(70)
        )
        versions = list(
            {(row["unique_key"], row["_sys_updated_at"]): row for row in rows}.values()
        )
        landed_rows += versions + rng.sample(versions, 8)

    malformed_bodies = (
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[{}, null]",
        '[{"unique_key": "1"',
        "[] []",
        "<html>",
    )
    responses = [
        answer(
            f"202511{27 + run_no % 3}T000000Z-api-{run_no:06x}",
            page_no,
            attempt,
            (
                rng.choice(malformed_bodies)
                if rng.random() < 0.12
                else [
                    make_version(
                        rng.choice((sample_skewed_key(), sample_skewed_key(), None))
                    )
                    for _ in range(rng.randrange(5))
                ]
            ),
            out_of_date=rng.choice((None, "false", "false", " true", "true", "TRUE")),
            source_version=rng.choice((None, "v1", "v2")),
        )
        for run_no in range(30)
        for page_no in rng.sample(range(1, 12), 3)
        for attempt in rng.sample(range(1, 8), rng.randint(1, 3))
    ]

    def sample_rows(n_rows: int) -> list[dict]:
        rows = (
            _make_edge_case_request(rng, sample_skewed_key(), 20) for _ in range(n_rows)
        )
        return [row for row in rows if row["created_date"] is not None]

    valid_file = make_fixture_file("whole.json.gz", sample_rows(40))
    files = [
        valid_file,
        make_fixture_file("B large.json.gz", sample_rows(2_100)),
        make_fixture_file("a:plain.json", sample_rows(30), fetched_at=" 2025-11-22 "),
        make_fixture_file("no rows.json", []),
        make_fixture_file("no time.json", sample_rows(3), fetched_at=None),
        make_fixture_file("bad time.json", sample_rows(3), fetched_at="2025-11"),
        make_fixture_file("no key.json.gz", [make_request(1), make_request(None)]),
        make_fixture_file("no stamp.json", [make_request(1, _sys_updated_at=None)]),
        make_fixture_file("z no date.json", [make_request(1, created_date=None)]),
        {"file_name": "cut off.json.gz", "file_bytes": valid_file["file_bytes"][:-20]},
        {"file_name": "not text.json", "file_bytes": valid_file["file_bytes"]},
        {"file_name": "not gzip.json.gz", "file_bytes": b"{}"},
        {"file_name": "empty.json", "file_bytes": b""},
    ]

    runs = [
        run(
            rows_fetched=100,
            rows_duplicate_in_run=1,
            finished_at=SAVED_AT + timedelta(seconds=1.5),
        ),
        run(
            run_id="20251120T073000Z-api-000000",
            window_start="2025-11-01T00:00:00",
            status=None,
        ),
        run(
            run_id="20251119T073000Z-fixture-0",
            source="fixture",
            started_at=datetime(2025, 11, 19),
        ),
    ]
    watermark = {"watermark_updated_at": stamp(22), "watermark_unique_key": "99999850"}
    return write_tables(
        folder,
        source_requests=[
            _make_edge_case_request(rng, key, 29)
            for key in (*rng.sample(keys, 500), *map(str, range(3_000)))
        ],
        raw_requests=[
            stored(None, **make_version(key, 20), _load_count=rng.randint(1, 3))
            for key in rng.sample(keys, 500)
        ],
        landed_pages=landed_rows,
        api_responses=responses,
        fixture_files=files,
        extract_state=[
            {"id": 7, "covered_from": "2025-11-15T00:00:00"},
            {"id": 3, "covered_from": "2025-10-06T00:00:00", **watermark},
        ],
        extract_runs=runs,
    )
