"""Tests for parsing and loading API responses. The malformed bodies are synthetic."""

from random import Random

from caseload.operators.frames import create_local_df
from caseload.plans.load_answers import load_answers, read_quarantined_rows
from caseload.schemas import RESPONSE_SCHEMA
from caseload.sources.answers import explode_response_rows
from caseload.storage.request_table import read_requests
from tests.made_up import answer, make_request


def collect_descriptors(spark, bodies) -> dict:
    """Map each response body to the list of descriptors parsed from it."""
    bodies = list(bodies)
    responses = [answer("run", page_no, 1, body) for page_no, body in enumerate(bodies)]
    descriptors = {body: [] for body in bodies}
    for row in explode_response_rows(
        create_local_df(spark, responses, RESPONSE_SCHEMA)
    ).collect():
        descriptors[bodies[row.page_no]].append(row.descriptor)
    return descriptors


def test_non_string_values_are_parsed_as_raw_json_text(spark):
    values = (
        "71",
        "40.70",
        "-0",
        "1e3",
        "0.00001",
        "true",
        '{"a": [1.50, "}\\""], "b" : {}}',
        "[ 1 ]",
        "9" * 5_000,
        '{"a": [' * 100 + "1.50" + "]}" * 100,
    )
    expected = {
        f'[{{"latitude": 1.5, "descriptor"{padding}:{padding}{value}}}]': [value]
        for value in values
        for padding in ("", " ", " " * 500)
    }
    assert collect_descriptors(spark, expected) == expected


def test_random_numbers_keep_exact_digits(spark):
    rng = Random(2)
    numbers = (
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-4, 20):.{rng.randint(0, 12)}f}"
        for _ in range(20_000)
    )
    expected = {f'[{{"descriptor":{number}}}]': [number] for number in numbers}
    assert collect_descriptors(spark, expected) == expected


def test_preserves_strings_and_ignores_unknown_fields(spark):
    expected = {
        '[{"descriptor": "a\\": 1.50, \\u00e9"}]': ['a": 1.50, é'],
        '[{"descriptor": ""}, {"descriptor": null}, {}]': ["", None, None],
        '[{"Descriptor": "x", "site": {"descriptor": "y"}}]': [None],
        ' [{"descriptor": ": 12"}]\n': [": 12"],
    }
    assert collect_descriptors(spark, expected) == expected


def test_body_that_is_not_an_array_of_objects_yields_no_rows(spark):
    bodies = (
        *(
            None,
            "",
            "null",
            "{}",
            "[{}, 1]",
            "[{}, null]",
            "[[{}]]",
            "[{}",
            "[{},]",
            "[{}] x",
        ),
        *(
            "[{}][{}]",
            "[{'descriptor': 1}]",
            '[{"descriptor": NaN}]',
            '[{"descriptor": 01}]',
        ),
        '[{"descriptor": {"a": tru}}]',
        *("[{}],null] error", "[{}]]", '[{}, ""]', "[" * 100_000),
    )
    assert collect_descriptors(spark, bodies) == {body: [] for body in bodies}


def test_load_is_idempotent_stops_at_bad_pages_and_quarantines_null_keys(
    spark, warehouse
):
    responses = [
        answer(
            "fine", 1, 1, [make_request("from a stale replica")], out_of_date="True"
        ),
        answer("fine", 1, 2, [make_request(1), make_request(1), make_request(None)]),
        answer("lagging", 1, 1, [make_request(1), make_request(2)]),
        answer("lagging", 2, 7, [make_request("seventh attempt")]),
        answer("lagging", 3, 1, [make_request("after the stop")]),
        answer("cut off", 1, 1, '[{"unique_key": "3"'),
        answer("cut off", 1, 2, [make_request("second fresh answer")]),
    ]
    for batch in (responses[:3], responses, responses):
        load_answers(warehouse, create_local_df(spark, batch, RESPONSE_SCHEMA))

    snapshot = warehouse.snapshot()
    assert dict(
        read_requests(snapshot).select("unique_key", "_load_count").collect()
    ) == {
        "1": 2,
        "2": 1,
    }
    assert read_quarantined_rows(warehouse).select("run_id", "row_no").collect() == [
        ("fine", 3)
    ]
    assert warehouse.landing.read().count() == 5
    assert snapshot.state is None
    counters = (
        "rows_fetched",
        "rows_duplicate_in_run",
        "rows_inserted",
        "rows_updated",
    )
    assert sorted(
        warehouse.runs.read().select("run_id", "status", *counters).collect()
    ) == [
        ("cut off", "failed", 0, 0, 0, 0),
        ("fine", "success", 3, 1, 1, 0),
        ("lagging", "stale_source", 2, 0, 1, 1),
    ]
