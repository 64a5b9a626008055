"""Write-audit-publish build: write the marts, test the stored data, and publish those that pass."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame

from caseload.models.data_tests import ALL_TESTS, GRAIN_TEST, UPSTREAM_MODELS, run_tests
from caseload.models.enrichment import TOTALS_SCHEMA
from caseload.models.marts import COHORT_MIN_AGE_DAYS, MARTS
from caseload.models.model_set import Models
from caseload.operators.frames import run_concurrently
from caseload.storage.request_table import read_requests
from caseload.storage.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# Store the totals alongside the marts so that exports never need to read the request table.
_STORED_SCHEMAS = {
    "totals": TOTALS_SCHEMA,
    **{name: mart.schema for name, mart in MARTS.items()},
}


@dataclass(frozen=True)
class BuildResult:
    """The models built from the current requests, published or not, and their test results."""

    models: Models
    results: list[dict[str, Any]]
    held_back: list[str]

    @property
    def status(self) -> str:
        """The most severe status across all tests."""
        return max(
            (result["status"] for result in self.results),
            key=("pass", "warn", "fail").index,
        )


def write_model(snapshot: Snapshot, models: Models, name: str) -> DataFrame:
    """Overwrite a stored model in `snapshot` and read it back."""
    snapshot.replace(name, getattr(models, name))
    return snapshot.read(name, _STORED_SCHEMAS[name])


def published_models(warehouse: Warehouse) -> Models:
    """Load the latest published marts, deriving any never published from the request table."""
    snapshot = warehouse.snapshot()
    stored_models = {
        name: snapshot.read(name, schema)
        for name, schema in _STORED_SCHEMAS.items()
        if snapshot.folders(name)
    }
    return Models(read_requests(snapshot), **stored_models)


def build(warehouse: Warehouse, min_age_days: int = COHORT_MIN_AGE_DAYS) -> BuildResult:
    """Build all models from the request table, run all data tests, and publish in one commit.

    A test failure on an upstream model blocks publishing of every mart; a failure on a mart blocks
    only that mart. Readers keep seeing a blocked mart's previous version. Warnings never block.
    """
    current = warehouse.snapshot()
    draft = Snapshot(warehouse, current.version)
    models = Models(read_requests(current), min_age_days).staged_once()
    written_models: dict[str, DataFrame] = {}

    def run_model_tests(names: Iterable[str]) -> list[dict[str, Any]]:
        tests = [test for test in ALL_TESTS if test.model in names]
        results = (
            run_tests(models.using(**written_models), tests).collect() if tests else []
        )
        return [result.asDict() for result in results]

    def write_and_test(name: str) -> list[dict[str, Any]]:
        written_models[name] = write_model(draft, models, name)
        return run_model_tests([name])

    tasks = [partial(write_and_test, name) for name in _STORED_SCHEMAS]
    results = list(
        chain(
            *run_concurrently(
                warehouse.spark, partial(run_model_tests, UPSTREAM_MODELS), *tasks
            )
        )
    )
    for result in results:
        level = logging.INFO if result["status"] == "pass" else logging.WARNING
        log.log(
            level,
            "%(status)s: %(test)s %(model)s %(column_name)s (%(n_failures)d)",
            result,
        )

    failed_models = {
        result["model"] for result in results if result["status"] == "fail"
    }
    blocked_models = [
        name for name in _STORED_SCHEMAS if failed_models & {name, *UPSTREAM_MODELS}
    ]
    for name in blocked_models:
        draft.forget(name)
    if draft.tables:
        current.tables.update(draft.tables)
        current.in_step = sorted({*current.in_step, *draft.tables})
        current.commit()
    return BuildResult(
        models.using(**written_models), _summarize_test_results(results), blocked_models
    )


def _summarize_test_results(results: list[dict[str, Any]]) -> list[dict[str, Any]]:
    """Merge the per-mart grain test results into one, attributed to the mart with most failures."""
    grain_results = [result for result in results if result["test"] == GRAIN_TEST]
    counts = {
        name: sum(result[name] for result in grain_results)
        for name in ("n_checked", "n_failures")
    }
    grain_summary = max(grain_results, key=lambda result: result["n_failures"]) | counts
    return [
        *(result for result in results if result["test"] != GRAIN_TEST),
        grain_summary,
    ]
