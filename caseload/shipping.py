"""Distribute this package to the executors so that their Python workers can import it."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from caseload.storage import scratch

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's source files and ship them to the executors, once per application.

    Skipped when running from an archive, which `--py-files` has already distributed.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for file in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(file, file.relative_to(_PACKAGE_DIR.parent))
        archive = scratch.create_temp_folder(spark, "code") / "caseload-sources.zip"
        archive.write_bytes([buffer.getvalue()])
        sc.addPyFile(archive.path)
        _shipped_app_ids.add(sc.applicationId)
