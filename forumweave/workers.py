"""Distribute this package to the executors so that Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from forumweave.storage.files import FileSystem
from forumweave.storage.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).parent
_applications_with_package: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, once per Spark application."""
    app_id = spark.sparkContext.applicationId
    # A package imported from an archive was already distributed through --py-files.
    if app_id in _applications_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{scratch_path(spark, _PACKAGE_DIR.name, outlive_scope=True)}.zip"
    FileSystem(spark, zip_path).create_bytes(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _applications_with_package.add(app_id)
