"""Distribute this package so that Python workers on the executors can import it."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tunelift.storage import folders
from tunelift.storage.workspace import scratch_path

_PACKAGE_DIR = Path(__file__).parent


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors, unless it was loaded from a ``--py-files`` archive."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{scratch_path(spark, 'package')}.zip"
    folders.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
