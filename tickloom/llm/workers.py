"""Makes this package importable in the Python workers of a session's executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import tickloom

_sent: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, as ``--py-files`` would.

    Spark serves the archive from the driver's temporary folder, which is removed when the driver ends.
    """
    context = spark.sparkContext
    if context.applicationId not in _sent:
        folder = _sent[context.applicationId] = tempfile.TemporaryDirectory(prefix="tickloom-")
        package = Path(tickloom.__file__).parent
        context.addPyFile(shutil.make_archive(f"{folder.name}/tickloom", "zip", package.parent, package.name))
