"""Makes this library importable in Spark's Python workers."""

from __future__ import annotations

import atexit
import tempfile
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import metropanel

_served: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Send the package to the executors as ``--py-files`` would, once for each application.

    The archive lies in the driver's own temporary folder, from which Spark serves it.
    """
    context = spark.sparkContext
    if context in _served:
        return
    package = Path(metropanel.__file__).parent
    folder = tempfile.TemporaryDirectory(prefix="metropanel-")
    atexit.register(folder.cleanup)
    archive = Path(folder.name, "metropanel-library.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for source in sorted(package.rglob("*.py")):
            target.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _served.add(context)
