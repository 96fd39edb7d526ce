"""Make this package's Python functions runnable on executors.

Functions that run inside tasks (pandas state functions, lookup clients) are
pickled with the job.  A cluster may not have this package installed on its
workers, so modules holding such functions register themselves to be pickled
by value: the function's code travels with the task.
"""

from __future__ import annotations

import shutil
import sys
import tempfile
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once an application.

    For functions that should be imported there, not pickled: what their modules
    remember then lasts from task to task.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
