"""Making this package importable in Python workers.

Jobs that run Python on executors (decoding archive payloads, reading and
writing web archive files, fetching URLs, Python classifiers) call
:func:`ship_package` first.  It zips the installed package once per Spark
application and adds it with ``addPyFile``, Spark's standard way to
distribute Python code to executors.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    fd, path = tempfile.mkstemp(prefix="noticeflow-", suffix=".zip")
    with os.fdopen(fd, "wb") as fh:
        fh.write(_package_zip())
    sc.addPyFile(path)
    _shipped.add(app)
