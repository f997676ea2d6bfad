"""Make this package importable on executors.

Python UDFs are pickled by reference to their module, so every Python worker
must be able to import ``matchbook``.  When it is not installed on the
cluster, ``ship_package`` zips the package once per SparkContext into the
session's shared checkpoint folder and adds it with ``addPyFile``, which
copies it to every executor.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in sorted(os.walk(root)):
            if "__pycache__" in folder:
                continue
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("matchbook", os.path.relpath(full, root)))
    return buf.getvalue()


def ship_package(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    from matchbook.sources.tables import code_fingerprint, shared_dir

    target = f"{shared_dir(spark).rstrip('/')}/matchbook-package/{code_fingerprint()}/matchbook.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(_package_zip()))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
