"""Session helpers: settings the jobs rely on, and shipping this package.

On a cluster, submit with ``--py-files`` (or ``spark.submit.pyFiles``) so
Python workers can import ``strata``; ``ship_package`` does the same at run
time by zipping the installed package into the shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution with skew-join splitting,
# and zone-less wall-clock arithmetic in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_shipped: set[str] = set()
log = logging.getLogger(__name__)


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``strata`` importable on Python workers (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder")
    if "://" in base and not base.startswith("file:"):
        log.warning("checkpoint folder %s is remote; expecting strata to be shipped with --py-files", base)
        _shipped.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = f"{base.rstrip('/')}/strata/pyfiles/{uuid.uuid4().hex}"
    local = folder.split(":", 1)[1] if folder.startswith("file:") else folder
    local = "/" + local.lstrip("/")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
