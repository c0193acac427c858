"""Session helpers: recommended settings and shared scratch locations.

Jobs that cut lineage or write intermediate tables use the shared folder
named by ``spark.checkpoint.dir``; it must be set on the session (a cluster
names a shared file system there).
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (windows, de-duplication keys) kept on local disk, not the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "alignkit", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder on this machine, which
    is then the whole cluster; any other session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="alignkit-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job tables"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/alignkit-{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``alignkit`` importable in Python workers, once per application.

    Jobs with Python functions pickle them by reference to this package. When
    the package is installed on the executors (or passed with ``--py-files``),
    set ``spark.alignkit.shipPackage=false``. Otherwise the package is zipped
    on the driver and Spark distributes the file to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("spark.alignkit.shipPackage", "true") == "false":
        return
    pkg = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="alignkit-")) / "alignkit-package.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in pkg.rglob("*.py"):
            archive.write(path, Path("alignkit") / path.relative_to(pkg))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
