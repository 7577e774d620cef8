"""Session helpers: a local session for tests and tools, and shared folders.

Jobs that write (snapshots, logs, checkpoints) need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``spark.ludex.store`` when set); a local folder is only chosen when the
session names none, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.ludex.store"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ludex") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludex-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.ludex.store`` or the checkpoint folder."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/ludex-store"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared store."""
    return f"{store_root(spark)}/{job}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, step: str) -> DataFrame:
    """``df`` written under the shared store and read back, so that its plan runs once however often it is used."""
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make the ``ludex`` package importable by Python workers of this context.

    Operators that run Python on executors (pandas UDFs, grouped maps) call
    this first.  The package is zipped once per SparkContext and added with
    ``addPyFile``, Spark's own way of shipping Python code to executors.
    Nothing happens when the session says the package is already installed
    there (``spark.ludex.installed=true``).
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return
    if spark.conf.get("spark.ludex.installed", "false").lower() == "true":
        _SHIPPED.add(key)
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="ludex-pkg-"), "ludex.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
