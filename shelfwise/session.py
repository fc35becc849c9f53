"""Session helpers: where jobs write their outputs, and a session builder for scripts."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write stored tables and streaming progress below it, so that every executor
    can reach them and a lost executor does not lose them.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
        # A single-machine session: every task runs here, so a local folder is shared.
        value = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, value)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", app: str = "shelfwise",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, Arrow, no UI).

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None) \
            and not spark.sparkContext.getCheckpointDir():
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session, once.

    The package is zipped in memory, stored under the shared folder with a name taken
    from its content (so each version is written once and reused), and handed to
    ``addPyFile``, which copies it to every executor; Python UDFs then work whatever
    directory the job was started from.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(root)))
                    with open(full, "rb") as fh:
                        zf.writestr(info, fh.read())
    data = buf.getvalue()
    target = f"{shared_dir(spark)}/shelfwise/pyfiles/shelfwise-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        try:
            out = fs.create(path, False)
            out.write(bytearray(data))
            out.close()
        except Exception:
            if not fs.exists(path):
                raise
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows are persisted while the checkpoint is written, so the checkpoint job reads
    them instead of recomputing the plan; the checkpoint files in the shared folder then
    serve every later use and survive lost executors.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
