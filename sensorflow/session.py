"""Session helpers: time zone and the shared folder for written state.

Jobs that write tables, checkpoints or stream state put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session
without that setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC, as all dates in the pipeline are UTC days, and lets JSON objects repeat a key (the last value counts)."""
    for name, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written state: the session's checkpoint folder.

    It comes from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a private temporary folder (as in tests); a cluster session
    without it is an error rather than a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, its lineage cut (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def arrow_filesystem(root: str):
    """A pyarrow file system and the path inside it for a folder URI (``file:``, ``hdfs://``, ``s3://``, plain)."""
    from pyarrow import fs

    if root.startswith("file://"):
        return fs.LocalFileSystem(), root[len("file://"):]
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root[len("file:"):]
    if "://" in root:
        return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))
    return fs.LocalFileSystem(), root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/sensorflow/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers that run its sink callbacks.

    Executors that have the package installed need nothing; otherwise the
    package is zipped once per application and added with ``addPyFile``, as
    ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import shutil

    import sensorflow

    package_dir = os.path.dirname(os.path.abspath(sensorflow.__file__))
    staging = tempfile.mkdtemp(prefix="sensorflow-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "sensorflow"), "zip", root_dir=os.path.dirname(package_dir), base_dir="sensorflow"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
