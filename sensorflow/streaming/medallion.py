"""Silver and gold kept fresh from landed records read as a stream.

Each micro-batch becomes silver rows in its own ``batch_id`` folder (so a
retry replaces them), and its counts, sums and extremes per device and day are
stored beside them.  Gold is then made anew for exactly the dates the batch
touched, NULL date included, by merging these parts, and those gold partitions
are overwritten.  No reading of an earlier batch is read again.  No watermark
drops a late record, which keeps gold equal to a full rebuild.

A long-running stream leaves one silver folder per micro-batch.
:func:`compact_stream_silver` folds all committed batch folders into one
date-partitioned snapshot; readers then take the newest committed snapshot
plus only the batch folders after it (pruned by ``batch_id``), so reads stay
cheap without deleting anything the stream wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import bronze as bz
from sensorflow.operators import gold as gd
from sensorflow.operators import silver as sv
from sensorflow.operators.silver import DEFAULT_AS_OF
from sensorflow.sources import layers as st
from sensorflow.streaming.common import run

SILVER_BATCHES = "silver_batches"
GOLD_PARTS = "daily_device_parts"


def _silver_root(root: str) -> str:
    return f"{root}/{st.CLEAN_NS}/{SILVER_BATCHES}"


SILVER_SNAPSHOTS = "silver_compacted"


def _snapshot_root(root: str) -> str:
    return f"{root}/{st.CLEAN_NS}/{SILVER_SNAPSHOTS}"


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix><n>`` sub-folders of ``folder`` that Spark committed (``_SUCCESS`` present)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def read_stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """All stream silver rows: the newest committed snapshot plus the batch folders written after it."""
    schema = f"{st.SILVER_DDL}, batch_id bigint"
    snapshots = committed(spark, _snapshot_root(root), "through=")
    batches = spark.read.schema(schema).parquet(_silver_root(root))
    if not snapshots:
        return batches.select(*sv.SILVER_COLUMNS)
    through = snapshots[-1]
    snapshot = spark.read.schema(st.SILVER_DDL).parquet(f"{_snapshot_root(root)}/through={through}")
    later = batches.filter(F.col("batch_id") > F.lit(through))
    return snapshot.select(*sv.SILVER_COLUMNS).unionByName(later.select(*sv.SILVER_COLUMNS))


def compact_stream_silver(spark: SparkSession, root: str) -> int | None:
    """Folds every committed silver batch folder into a new snapshot; returns the last batch id it covers.

    Safe beside a running stream: batches written later than the chosen
    batch id stay in their folders and readers still see them.
    """
    done = committed(spark, _silver_root(root), "batch_id=")
    if not done:
        return None
    through = done[-1]
    schema = f"{st.SILVER_DDL}, batch_id bigint"
    snapshots = committed(spark, _snapshot_root(root), "through=")
    if snapshots:
        prior = spark.read.schema(st.SILVER_DDL).parquet(f"{_snapshot_root(root)}/through={snapshots[-1]}")
        later = spark.read.schema(schema).parquet(_silver_root(root)).filter(
            (F.col("batch_id") > F.lit(snapshots[-1])) & (F.col("batch_id") <= F.lit(through))
        )
        rows = prior.select(*sv.SILVER_COLUMNS).unionByName(later.select(*sv.SILVER_COLUMNS))
    else:
        rows = spark.read.schema(schema).parquet(_silver_root(root)).filter(F.col("batch_id") <= F.lit(through))
        rows = rows.select(*sv.SILVER_COLUMNS)
    st.write_partitioned(rows, f"{_snapshot_root(root)}/through={through}")
    return through


def medallion_batch(spark: SparkSession, root: str, as_of: dt.datetime):
    def handle(batch: DataFrame, batch_id: int) -> None:
        silver = sv.silver_events_log(bz.bronze_events(batch), as_of)
        batch_path = f"{_silver_root(root)}/batch_id={batch_id}"
        st.write_partitioned(silver, batch_path)
        # The dates come from the written partition folders, not from a second pass over the batch.
        written = spark.read.schema(st.SILVER_DDL).parquet(batch_path)
        touched = [r["event_date"] for r in written.select("event_date").distinct().collect()]
        if not touched:
            return
        parts = gd.gold_parts(written)
        parts_root = f"{root}/{st.ANALYTICS_NS}/{GOLD_PARTS}"
        st.write_partitioned(parts, f"{parts_root}/batch_id={batch_id}")
        stored = spark.read.schema(f"{parts._jdf.schema().toDDL()}, batch_id bigint").parquet(parts_root).filter(st.on_dates(touched))
        st.write_partitioned(gd.gold_from_parts(stored.select(parts.columns), as_of), st.gold_path(root), dynamic=True)

    return handle


def stream_medallion(
    raw_stream: DataFrame, root: str, checkpoint: str, as_of: dt.datetime = DEFAULT_AS_OF, continuous: bool = False
):
    """Runs the medallion stream over the available input, or continuously with ``continuous``."""
    return run(raw_stream, medallion_batch(raw_stream.sparkSession, root, as_of), checkpoint, continuous)
