"""A file-backed time-series store as a Spark data source: a run's write calls appear together, or not at all.

A task writes its calls to a folder of its own and reports it to the driver.  Once all tasks have succeeded, the commit names their folders in
one small file, and readers look only into folders named there.  What a task left behind that failed, was killed or ran
twice is never seen.  A run that is repeated under its name replaces what it committed before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from sensorflow.session import arrow_filesystem, path_exists, ship_package

STORE = "timeseries_store"
CALLS = "shard int, batch int, record string"


class FileBatchWriter:
    """Stores each write call as one JSON-lines file, ``shard=S/batch-NNNNNNNN.json``.  A real store's client can replace it with the same call."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, shard: int, batch: int, records: list[str]) -> None:
        filesystem, base = arrow_filesystem(self.root)
        folder = f"{base}/shard={shard}"
        filesystem.create_dir(folder, recursive=True)
        with filesystem.open_output_stream(f"{folder}/batch-{batch:08d}.json") as out:
            out.write(("\n".join(records) + "\n").encode("utf-8"))


@dataclass
class Written(WriterCommitMessage):
    """The folder of one task's calls, or None if it had no records."""

    folder: str | None


class CallWriter(DataSourceWriter):
    """Writes rows of ``shard``, ``batch`` and ``record``; those of one call stand together."""

    def __init__(self, path: str, run: str):
        self.path, self.run = path, run

    def write(self, iterator: Iterator[Row]) -> Written:
        folder, written = f"calls/{uuid.uuid4().hex}", False
        send = FileBatchWriter(f"{self.path}/{folder}")
        for (shard, batch), rows in groupby(iterator, key=lambda row: (row["shard"], row["batch"])):
            send(shard, batch, [row["record"] for row in rows])
            written = True
        return Written(folder if written else None)

    def commit(self, messages: list[Written | None]) -> None:
        filesystem, base = arrow_filesystem(self.path)
        filesystem.create_dir(f"{base}/runs", recursive=True)
        draft = f"{base}/runs/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(draft) as out:
            out.write("".join(json.dumps({"folder": m.folder}) + "\n" for m in messages if m and m.folder).encode())
        filesystem.move(draft, f"{base}/runs/{self.run}.json")


class TimeSeriesStore(DataSource):
    """``df.write.format("timeseries_store").option("run", name).save(path)``"""

    @classmethod
    def name(cls) -> str:
        return STORE

    def schema(self) -> str:
        return CALLS

    def writer(self, schema, overwrite: bool) -> CallWriter:
        return CallWriter(self.options["path"], self.options.get("run") or uuid.uuid4().hex)


def write_calls(calls: DataFrame, path: str, run: str | None = None) -> None:
    """Writes rows of ``shard``, ``batch`` and ``record`` to the store at ``path``, in the order in which each partition holds them."""
    spark = calls.sparkSession
    ship_package(spark)
    spark.dataSource.register(TimeSeriesStore)
    writer = calls.select("shard", "batch", "record").write.format(STORE).mode("append")
    (writer.option("run", run) if run else writer).save(path)


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of all committed calls, one for each task that wrote any."""
    if not path_exists(spark, f"{path}/runs"):
        return []
    return [f"{path}/{row['folder']}" for row in spark.read.schema("folder string").json(f"{path}/runs").collect()]
