"""Hourly JSON-lines archive of topic messages.

Messages are archived unchanged, one payload per line, under
``year=YYYY/month=MM/day=DD/hour=HH`` folders of their UTC message time.
Files follow the object-store sink convention ``<topic>+<partition>+<start
offset>.json`` and hold at most ``max_records`` messages with consecutive
offsets of one topic partition, so a line's offset is the file's start
offset plus its line number.  A payload that itself spans lines is kept
whole in a file of its own, ``<topic>+<partition>+<offset>.whole.json``.  File names are fixed by the data, which makes a
retried task overwrite its own files instead of duplicating them.

Spark plans and shuffles the work; each task streams its sorted rows through
a small writer (``mapInArrow``) that opens one file per run of messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import arrow_filesystem, ship_package

MAX_RECORDS_PER_FILE = 1000
BLOCK_OFFSETS = 100 * MAX_RECORDS_PER_FILE
FOLDER_COLUMNS = ("year", "month", "day", "hour")
MANIFEST_SCHEMA = "file string, records long"


def hourly_layout(messages: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Archivable messages (non-NULL value) with UTC folder fields and the payload as received."""
    t = F.col(time_col)
    return messages.filter(F.col("value").isNotNull()).select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.date_format(t, "yyyy").alias("year"),
        F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"),
        F.date_format(t, "HH").alias("hour"),
        F.col("value").alias("payload"),
    )


def _writer(root: str, max_records: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_filesystem(root)
        files: list[str] = []
        counts: list[int] = []
        run_key = None
        lines: list[bytes] = []
        start = last = None

        def put(key, name_tail: str, content: bytes, records: int):
            topic, part, y, m, d, h = key
            folder = f"{base}/year={y}/month={m}/day={d}/hour={h}"
            filesystem.create_dir(folder, recursive=True)
            name = f"{folder}/{topic}+{part}+{name_tail}"
            with filesystem.open_output_stream(name) as out:
                out.write(content)
            files.append(name)
            counts.append(records)

        def flush():
            if lines:
                put(run_key, f"{start}.json", b"\n".join(lines) + b"\n", len(lines))

        for batch in batches:
            cols = batch.to_pydict()
            for i in range(batch.num_rows):
                key = (cols["topic"][i], cols["partition"][i], cols["year"][i], cols["month"][i], cols["day"][i], cols["hour"][i])
                off, payload = cols["offset"][i], cols["payload"][i]
                if b"\n" in payload:
                    # A payload that spans lines gets a file of its own, kept whole.
                    flush()
                    run_key, lines, start = None, [], None
                    put(key, f"{off}.whole.json", payload, 1)
                    continue
                if key != run_key or off != last + 1 or len(lines) >= max_records:
                    flush()
                    run_key, lines, start = key, [], off
                lines.append(payload)
                last = off
        flush()
        yield pa.RecordBatch.from_pydict({"file": files, "records": counts}, schema=pa.schema([("file", pa.string()), ("records", pa.int64())]))

    return write


def write_hourly_archive(
    messages: DataFrame, root: str, time_col: str = "timestamp", max_records: int = MAX_RECORDS_PER_FILE
) -> DataFrame:
    """Writes the archive and returns its manifest (one row per file written)."""
    ship_package(messages.sparkSession)
    laid = hourly_layout(messages, time_col)
    keys = ["topic", "partition", *FOLDER_COLUMNS]
    # Blocks of offsets spread a busy hour of one partition over several tasks.
    block = F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS))
    ordered = laid.repartition(*keys, block).sortWithinPartitions(*keys, "offset")
    manifest = ordered.mapInArrow(_writer(root, max_records), MANIFEST_SCHEMA)
    return manifest


def read_hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived messages read back: folder fields, partition, offset and the payload's bytes, unchanged."""
    folders = r".*/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/(.*)\+([0-9]+)\+([0-9]+)"

    def files(glob: str):
        read = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
        return read.select("path", "content")

    def fields(name: str):
        return [
            *[F.regexp_extract("path", name, i + 1).alias(c) for i, c in enumerate(FOLDER_COLUMNS)],
            F.regexp_extract("path", name, 6).cast("int").alias("partition"),
            F.regexp_extract("path", name, 7).cast("bigint").alias("start"),
        ]

    # Payloads need not be text.  ISO-8859-1 has a character for every byte, so splitting there changes none of them.
    # A line file ends with a newline, behind which there is no payload.
    lines = F.split(F.decode("content", "ISO-8859-1"), "\n", -1)
    runs = files("*[0-9].json").select(*fields(folders + r"\.json$"), F.posexplode(F.slice(lines, 1, F.size(lines) - 1)).alias("line", "payload"))
    payload = F.encode("payload", "ISO-8859-1").alias("payload")
    runs = runs.select(*FOLDER_COLUMNS, "partition", (F.col("start") + F.col("line")).alias("offset"), payload)
    whole = files("*.whole.json").select(*fields(folders + r"\.whole\.json$"), F.col("content").alias("payload"))
    whole = whole.select(*FOLDER_COLUMNS, "partition", F.col("start").alias("offset"), "payload")
    return runs.unionByName(whole)
