"""A message topic kept in a shared folder, as a Spark data source for tables and streams.

It serves jobs that talk to a topic where there is no broker. Tasks write the records of a
topic partition to files of their own. One entry in the topic's log then adds all files of a
write at once, so a failed or repeated task leaves nothing behind in the topic. Entries have
names, and a name is added only once: a job that runs again repeats nothing. A stream's
offset is the number of log entries read.

    <path>/records/<id>.parquet   ordinal, value
    <path>/log/<number>.json      name, files: partition, file, first offset, records

One job at a time may write to a topic.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceStreamReader, InputPartition, WriterCommitMessage,
)

from eventide.session import carry_code

RECORDS = "value string, partition int, offset long, ordinal long"


class Topic:
    """The files of a topic. ``path`` is a folder or the URI of one."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)

    def entries(self, after: int = 0) -> list[dict]:
        """The log's entries from number ``after`` on."""
        found = self.files.get_file_info(fs.FileSelector(f"{self.path}/log", allow_not_found=True))
        names = sorted(f.path for f in found if f.path.endswith(".json"))
        return [json.loads(self.files.open_input_stream(name).read()) for name in names[after:]]

    def write(self, batches) -> list:
        """Write records (value, partition, ordinal), ordered by partition, and return their files."""
        written, partition, writer = [], None, None
        self.files.create_dir(f"{self.path}/records")
        try:
            for batch in batches:
                for part in pc.unique(batch["partition"]).to_pylist():
                    rows = pa.Table.from_batches([batch]).filter(pc.field("partition") == part).select(["ordinal", "value"])
                    if part != partition:
                        if writer:
                            writer.close()
                        partition = part
                        written.append([part, f"{uuid.uuid4().hex}.parquet", 0])
                        writer = pq.ParquetWriter(f"{self.path}/records/{written[-1][1]}", rows.schema, filesystem=self.files)
                    writer.write_table(rows)
                    written[-1][2] += len(rows)
        except BaseException:
            self.discard(written)
            raise
        finally:
            if writer:
                writer.close()
        return written

    def discard(self, written: list) -> None:
        """Remove files of a write that the log does not have."""
        for _, name, _ in written:
            if self.files.get_file_info(f"{self.path}/records/{name}").type == fs.FileType.File:
                self.files.delete_file(f"{self.path}/records/{name}")

    def publish(self, name: str, written: list) -> None:
        """Add written files to the topic under ``name``, unless the log has that name."""
        log = self.entries()
        if any(entry["name"] == name for entry in log):
            return self.discard(written)
        ends: dict = {}
        for entry in log:
            for partition, _, first, count in entry["files"]:
                ends[partition] = first + count
        files = []
        for partition, file, count in written:
            files.append([partition, file, ends.get(partition, 0), count])
            ends[partition] = ends.get(partition, 0) + count
        self.files.create_dir(f"{self.path}/log")
        draft = f"{self.path}/log/{uuid.uuid4().hex}.draft"
        with self.files.open_output_stream(draft) as out:
            out.write(json.dumps({"name": name, "files": files}).encode())
        self.files.move(draft, f"{self.path}/log/{len(log):012d}.json")

    def read(self, partition: int, file: str, first: int):
        source = pq.ParquetFile(self.files.open_input_file(f"{self.path}/records/{file}"))
        for batch in source.iter_batches(columns=["value", "ordinal"]):
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["value"], pa.array([partition] * n, pa.int32()), pa.array(range(first, first + n), pa.int64()),
                 batch["ordinal"]], ["value", "partition", "offset", "ordinal"])
            first += n


@dataclass
class Written(WriterCommitMessage):
    files: list


class Writer(DataSourceArrowWriter):
    def __init__(self, path: str, name: str):
        self.path, self.name = path, name

    def write(self, iterator):
        return Written(Topic(self.path).write(iterator))

    def commit(self, messages) -> None:
        Topic(self.path).publish(self.name, [f for m in messages if m for f in m.files])

    def abort(self, messages) -> None:
        Topic(self.path).discard([f for m in messages if m for f in m.files])


class Entries:
    """Reads the files of the log's entries, one in each task."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self, start: dict | None = None, end: dict | None = None):
        first = start["entries"] if start else 0
        entries = Topic(self.path).entries(first)[:end["entries"] - first if end else None]
        return [InputPartition(file[:3]) for entry in entries for file in entry["files"]] or [InputPartition(None)]

    def read(self, partition):
        return Topic(self.path).read(*partition.value) if partition.value else iter(())


class TableReader(Entries, DataSourceReader):
    pass


class StreamReader(Entries, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        return {"entries": len(Topic(self.path).entries())}


class FolderTopic(DataSource):
    """Options: ``path``, and for writing the ``write`` to add, which is added only once."""

    @classmethod
    def name(cls) -> str:
        return "folder_topic"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema) -> TableReader:
        return TableReader(self.options["path"])

    def streamReader(self, schema) -> StreamReader:
        return StreamReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> Writer:
        if overwrite:
            raise ValueError("a topic can only be added to")
        return Writer(self.options["path"], self.options["write"])


def read_topic(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The records of a topic: value, partition, offset and ordinal."""
    carry_code(FolderTopic)
    spark.dataSource.register(FolderTopic)
    return (spark.readStream if stream else spark.read).format("folder_topic").option("path", path).load()


def add_to_topic(rows: DataFrame, path: str, write: str, value: Column, ordinal: Column, partitions: int = 8) -> None:
    """Add a record for each row, all at once, under the name ``write``; a second write of that
    name adds nothing. Records are dealt to partitions by their ``ordinal`` alone, a whole
    number, and follow it in each partition. A partition's records are divided among tasks by
    ``ordinal``; their files join the topic in that order."""
    carry_code(FolderTopic)
    rows.sparkSession.dataSource.register(FolderTopic)
    records = rows.select(value.cast("string").alias("value"), F.pmod(ordinal, F.lit(partitions)).cast("int").alias("partition"),
                          ordinal.cast("long").alias("ordinal"))
    (records.repartitionByRange("partition", "ordinal").sortWithinPartitions("partition", "ordinal")
     .write.format("folder_topic").mode("append").option("path", path).option("write", write).save())
