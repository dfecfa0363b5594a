"""Stream sources over a ledger folder, and tables that micro-batches keep current by key.

(With a transactional table format on the classpath, ``KeyedTable.replace`` would be a ``MERGE``.)
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyworks.sources.ledger import RAW_SCHEMAS, _hadoop_fs, _read_text, _write_text

PARTS = 64


def is_single_file(spark: SparkSession, ledger_dir: str, table: str) -> bool:
    """Whether a ledger table is one file, which can only be replaced, not a folder that gains files."""
    fs, path, _ = _hadoop_fs(spark, f"{ledger_dir.rstrip('/')}/{table}.parquet")
    return fs.exists(path) and not fs.getFileStatus(path).isDirectory()


def ledger_stream(spark: SparkSession, ledger_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one ledger table: ``<dir>/<table>.parquet`` as a folder of parts, or
    that single file inside ``<dir>``. New files that land there are picked up batch by batch."""
    reader: DataStreamReader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, ledger_dir, table):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(ledger_dir)
    return reader.parquet(f"{ledger_dir.rstrip('/')}/{table}.parquet")


class KeyedTable:
    """A Parquet table in parts by key hash, in which a batch rewrites only the parts it touches.

    A batch writes its parts beside the old ones and then a list of all current parts, which
    commits it. A batch that is replayed after a restart finds its list and is skipped; files of an
    unfinished one are never read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], parts: int = PARTS):
        self.spark, self.path, self.keys, self.parts = spark, path.rstrip("/"), keys, parts

    def _lists(self) -> list[str]:
        """Names of the committed lists in order: a running number and the batch's label."""
        fs, folder, _ = _hadoop_fs(self.spark, f"{self.path}/_lists")
        return sorted(x.getPath().getName() for x in fs.listStatus(folder)) if fs.exists(folder) else []

    def current_parts(self) -> dict[str, str]:
        """Where each part lies now."""
        lists = self._lists()
        return json.loads(_read_text(self.spark, f"{self.path}/_lists/{lists[-1]}")) if lists else {}

    def committed(self, label: str) -> bool:
        return any(name.split(".", 1)[1] == label for name in self._lists())

    def read(self) -> DataFrame | None:
        """All rows, or None before anything was written."""
        parts = self.current_parts()
        return self.spark.read.parquet(*parts.values()) if parts else None

    def replace(self, label: str, rows: DataFrame, gone: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all that have the same key, or a key in ``gone``, once per ``label``."""
        if self.committed(label):
            return
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        gone = rows.select(*self.keys) if gone is None else gone.select(*self.keys)
        now = self.current_parts()
        touched = [str(row[0]) for row in gone.select(part).union(rows.select(part)).distinct().collect()]
        held = [now[name] for name in touched if name in now]
        if held:
            rows = self.spark.read.parquet(*held).join(gone.distinct(), self.keys, "left_anti").unionByName(rows)
        target = f"{self.path}/{uuid.uuid4().hex}"
        rows.withColumn("_part", part).repartition("_part").write.partitionBy("_part").parquet(target)
        fs, folder, _ = _hadoop_fs(self.spark, target)
        written = {x.getPath().getName().split("=")[1]: x.getPath().toString() for x in fs.listStatus(folder) if x.isDirectory()}
        kept = {name: place for name, place in now.items() if name not in touched}
        _write_text(self.spark, f"{self.path}/_lists/{len(self._lists()):012d}.{label}", json.dumps(kept | written))
