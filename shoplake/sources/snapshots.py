"""Tables that are replaced in full, without a moment at which they are missing or half written."""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Landed bytes per bucket. Read and sorted in one task, they take some fifty times as much memory.
BUCKET_BYTES = 8 << 20


class Pointer:
    """The newest of a series of states, each added as one small file beside the earlier ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"version bigint, {schema}"

    def current(self):
        """The newest state as a row, or None before the first."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path).orderBy(F.desc("version")).first()
        except AnalysisException:
            return None

    def advance(self, *state) -> None:
        now = self.current()
        row = ((now["version"] if now else 0) + 1, *state)
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(self.path)


def landed_state(spark: SparkSession, *paths: str) -> tuple[str, int]:
    """A digest of the names, sizes and times of the files under ``paths``, and their total size.

    Only the listing is read. The digest changes when a file lands, is replaced or goes.
    """
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")
    count, digest, size = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.sum("length")).first()
    return f"{count}-{digest}", size or 0


def code_digest(*modules: ModuleType) -> str:
    """A digest of the modules that define a table, so that a table made by other code is not taken for current."""
    return hashlib.sha256("".join(map(inspect.getsource, modules)).encode()).hexdigest()[:12]


def bucket_count(spark: SparkSession, size: int) -> int:
    """Buckets for a table made from ``size`` bytes of landed files: a power of two, so counts rarely change."""
    return 1 << max(-(-size // BUCKET_BYTES), spark.sparkContext.defaultParallelism, 1).bit_length() - 1


class SnapshotTable:
    """A Parquet table at ``path`` whose replacement is written beside it and then switched to.

    A stop before the switch leaves the previous table in place. Earlier snapshots are kept, so
    that running readers are not disturbed; delete them with the store's own retention rules.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.pointer = Pointer(spark, f"{self.path}/_current", "folder string, state string")

    def _open(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{folder}")

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{folder}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def read(self) -> DataFrame | None:
        """The table, or None before it was first written."""
        now = self.pointer.current()
        return self._open(now["folder"]) if now else None

    def replace(self, df: DataFrame, state: str | None = None) -> DataFrame:
        """Make ``df`` the table's rows, and return them read back. ``state`` tells what they are made from."""
        folder = f"rows-{uuid.uuid4().hex}"
        written = self._write(df, folder)
        self.pointer.advance(folder, state)
        return written

    def current(self, state: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table if it was made from ``state``; else it is replaced by what ``build`` returns."""
        now = self.pointer.current()
        return self._open(now["folder"]) if now and now["state"] == state else self.replace(build(), state)


class BucketedTable(SnapshotTable):
    """A snapshot table whose rows lie in buckets by ``key``.

    Two such tables with equally many buckets are joined on the key, or grouped by it, without a
    shuffle. Spark keeps bucketing in a catalog, so each session registers the files it opens.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int):
        super().__init__(spark, f"{path.rstrip('/')}/{buckets}-buckets")
        self.key, self.buckets = key, buckets

    def _open(self, folder: str) -> DataFrame:
        name = f"bucketed_{folder.removeprefix('rows-')}"
        if not self.spark.catalog.tableExists(name):
            path = f"{self.path}/{folder}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(path).schema.fields)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{path}'")
        return self.spark.table(name)

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        name = f"bucketed_{folder.removeprefix('rows-')}"
        df.repartition(self.buckets, self.key).write.format("parquet").bucketBy(self.buckets, self.key) \
            .option("path", f"{self.path}/{folder}").saveAsTable(name)
        return self.spark.table(name)
