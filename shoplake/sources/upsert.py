"""Newest-version tables kept current by merging sync batches.

The table is stored as Parquet partitioned by a hash bucket of the key, so a merge
rewrites only the buckets its batch touches. Merging is "greatest version wins" (a
commutative, idempotent operation): a late, older version never replaces a newer one,
rerunning a batch changes nothing, and the final table does not depend on how the
input was split into batches. The table records the last merged batch, so an interrupted
sync resumes there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import utc_date
from shoplake.operators import latest_per_key, unsent
from shoplake.sources.snapshots import Pointer

BUCKET = "_bucket"


class NewestVersionTable:
    """A keyed table holding the newest version (greatest ``order_by``) of each key.

    Rows lie in hash buckets. A merge writes new folders for the buckets it touches and then, in
    one step, a new list of the folders that make up the table together with the batch it has
    reached; a stop at any point leaves the table as it was before the merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order_by: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order_by = order_by
        self.buckets = buckets
        self.pointer = Pointer(spark, f"{self.path}/_current", "folders map<int,string>, batch string")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _folders(self) -> dict[int, str]:
        now = self.pointer.current()
        return dict(now["folders"]) if now else {}

    def _read_buckets(self, buckets) -> DataFrame | None:
        folders = self._folders()
        paths = [f"{self.path}/{folders[b]}/{BUCKET}={b}" for b in sorted(folders) if b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, schema=None) -> DataFrame | None:
        """The current table, or None before the first merge."""
        df = self._read_buckets(range(self.buckets))
        return df if df is None or schema is None else df.select(*(c.name for c in schema.fields))

    def _replace_buckets(self, rows: DataFrame, touched: set[int], batch: str | None) -> None:
        """Let ``rows`` (with their bucket) be all rows of the ``touched`` buckets."""
        folder = f"rows-{uuid.uuid4().hex}"
        rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        filled = {r[0] for r in self.spark.read.parquet(f"{self.path}/{folder}").select(BUCKET).distinct().collect()} if touched else set()
        kept = {b: f for b, f in self._folders().items() if b not in touched}
        self.pointer.advance(kept | dict.fromkeys(filled, folder), batch or self.merged_through())

    def merge(self, batch: DataFrame, label: str | None = None) -> None:
        """Merge one batch, named ``label``; rows with a NULL key are not merged."""
        batch = self._with_bucket(batch.where(F.col(self.key).isNotNull()))
        touched = {r[0] for r in batch.select(BUCKET).distinct().collect()}
        if not touched:
            return
        current = self._read_buckets(touched)
        if current is not None:
            batch = self._with_bucket(current).select(*batch.columns).unionByName(batch)
        self._replace_buckets(latest_per_key(batch, [self.key], self.order_by), touched, label)

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Replace every row whose key is in ``keys`` by the rows of ``rows`` (which hold
        only such keys); other keys in the same buckets are kept. Rewrites only the
        buckets the keys fall in."""
        keys = self._with_bucket(keys.select(self.key).where(F.col(self.key).isNotNull()).distinct())
        touched = {r[0] for r in keys.select(BUCKET).distinct().collect()}
        if not touched:
            return
        rows = self._with_bucket(rows)
        current = self._read_buckets(touched)
        if current is not None:
            kept = self._with_bucket(current).join(unsent(keys.select(self.key)), self.key, "left_anti")
            rows = kept.select(*rows.columns).unionByName(rows)
        self._replace_buckets(rows, touched, None)

    def merged_through(self) -> str | None:
        """Label of the last merged batch, or None."""
        now = self.pointer.current()
        return now["batch"] if now else None

    def sync(self, source: DataFrame, batch_of: Column, batches_per_merge: int | None = 1) -> DataFrame:
        """Merge the batches of ``source`` (labelled by ``batch_of``, e.g. the UTC day of
        ``synced_at``) from the last merged one on, in label order. The last one is merged again
        because more of its rows may have landed since; merging twice changes nothing.

        ``batches_per_merge`` groups consecutive pending batches into one merge (None: all
        pending batches at once, as when catching up a backlog); the result is the same.
        Returns the table.
        """
        labelled = source.withColumn("_batch", batch_of.cast("string"))
        done = self.merged_through()
        pending = labelled if done is None else labelled.where(F.col("_batch") >= F.lit(done))
        labels = sorted(r["_batch"] for r in pending.select("_batch").distinct().collect()
                        if r["_batch"] is not None)
        step = len(labels) if not batches_per_merge else batches_per_merge
        for i in range(0, len(labels), max(step, 1)):
            group = labels[i:i + step]
            self.merge(pending.where(F.col("_batch").isin(group)).drop("_batch"), group[-1])
        return self.read(source.schema)


def daily_sync_batch(ts: str = "synced_at") -> Column:
    """Batch label of a landed row: the UTC day it was synced."""
    return utc_date(ts)
