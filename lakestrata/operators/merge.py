"""Upserts into a stored current-state table, newest version winning.

The table is a Parquet dataset laid out in buckets of the key: ranges of
``bucket_width`` consecutive keys for keys handed out in increasing order
(new and late versions then touch few buckets), else hash buckets.  An
upsert reads only the buckets its batch touches, keeps the newest version
of each key among stored and incoming rows, and replaces just those buckets.
The merged rows are stored beside the table first: should the driver stop
while buckets are replaced, the next read or upsert completes them, so no row
is lost even if its batch never comes again.  Replaying a batch leaves the
table unchanged, and none of its files is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.versions import latest_versions
from lakestrata.sources.lake import finish_replacement, read_lake, replace_partitions, write_lake

BUCKET = "key_bucket"
#: Marks the rows of a batch while they are merged; it is not stored.
ARRIVED = "_arrived"
DEFAULT_BUCKETS = 64


class CurrentStateTable:
    """A keyed table holding the newest version of every key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: str,
        version: str,
        buckets: int = DEFAULT_BUCKETS,
        bucket_width: int | None = None,
    ) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        self.key, self.version, self.buckets = key, version, buckets
        self.bucket_width = bucket_width
        self.stored_schema = T.StructType(
            schema.fields + [T.StructField(BUCKET, T.IntegerType())]
        )

    def _bucket(self) -> F.Column:
        if self.bucket_width:
            return F.floor(F.col(self.key) / F.lit(self.bucket_width)).cast("int")
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def create_if_absent(self) -> None:
        """Give an empty table its folder so it can be read before any upsert."""
        empty = self.spark.createDataFrame([], self.stored_schema)
        write_lake(empty, self.path, partition_by=[BUCKET], mode="append")

    def stored(self) -> DataFrame:
        """The stored rows with their bucket column."""
        finish_replacement(self.spark, self.path)
        return read_lake(self.spark, self.path, schema=self.stored_schema)

    def read(self) -> DataFrame:
        """The current rows, without the bucket column."""
        return self.stored().select([f.name for f in self.schema.fields])

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch``: a row replaces the stored row of its key only when
        its version is greater."""
        fields = [f.name for f in self.schema.fields]
        incoming = batch.select(fields)
        # Bucket numbers are few (a hash modulus, or key ranges of
        # ``bucket_width`` keys), so the touched ones are broadcast and
        # dynamic partition pruning reads only their folders.
        touched = F.broadcast(incoming.select(self._bucket().alias(BUCKET)).distinct())
        existing = self.stored().join(touched, BUCKET, "left_semi").select(fields)
        rows = existing.withColumn(ARRIVED, F.lit(False)).unionByName(incoming.withColumn(ARRIVED, F.lit(True)))
        # A stored row wins against its copy, so a replay brings nothing new.
        merged = latest_versions(rows, self.key, self.version, F.col(ARRIVED))
        replace_partitions(merged.withColumn(BUCKET, self._bucket()), self.path, [BUCKET], changed=ARRIVED)
