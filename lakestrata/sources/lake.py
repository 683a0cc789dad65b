"""Lake datasets: path-based reads and writes.

A lake dataset is a folder of files (Parquet by default), optionally laid
out in ``column=value`` partition folders.  Writers default to gzip Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_WRITE_OPTIONS = {"compression": "gzip"}
MAX_RECORDS_PER_FILE = 1_000_000
#: Half of a full file's room is left, so that uneven shares still fit one.
_RECORDS_PER_SHARE = 3 * MAX_RECORDS_PER_FILE // 4
#: Files that a task may have open at once; rows of further partitions are sorted.
OPEN_FILES = 16
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: Shuffled bytes that a writing job's tasks take at once.  Joins and windows
#: before the write sort several inputs side by side, each many times its
#: shuffled size.
TASK_BYTES = 16 << 20
_TASK_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PENDING = T.StructType([T.StructField("partition_by", T.ArrayType(T.StringType()))])


def read_lake(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a dataset, discovering partition columns from the folder layout.

    Passing the known schema fixes the partition column's type and lets an
    empty dataset read as an empty table.
    """
    reader = spark.read.format(format).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def lake_sql(
    spark: SparkSession,
    path: str,
    sql: str,
    view_name: str = "lake",
    format: str = "parquet",
) -> DataFrame:
    """Name a dataset as a temporary view and run the caller's SQL over it."""
    read_lake(spark, path, format=format).createOrReplaceTempView(view_name)
    return spark.sql(sql)


@contextmanager
def _without_spilling(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to several partitions at once, unless the session says
    how many already, and take at most ``TASK_BYTES`` of shuffled rows.

    With one open file, a task sorts all its rows by partition first, which
    spills wide rows to disk even if they come from few partitions.
    """
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    before = {key: spark.conf.get(key, None) for key in (_OPEN_FILES_KEY, _TASK_BYTES_KEY)}
    if before[_OPEN_FILES_KEY] in (None, "0"):
        spark.conf.set(_OPEN_FILES_KEY, str(OPEN_FILES))
    if before[_TASK_BYTES_KEY] is None or to_bytes(before[_TASK_BYTES_KEY]) > TASK_BYTES:
        spark.conf.set(_TASK_BYTES_KEY, f"{TASK_BYTES}b")
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_lake(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    rebalance: bool = False,
) -> None:
    """Write a dataset.

    ``mode="overwrite"`` replaces everything under ``path`` (static
    overwrite); use ``overwrite_partitions`` to replace only the partitions
    present in ``df``.  With ``rebalance`` the rows are redistributed by the
    partition columns first, so each partition gets few, well-sized files.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    defaults = dict(DEFAULT_WRITE_OPTIONS)
    if mode == "overwrite":
        # Replace the whole dataset whatever the session default says.
        defaults["partitionOverwriteMode"] = "static"
    writer = df.write.format(format).mode(mode).options(**{**defaults, **dict(options or {})})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _without_spilling(df.sparkSession):
        writer.save(path)


def append_lake(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Add files to a dataset, leaving its current files untouched."""
    write_lake(df, path, partition_by, mode="append", format=format, options=options)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> None:
    """Replace only the partitions that ``df`` holds rows for.

    Every other partition of the dataset keeps its files (dynamic partition
    overwrite).
    """
    write_lake(
        df,
        path,
        partition_by,
        mode="overwrite",
        format=format,
        options={"partitionOverwriteMode": "dynamic", **dict(options or {})},
        rebalance=rebalance,
    )


def _may_have_rows(observation: Observation) -> bool:
    """Whether a write counted any ``rows``; also true if it reported none, as
    for an input without partitions."""
    try:
        return observation.get.get("rows", 1) > 0
    except Py4JJavaError:
        return True


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    arrange: Callable[[DataFrame], DataFrame] | None = None,
    changed: str | None = None,
) -> None:
    """``overwrite_partitions`` that loses no row if the driver stops midway,
    for ``df`` that is read from the dataset itself.

    The rows are stored beside the dataset first and marked as complete, then
    written into it.  After a stop in between, ``finish_replacement`` repeats
    the second step; every job that replaces or reads partitions this way
    calls it before it reads.  ``arrange`` distributes the stored rows over
    files.  ``changed`` names a boolean column, not stored, that marks the rows
    the dataset does not have yet; if there are none, it is left as it is.
    """
    spark = df.sparkSession
    observation = Observation("changed_rows")
    if changed:
        df = df.observe(observation, F.count_if(changed).alias("rows")).drop(changed)
    write_lake(df, f"{path}.staged", options={"compression": "zstd"})
    if changed and not _may_have_rows(observation):
        write_lake(spark.createDataFrame([], df.schema), f"{path}.staged")
        return
    write_lake(spark.createDataFrame([(list(partition_by),)], _PENDING), f"{path}.pending")
    finish_replacement(spark, path, arrange)


def finish_replacement(
    spark: SparkSession, path: str, arrange: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Write stored partitions that a stopped ``replace_partitions`` left
    beside the dataset into it; does nothing if there are none."""
    try:
        pending = read_lake(spark, f"{path}.pending", schema=_PENDING).first()
    except AnalysisException:
        return
    if pending is None:
        return
    staged = read_lake(spark, f"{path}.staged")
    overwrite_partitions(
        arrange(staged) if arrange else staged,
        path,
        pending.partition_by,
        options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)},
        rebalance=arrange is None,
    )
    write_lake(spark.createDataFrame([], _PENDING), f"{path}.pending")
    # the copy is of no use any more, and might outlive rows that are erased later
    write_lake(spark.createDataFrame([], staged.schema), f"{path}.staged")


def partition_files(spark: SparkSession, path: str, partition_column: str, schema: T.StructType) -> DataFrame:
    """Rows and data files of each partition of a dataset."""
    rows = read_lake(spark, path, schema=schema).select(partition_column, F.col("_metadata.file_path").alias("file"))
    per_file = rows.groupBy(partition_column, "file").agg(F.count("*").alias("records"))
    return per_file.groupBy(partition_column).agg(F.sum("records").alias("records"), F.count("*").alias("files"))


def compact_files(spark: SparkSession, path: str, partition_column: str, schema: T.StructType) -> DataFrame:
    """Merge the small files of each partition of a dataset in place.

    Afterwards a partition has about one file for every 750,000 rows and none
    with more than 1,000,000; partitions that are so already are left alone.
    The rows stay as they were, also if the driver stops midway and the job is
    run again.  Returns per partition its ``records`` and the number of files
    before and after.
    """
    finish_replacement(spark, path)
    before = partition_files(spark, path, partition_column, schema).toDF(partition_column, "records", "files_before")
    # one row per partition: kept by the driver, as Spark keeps the list of partitions
    before = spark.createDataFrame(before.collect(), before.schema)
    shares = F.ceil(F.col("records") / _RECORDS_PER_SHARE)
    scattered = before.where(F.col("files_before") > shares).select(F.col(partition_column).alias("_partition"), shares.alias("_shares"))
    if not scattered.isEmpty():
        in_scattered = F.col(partition_column).eqNullSafe(F.col("_partition"))
        names = [f.name for f in schema]

        def arrange(rows: DataFrame) -> DataFrame:
            share = F.pmod(F.xxhash64(*names), F.col("_shares"))
            joined = rows.join(F.broadcast(scattered), in_scattered)
            return joined.repartition(F.col(partition_column), share).select(names)

        rows = read_lake(spark, path, schema=schema).select(names)
        replace_partitions(rows.join(F.broadcast(scattered), in_scattered, "left_semi"), path, [partition_column], arrange=arrange)
    after = partition_files(spark, path, partition_column, schema).toDF("_partition", "_records", "files_after")
    return before.join(F.broadcast(after), F.col(partition_column).eqNullSafe(F.col("_partition"))).select(
        partition_column, "records", "files_before", "files_after"
    )


def land_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    schema: T.StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Land CSV extracts as typed Parquet and return the landed rows.

    Every file under ``source`` is parsed with the given schema (never
    inferred); an empty field reads as NULL.  The destination is created if
    absent and replaced if present.
    """
    reader_options = {
        "header": "true",
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "mode": "FAILFAST",
        **dict(options or {}),
    }
    rows = spark.read.options(**reader_options).schema(schema).csv(source)
    write_lake(rows, destination, partition_by=partition_by, mode="overwrite")
    return read_lake(spark, destination, schema=schema)
