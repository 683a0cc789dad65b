"""What the corpus operators share: bounded Arrow batches, intermediate
tables in the cluster's shared folder, and bounded training samples."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lakestrata.session import run_path

#: Bytes of text that a Python worker turns into objects at a time.
SLICE_BYTES = 8 << 20


def without_collector(function: Callable) -> Callable:
    """Run a function that makes many small objects and no reference cycles
    without the cyclic garbage collector, which would visit them all again
    and again."""

    @wraps(function)
    def run(*args, **kwargs):
        was_on = gc.isenabled()
        gc.disable()
        try:
            return function(*args, **kwargs)
        finally:
            if was_on:
                gc.enable()

    return run


def text_slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a
    longer single text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    rows_of: Callable[[], Callable[[list[str]], list]],
    fields: list[StructField],
    id_col: str = "doc_id",
    text_col: str = "text",
    together: int = SLICE_BYTES,
) -> DataFrame:
    """One row per document: its id and the columns that a function computes
    from the whole text.

    ``rows_of()`` is called once in each task and returns a function from a
    list of texts (null as "", about ``together`` bytes at a time) to one list
    per field.
    """
    id_field = docs.select(id_col).schema[0]
    schema = StructType([id_field, *fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        compute = rows_of()
        for batch in batches:
            for part in text_slices(batch, limit=together):
                columns = compute([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(arrow.field(0).type)]
                    + [pa.array(c, type=f.type) for c, f in zip(columns, list(arrow)[1:], strict=True)],
                    schema=arrow,
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new place in the shared folder and read it back.

    This cuts the lineage: a lost executor costs nothing that was stored.
    """
    path = run_path(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``; null for no id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(modulus))


def drawn_ids(rows: DataFrame, size: int, id_col: str = "doc_id") -> list:
    """At most ``size`` distinct ids of ``rows``, drawn by their hash, so that
    every run draws the same ones."""
    ids = rows.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return [row[0] for row in ids.orderBy(F.xxhash64(id_col), id_col).limit(size).collect()]


def rows_with_ids(rows: DataFrame, ids: list, columns: list[str], id_col: str = "doc_id") -> list[tuple]:
    """The given columns of one row for each of a few ids, in the order of
    ``ids``."""
    wanted = rows.sparkSession.createDataFrame([(i,) for i in ids], StructType([StructField("_id", rows.schema[id_col].dataType)]))
    found = rows.join(F.broadcast(wanted), F.col(id_col) == F.col("_id"), "left_semi").select(id_col, *columns)
    one = {row[0]: tuple(row[1:]) for row in found.dropDuplicates([id_col]).collect()}
    return [one[i] for i in ids if i in one]
