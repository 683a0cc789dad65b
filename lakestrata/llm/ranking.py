"""Ranked lexical search: the best documents for each of a set of items.

Only the items' terms can change a score, so each document is reduced to its
bag: how often it holds each of those terms, and a length measure.  Documents
with equal bags have equal scores.  They form a class that is scored once, and
its members take their places in the order of their ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lakestrata.llm.common import map_texts, stored

#: Terms of items that are searched together; more items take several passes.
BLOCK_TERMS = 1 << 20
#: Scores that a task holds at a time.
_CELLS = 1 << 21
#: Bytes of one text that are cut into terms at a time.
_STRETCH = 4 << 20
#: Byte by byte: letters in lower case, digits and everything beyond ASCII
#: stay, all else separates terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def term_counts(text: str) -> Counter:
    """How often a text holds each term (in UTF-8)."""
    data = text.encode().translate(_TERM_BYTES)
    counts: Counter = Counter()
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + _STRETCH)
        stop = len(data) if stop < 0 else stop
        counts.update(data[start:stop].split())
        start = stop
    return counts


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per item and term."""
    terms_of = lambda: lambda texts: [[[*term_counts(t)] for t in texts]]
    rows = map_texts(items, terms_of, [StructField("terms", ArrayType(BinaryType()))], id_col, text_col)
    return rows.select(F.col(id_col).alias("item"), F.explode("terms").alias("term")).distinct()


def _bags(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """The number of terms of each document and, by rising number, those that
    ``numbers`` holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def start():
        known = shared.value

        def rows(texts: list[str]) -> list:
            sizes, terms, counts = [], [], []
            for text in texts:
                found = term_counts(text)
                bag = sorted([(known[t], found[t]) for t in found.keys() & known.keys()])
                sizes.append(found.total())
                terms.append([t for t, _ in bag])
                counts.append([c for _, c in bag])
            return [sizes, terms, counts]

        return rows

    numbers_type = ArrayType(IntegerType())
    fields = [StructField("n", LongType()), StructField("terms", numbers_type), StructField("counts", numbers_type)]
    return map_texts(docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")), start, fields, "_doc", "_text")


class _Best:
    """The classes with the highest scores for each item, as far as read."""

    def __init__(self, items: int, depth: int):
        self.depth = depth
        self.least = np.ones(items, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 3
        self.members = np.zeros(0, object)

    def add(self, scores: np.ndarray, first: np.ndarray, members: np.ndarray) -> None:
        """``scores`` has a row per class and a column per item."""
        row, item = np.nonzero(scores >= self.least)
        self.rows = [np.append(a, b) for a, b in zip(self.rows, (item, scores[row, item], first[row]))]
        self.members = np.append(self.members, members[row])
        order = np.lexsort((self.rows[2], -self.rows[1], self.rows[0]))
        item = self.rows[0][order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = order[place == self.depth - 1]
        self.least[self.rows[0][last]] = self.rows[1][last]
        order = order[place < self.depth]
        self.rows, self.members = [r[order] for r in self.rows], self.members[order]


def _score(classes: DataFrame, postings: tuple[np.ndarray, ...], items: int, depth: int) -> DataFrame:
    """The best classes of each partition for each item.

    ``postings`` holds, by term number, the end of the term's run of items,
    the items themselves and the term's weight.
    """
    shared = classes.sparkSession.sparkContext.broadcast(postings)
    schema = "item int, score long, members array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, holders, weights = shared.value
        best = _Best(items, depth)
        step = max(1, _CELLS // max(items, 1))
        for batch in batches:
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                terms, counts, m, members = (part.column(c) for c in ("terms", "counts", "m", "members"))
                row = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                term, tf = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
                points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m.to_numpy()[row]))
                size = np.diff(ends, prepend=0)[term]
                # the places of every term's run of items, one after another
                place = np.arange(size.sum()) + np.repeat(ends[term] - np.cumsum(size), size)
                scores = np.zeros((part.num_rows, items), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row * items, size) + holders[place], np.repeat(points, size))
                lists = np.fromiter(members.to_pylist(), object, part.num_rows)
                # a class without any id comes last among equals
                first = np.array([ids[0] if ids[0] is not None else np.iinfo(np.int64).max for ids in lists], np.int64)
                best.add(scores, first, lists)
        item, score, _ = best.rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(score), pa.array(best.members.tolist(), pa.list_(pa.int64()))],
            names=["item", "score", "members"],
        )

    return classes.select("terms", "counts", "m", "members").mapInArrow(run, schema)


def _search_block(docs: DataFrame, pairs: DataFrame, depth: int, id_col: str, text_col: str) -> DataFrame:
    """``rank_documents`` for items whose terms fit one task."""
    spark = docs.sparkSession
    found = pairs.toArrow()
    names = found.column("item").unique().to_pylist()
    terms = found.column("term").combine_chunks().dictionary_encode()
    item_numbers = {name: i for i, name in enumerate(names)}
    holder = np.array([item_numbers[i] for i in found.column("item").to_pylist()], np.int64)
    term = terms.indices.to_numpy().astype(np.int64)

    bags = stored(_bags(docs, {t: i for i, t in enumerate(terms.dictionary.to_pylist())}, id_col, text_col))
    texts, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms.dictionary), np.int64)
    counted = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held[counted.column("term").to_numpy()] = counted.column("count").to_numpy()
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    postings = np.cumsum(np.bincount(term, minlength=len(held))), holder[np.argsort(term, kind="stable")], weights

    length_measure = F.expr(f"10 + (90 * n * {texts}) div {max(length, 1)}")
    bag = ["class", "terms", "counts", "m"]
    members = Window.partitionBy(*bag).orderBy(F.col("_doc").asc_nulls_last())
    classes = (
        bags.where(F.size("terms") > 0)
        .withColumn("m", length_measure)
        .withColumn("class", F.xxhash64("terms", "counts", "m"))
        # no item takes more members of one class than it takes documents
        .withColumn("place", F.row_number().over(members))
        .where(F.col("place") <= depth)
        .groupBy(*bag)
        .agg(F.array_sort(F.collect_list(F.struct("place", "_doc")))["_doc"].alias("members"))
    )
    rows = _score(classes, postings, len(names), depth).select("item", "score", F.explode("members").alias("doc"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
    numbered = spark.createDataFrame(
        list(enumerate(names)), StructType([StructField("item", IntegerType()), StructField("name", pairs.schema["item"].dataType)])
    )
    return ranked.join(numbered, "item").select("name", "rank", "doc", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    depth: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``depth`` documents with the highest scores above 0 for each item.

    A term is a run of ASCII letters, digits and characters beyond ASCII;
    A to Z count as a to z.  A term held by few documents weighs more, repeats
    count less and less, and so do terms in longer documents.  All arithmetic
    but the weights' logarithm is in whole numbers, so ties are exact; they go
    by rising id.

    Returns the item's id, ``rank`` (from 1), the document's id (whole
    numbers) and ``score``.  Rows of ``items`` with one id are one item, also
    those without an id; an item without terms has no rows.  Every row of
    ``docs`` is a document of its own, also a repeated one; documents without
    an id come last among equals.  Null texts have no terms, other columns are
    ignored, and an empty table gives no rows.

    Items with more than about ``block_terms`` terms in all are searched in
    several passes over the documents, each with whole items; the terms of one
    pass are held by the driver and by every task.
    """
    pairs = stored(_item_terms(items, item_col, item_text_col))
    blocks = max(1, -(-pairs.count() // block_terms))
    block_of = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = [stored(_search_block(docs, pairs.where(block_of == b), depth, id_col, text_col)) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found).toDF(item_col, "rank", id_col, "score")
