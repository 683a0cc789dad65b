"""A cleaning pipeline for training text, from raw documents to token ids.

``run`` applies the stages in order to ``<folder>/documents.parquet``.  Every
stage but the last takes and returns the columns of that table, and its result
is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.bpe import encode_and_decode
from lakestrata.llm.common import stored
from lakestrata.llm.contamination import find_contamination
from lakestrata.llm.credentials import redact_secrets
from lakestrata.llm.language import UNDETERMINED, identify_languages, learn_languages
from lakestrata.llm.queries import tokenizer_path
from lakestrata.llm.simhash import group_near_duplicates

#: A text whose best language is less probable is none of them.
LEAST_LANGUAGE_SCORE = 0.35


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a key that also tells rows without an id apart and puts
    them last, and the name of its column, which no other column has."""
    name = "_key"
    while name in docs.columns:
        name += "_"
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text").alias("hash"))
    return docs.withColumn(name, key), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the labelled languages."""
    model = learn_languages(docs, F.lit(True))
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return identify_languages(rows, model, id_col="row").where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the near duplicate with the smallest id of each group.

    A row without an id stays only if its whole group has none.  Of repeated
    rows one stays.  Null and empty texts are duplicates of each other.
    """
    keyed, key = _keyed(docs)
    groups = group_near_duplicates(keyed, shingle_words=3, radius=2, id_col=key)
    kept = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one.

    Repeated rows stay or go together; null and empty texts hold no item.
    """
    keyed, key = _keyed(docs)
    found = find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    return keyed.join(found.select(key).distinct(), key, "left_anti").drop(key)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; no document goes.  A null text
    becomes an empty one."""
    cleaned = redact_secrets(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return cleaned.select([new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text decoded from them; none
    and "" for a null or empty text.  Repeated rows are encoded each."""
    return encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_documents),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
