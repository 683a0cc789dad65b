"""The corpus operators with production settings, applied to the tables of a
folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.alignment import align_tokenizers
from lakestrata.llm.bpe import encode_and_decode
from lakestrata.llm.common import crc_remainder
from lakestrata.llm.contamination import find_contamination
from lakestrata.llm.credentials import scan_secrets
from lakestrata.llm.language import identify_languages, learn_languages
from lakestrata.llm.licenses import PHRASES, scan_licenses
from lakestrata.llm.passages import remove_repeated_passages
from lakestrata.llm.personal import FORMS, scan_personal_data
from lakestrata.llm.ranking import rank_documents
from lakestrata.llm.simhash import group_near_duplicates
from lakestrata.llm.toxicity import learn_toxicity, score_toxicity
from lakestrata.llm.vectors import group_near_vectors


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _shown(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    show = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, show), ",")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file, by default the lower-casing one, in ``folder``, by
    default in that which the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licenses each document names: exact places of the four base
    phrases, and the labels of all notices, slightly misspelled ones too.
    ``score`` is the share of the best notice that needs no edit; ``spans``
    lists label, first and last word of every notice."""
    phrases = F.array(*[F.lit(n.words) for n in PHRASES])
    base = F.filter("notices", lambda n: (n["edits"] == 0) & F.array_contains(phrases, n["words"]))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return (
        scan_licenses(_documents(spark, sf_dir))
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            labels(F.col("base")).alias("base_labels"),
            labels(F.col("notices")).alias("labels"),
            F.coalesce(
                F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["words"]))), F.lit(0.0)
            ).alias("score"),
            F.array_join(
                F.transform("notices", lambda n: F.concat_ws(":", n["label"], n["first_word"].cast("string"), n["last_word"].cast("string"))),
                ",",
            ).alias("spans"),
        )
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and random-looking strings,
    with counts of the known forms and a digest of their places."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(_documents(spark, sf_dir)).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_shown(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _shown(F.col("secrets")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the documents and digests of their ids and of the text
    decoded from them."""
    return encode_and_decode(_documents(spark, sf_dir), tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document: fingerprints of three-word
    shingles that differ in two bits at most."""
    return group_near_duplicates(_documents(spark, sf_dir), shingle_words=3, radius=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(crc_remainder("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(docs, ~held_out)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(crc_remainder("doc_id", 3) == 1, F.lit(False))
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, unchanged or edited, with the
    item and how much of it they hold."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(_documents(spark, sf_dir), benchmark)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each embedding: cosine 0.9 or more."""
    return group_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), least=0.9)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without the passages of 50 bytes or more
    that an earlier one holds."""
    return remove_repeated_passages(_documents(spark, sf_dir))


def best_documents_of_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each
    benchmark item."""
    return rank_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), depth=10)


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in each
    document, and how common those overlaps are in all of them."""
    paths = tokenizer_path(name="byte_bpe_50k.json"), tokenizer_path(name="piece_bpe_32k.model")
    return align_tokenizers(_documents(spark, sf_dir), *paths).select(
        *["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"],
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone
    numbers, or other personal numbers, with counts of the known forms and a
    digest of their places."""
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_personal_data(_documents(spark, sf_dir)).select(
        "doc_id",
        *[count(kind) for kind in FORMS],
        F.sha2(_shown(F.filter("found", lambda s: s["kind"].isin(FORMS))), 256).alias("base_sha256"),
        _shown(F.col("found")).alias("spans"),
    )
