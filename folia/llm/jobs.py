"""The operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)``; the folder holds one Parquet file per
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.llm.alignment import align_tokens, read_tokenizers
from folia.llm.bpe import decode, encode, read_ranks
from folia.llm.decontamination import benchmark_matches
from folia.llm.embeddings import similar_vectors
from folia.llm.licenses import find_licenses, train_licenses
from folia.llm.neardup import near_duplicates
from folia.llm.pii import personal_data
from folia.llm.quality import score_quality, train_quality
from folia.llm.repeats import remove_repeats
from folia.llm.secrets import find_secrets, train_secrets
from folia.llm.toxicity import score_toxicity, train_toxicity
from folia.plans.common import table

# Documents that score this or more count as toxic.
TOXIC = 0.3


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near copies and whether it is the one to keep."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.selectExpr("id as doc_id", "class_id", "id = class_id as kept")


def _part(parts: int):
    """Which of ``parts`` parts a document's labels belong to, by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; labels with remainder 1 of 3 are held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_quality(docs, labels.filter(_part(3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (_part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; labels with remainder 2 of 4 are held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.filter(_part(4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and its decoded bytes."""
    ranks = read_ranks(rank_path)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    back = decode(encode(docs, ranks).select("doc_id", "ids"), ranks)
    return back.select(F.col("id").alias("doc_id"), (F.length("ids_bytes") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts per kind and the spans as ``kind:start:end``."""
    found = personal_data(table(spark, tables_dir, "documents"))
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    base = ("email", "ip", "card", "phone")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(text(of(base)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of documents that match a benchmark item; clean documents have no row."""
    return benchmark_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of near copies under the same label and their component."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in documents, with family, probability and template match."""
    docs = table(spark, tables_dir, "documents")
    return find_licenses(docs, train_licenses(docs))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate secrets in documents, with the forest's probability and decision."""
    return find_secrets(table(spark, tables_dir, "documents"), train_secrets(spark))


def token_alignment(spark: SparkSession, tables_dir: str, byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Every document under two tokenizers: how many tokens, groups and links they have in
    common, and how usual those links are in all documents."""
    found = align_tokens(table(spark, tables_dir, "documents"), read_tokenizers(byte_level_path, piece_path))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumnRenamed("id", "doc_id").withColumn("groups_sha256", digest).drop("groups")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds already: how many
    bytes and runs go, and the digest of what stays."""
    found = remove_repeats(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
