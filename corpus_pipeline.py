"""From raw documents to token ids for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
returns the documents that go on, with the same columns; the last returns token ids.
``run`` applies them to the ``documents`` table, and writes each step's result to
shared storage before the next one reads it. Rows are told apart by their place in
the files, so documents without an id or with a repeated one are handled like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.llm.bpe import encode, read_ranks
from folia.llm.decontamination import benchmark_matches
from folia.llm.jobs import TOXIC
from folia.llm.neardup import near_duplicates
from folia.llm.secrets import redact_secrets, train_secrets
from folia.llm.staging import numbered, staged
from folia.llm.toxicity import drop_toxic, train_toxicity
from folia.plans.common import table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on ``labels`` takes for toxic."""
    return drop_toxic(docs, train_toxicity(docs, table(spark, tables_dir, "labels")), TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near copies."""
    rows = numbered(docs, "_row")
    found = staged(near_duplicates(rows, "_row").withColumnRenamed("id", "_row").join(rows.select("_row", "doc_id"), "_row"), "copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = found.groupBy("class_id").agg(first).select("first._row")
    copies = found.join(kept, "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    rows = numbered(docs, "_row")
    leaks = (benchmark_matches(rows.select(F.col("_row").alias("doc_id"), "text"), table(spark, tables_dir, "benchmark"))
             .select(F.col("doc_id").alias("_row")).distinct())
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in texts with a mark and count the characters anew."""
    clean = redact_secrets(numbered(docs, "_row"), train_secrets(spark), id_col="_row")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode(docs, read_ranks()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
