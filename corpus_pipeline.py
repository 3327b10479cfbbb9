"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before it kept, as a table with the columns of ``documents``;
the last returns the sequences. ``run`` writes each stage's result and reads it back, so a
lost executor costs one stage's tasks, not the whole run.

Ids may be NULL or repeated. The stages tell documents apart by id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm import decontaminate, packing, quality, queries, simhash, substrings
from reportflow.runtime import materialize, new_workspace, small_side


def row_key() -> Column:
    """Id and text as a key that sorts by id, NULL last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2("text", 256).alias("digest"))


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``given_id`` for its ``doc_id``, which becomes a number that no other text has.

    The ids stay as they are if they tell all rows apart; new ones keep their order.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("given_id", F.col("doc_id"))
    keys = docs.select(row_key().alias("key")).distinct().orderBy("key").withColumn("number", F.monotonically_increasing_id())
    keys = materialize(keys, new_workspace(docs.sparkSession, "ids"))
    return docs.withColumn("key", row_key()).join(keys, "key").withColumns({"given_id": F.col("doc_id"), "doc_id": F.col("number")}).drop("key", "number")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).where("score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    keyed = docs.withColumn("key", row_key())
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that documents with smaller ids hold; drop documents that lose all words."""
    cleaned = substrings.remove_repeats(with_own_ids(docs)).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = cleaned.withColumns({"text": text, "doc_id": F.col("given_id")}).withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    keyed = docs.withColumn("key", row_key())
    leaks = decontaminate.find_leaks(keyed.select(F.col("key").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keyed.join(small_side(leaks.select(F.col("doc_id").alias("key")).distinct()), "key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all remaining documents into sequences of 2048."""
    return packing.sequences(packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    path = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{path}/{number}")
    return docs
