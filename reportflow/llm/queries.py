"""The operators applied to whole tables of a folder.

Each function takes the session and a folder with ``documents``, ``embeddings``, ``pages``,
``benchmark``, ``labels`` and ``conversations`` as Parquet. Vocabulary files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm import decontaminate, exact_dedup, neighbours, packing, quality, reputation, simhash, substrings, token_counts, token_files
from reportflow.runtime import new_workspace

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the quality model."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.TreeModel:
    """Fit on the quality labels that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id")))
    return quality.train(documents, known.select("doc_id", F.col("quality").alias("label")))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as addressable token files; list what they hold, read back."""
    path = f"{new_workspace(spark, 'token-files')}/codes"
    token_files.write_token_files(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all vectors for every 50th one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules and the reputation of its host.

    A page's outcome is bad if the labels filed under its id call it poor or toxic.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return reputation.judge_urls(_table(spark, folder, "pages"), outcomes, URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that smaller ids hold too."""
    cleaned = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in pieces of a unigram vocabulary."""
    pieces = token_counts.read_pieces(_vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    marked = simhash.near_duplicates(_table(spark, folder, "documents"))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_model(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays, white space aside.

    The documents arrive in two batches, and the second is held against the first.
    """
    documents, path = _table(spark, folder, "documents"), new_workspace(spark, "exact-dedup")
    snapshots = [f"{path}/0", f"{path}/1"]
    for i, snapshot in enumerate(snapshots):
        exact_dedup.add_snapshot(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == i), snapshot, snapshots[:i])
    groups = exact_dedup.duplicate_groups(spark, snapshots)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
