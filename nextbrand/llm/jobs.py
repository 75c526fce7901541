"""The corpus operators applied to a folder of tables, each job ``(spark, folder) -> DataFrame``.

A job reads the whole ``documents`` table, runs one operator with its production
parameters and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbrand.llm.centroid_clusters import cluster_vectors
from nextbrand.llm.decontamination import find_benchmark_passages
from nextbrand.llm.exact_copies import find_exact_copies
from nextbrand.llm.hidden_markov import score_texts
from nextbrand.llm.language_id import fit_languages, identify_languages
from nextbrand.llm.licenses import scan_licenses
from nextbrand.llm.mixing import mix_sources
from nextbrand.llm.ngram_join import link_similar_texts
from nextbrand.llm.repeated_passages import remove_repeated_passages
from nextbrand.llm.secret_scan import KINDS, scan_secrets
from nextbrand.llm.target_resampling import resample_towards
from nextbrand.llm.token_files import read_token_files, write_token_files
from nextbrand.llm.url_reputation import judge_urls
from nextbrand.runtime import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = """SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
    AS rules (host, path, verdict)"""


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256: what earlier documents already have."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles, component_id: groups linked by 4-word shingles at 85 % similarity."""
    return link_similar_texts(documents(spark, folder), words=4, percent=85).withColumnsRenamed(
        {"n_ngrams": "n_shingles", "component": "component_id"}
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: which of equal texts stays."""
    return find_exact_copies(documents(spark, folder))


def id_share(parts: int) -> Column:
    """Which of ``parts`` shares of the documents a row is in, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score; learned from three quarters of the labelled documents."""
    rows = documents(spark, folder)
    models = fit_languages(rows.where(id_share(4) != 2))
    return identify_languages(rows, models).select(
        "doc_id", (id_share(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32, read back from newly written token files."""
    path = fresh_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_path(), END_ID)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, item_id, start_byte, end_byte, edits: every benchmark item found in a document."""
    return find_benchmark_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out and the scores of a hidden Markov model learned from nine tenths of the documents."""
    rows = documents(spark, folder)
    return score_texts(rows, rows.where(id_share(10) != 0)).select("*", (id_share(10) == 0).alias("held_out"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, counts of the plain kinds, a digest of their spans and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = F.col("secrets")
    base = F.filter(found, lambda s: s["kind"].isin(*KINDS))
    return scan_secrets(documents(spark, folder)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(found).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as often as the balanced mix of sources repeats them; copy_no counts from 1."""
    return mix_sources(documents(spark, folder), copy_col="copy_no")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, word and phrase counts, first and last phrase, labels of phrases and of all notices, score."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.col("phrase_starts")
    return scan_licenses(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", "notice_labels")).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(F.array_max("notice_shares"), F.lit(0.0))).alias("score"),
    )


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_features, weight, score, rank: the twentieth of the documents drawn as most like the benchmark."""
    return resample_towards(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule, verdict of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(URL_RULES))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 of every complete vector."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
