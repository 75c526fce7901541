"""Prepare a text corpus for training: from raw documents to checked token files.

``run`` applies the stages in order to the ``documents`` table of a folder. Each stage takes
what the one before kept, decides about whole documents, and its result is written as
Parquet and read again, so a failure costs one stage. All stages but the last return the
columns of ``documents``.

NULL and empty texts have no letters, so the first stage drops them. Of rows that repeat
an id and text all stay or all go. If no document has a language label, all with letters stay. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbrand.llm.decontamination import find_benchmark_passages
from nextbrand.llm.jobs import END_ID, documents, tokenizer_path
from nextbrand.llm.language_id import fit_languages, identify_languages
from nextbrand.llm.mixing import mix_sources
from nextbrand.llm.ngram_join import link_similar_texts
from nextbrand.llm.token_files import read_token_files, write_token_files
from nextbrand.runtime import fresh_folder, materialize

# Seed of the order in which the mix is written, so that copies of a document lie far apart.
ORDER_SEED = 42


def without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not in ``ids``; documents without an id stay.

    The ids are written first, so that Spark knows their size and moves no texts for a short list.
    """
    return docs.join(materialize(ids.distinct(), docs.sparkSession, name), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that fit no language of the corpus."""
    found = identify_languages(docs, fit_languages(docs))
    return without(docs, found.where("NOT accepted").select("doc_id"), "unknown-languages")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keep the document with the smallest id."""
    groups = link_similar_texts(docs)
    return without(docs, groups.where("component <> doc_id").select("doc_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.select("doc_id"), "benchmark-leaks")


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares of the mix."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files in random order; return (doc_id, start, n_tokens, ids_crc32) as read from them."""
    path = fresh_folder(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_path(), END_ID, order=F.rand(ORDER_SEED))
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", balance_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, f"corpus-{name}")
    return docs
