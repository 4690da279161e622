"""From raw documents to token files: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.  ``folder`` holds the other tables
(``labels``, ``benchmark``).  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.benchmark_overlap import without_benchmark
from tessera.llm.near_copies import near_copies
from tessera.llm.queries import END_ID, tokenizer_file
from tessera.llm.source_mixing import mix
from tessera.llm.tables import read_table, stored
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.toxicity import without_toxic
from tessera.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_copies(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix; for each document where its ids start and how many it has."""
    path = new_work_dir(spark, "token-files")
    parts = write_token_files(docs, path, tokenizer_file(), END_ID)
    return read_token_files(spark, path, parts).select("doc_id", "start", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
