"""The corpus operators over a folder of tables, each with its production settings.

Functions that take ``(spark, folder)`` read ``documents.parquet`` (``doc_id``, ``text``,
``source``, ...), ``labels.parquet`` and ``benchmark.parquet`` of that folder.  The results are digests and counts, so that they can be compared
between runs; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import chat_layouts
from tessera.llm.benchmark_overlap import contamination
from tessera.llm.disclosure import personal_data
from tessera.llm.exact_copies import exact_copies
from tessera.llm.fill_in_middle import fill_in_middle, restored
from tessera.llm.near_copies import near_copies
from tessera.llm.nearest_neighbours import nearest_neighbours
from tessera.llm.periodic_runs import periodic_runs
from tessera.llm.repeated_passages import without_repeats
from tessera.llm.shards import assign_shards
from tessera.llm.source_mixing import mixed_copies
from tessera.llm.tables import read_table
from tessera.llm.token_files import read_token_files, write_token_files
from tessera.llm.toxicity import score_texts, train_toxicity
from tessera.session import new_work_dir


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    machine = train_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_texts(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = ("email", "ip", "card", "phone")
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Every conversation as training text, read back: turns, learned text and their digests.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` of single messages.
    """
    records = chat_layouts.conversation_records(messages)
    chats = chat_layouts.read_formatted(chat_layouts.format_chat(chat_layouts.canonical_turns(records)))
    said = F.array_join(F.transform("read_turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chats.select(
        "conv_id", F.size("read_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "layout")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the target of its source."""
    copies = mixed_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark windows, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


#: Closes every document in token files.
END_ID = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokeniser in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read back where each starts and a checksum."""
    path = new_work_dir(spark, "token-files")
    parts = write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path, parts).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def assign_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_table(spark, folder, "documents"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one linked to it by 85 % equal three-word shingles."""
    return near_copies(read_table(spark, folder, "documents"), width=3, percent=85)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document an earlier one already has, and what is left."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def summarised_runs(docs: DataFrame) -> DataFrame:
    """How much of every text repeats itself: its longest run, and digests of all runs and of the rest."""
    def longest(run):
        return F.struct((-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period"))

    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_min(F.transform("runs", longest)).alias("top"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    length, period = -F.col("top.shorter"), F.col("top.period")
    return found.select("doc_id", "n_runs", F.col("top.start").alias("start"), length.alias("length"),
                        period.alias("period"), F.expr("-top.shorter * 1000 div top.period").alias("exponent_milli"),
                        "runs_sha256", "collapsed_sha256")


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its cuts, and digests of it and of what it was."""
    moved = fill_in_middle(read_table(spark, folder, "documents"))
    return moved.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    found = nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("node").alias("vec_id"), "score")
