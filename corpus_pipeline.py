"""From raw documents to packed training sequences.

Every stage takes what the one before kept, and is written as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.jobs import tokenizer_file
from pricecast.llm.language import UNDETERMINED, identify_languages, reference_texts
from pricecast.llm.lines import dedup_lines
from pricecast.llm.mixing import mix_sources
from pricecast.llm.packing import pack_documents
from pricecast.llm.simhash import simhash_groups
from pricecast.sources.storage import new_run_dir
from pricecast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name each document's language in ``lang``; documents without any letter go."""
    found = identify_languages(docs, reference_texts(docs), keep=docs.columns)
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat earlier ones; documents of which no word is left go."""
    cleaned = dedup_lines(docs, keep=docs.columns).where("not emptied")
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates one document stays, the same on every run.

    Rows are told apart by doc_id and text together. So texts that share an id, or have none, are documents of their own,
    and of repeated rows one stays.
    """
    keys = {"row_key": F.xxhash64("doc_id", "text"), "row_check": F.xxhash64(F.lit(1), "doc_id", "text")}
    groups = simhash_groups(docs.select(keys["row_key"].alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")).distinct()
    return docs.withColumns(keys).join(first, "row_key").dropDuplicates(list(keys)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources and thin out large ones, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``documents`` of ``folder`` and return the packed sequences."""
    docs, target = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
