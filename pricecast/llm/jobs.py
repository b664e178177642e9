"""Jobs that run the language-model data operators over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.chat import format_chats
from pricecast.llm.divergence import audit_sources
from pricecast.llm.language import identify_languages, reference_texts
from pricecast.llm.lines import dedup_lines
from pricecast.llm.mixing import mix_sources
from pricecast.llm.packing import pack_documents
from pricecast.llm.quality import clean_documents
from pricecast.llm.repeats import remove_repeats
from pricecast.llm.scoring import score_documents
from pricecast.llm.simhash import simhash_groups
from pricecast.llm.substrings import cut_repeated_strings
from pricecast.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, kept back from fitting to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, reference_texts(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in random order, repeated so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, folder, "documents"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """One training text per conversation, logged beginnings of longer ones left out."""
    return format_chats(read_table(spark, folder, "conversations"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return clean_documents(read_table(spark, folder, "documents")).drop("clean_text")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat or nearly repeat an earlier line."""
    return dedup_lines(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines and sentences of earlier documents, with the places of what went."""
    return remove_repeats(read_table(spark, folder, "documents"))


def score_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document fit together, by a network trained on all documents."""
    return score_documents(read_table(spark, folder, "documents"))


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and the terms that mark each source."""
    return audit_sources(read_table(spark, folder, "documents"))


def report_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it belongs to strings of 400 bytes found elsewhere too, and a digest of the rest."""
    found = cut_repeated_strings(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
