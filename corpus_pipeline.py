"""Prepare a document table for training: filter, clean, deduplicate, decontaminate, pack.

Each stage takes a session, the documents the stage before kept, and the folder of the
corpus tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import saved
from shiprisk.llm.decontaminate import benchmark_overlaps
from shiprisk.llm.jobs import byte_tokenizer
from shiprisk.llm.line_chunks import remove_repeated_chunks
from shiprisk.llm.packing import pack_documents
from shiprisk.llm.simhash import near_duplicate_groups
from shiprisk.llm.toxicity import learn_toxicity, score_toxicity
from shiprisk.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids`` (gone_id). Rows without doc_id stay."""
    return docs.join(ids, docs["doc_id"] == ids["gone_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents scored below 0.5 by a model learnt from all labelled documents."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    toxic = score_toxicity(docs, model).where("score >= 0.5").select(F.col("doc_id").alias("gone_id"))
    return _without(docs, saved(toxic, "toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every passage of lines only where it occurs first."""
    return remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group with close fingerprints."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    return _without(docs, groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id")))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    found = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, saved(found.select(F.col("doc_id").alias("gone_id")).distinct(), "leaks"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row per piece of a document."""
    return pack_documents(docs, **byte_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each starts from the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
