"""Jobs over the corpus tables: each applies one operator to its whole table.

A job takes a session and the folder that holds ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings`` as Parquet. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.decontaminate import benchmark_overlaps
from shiprisk.llm.lattice_lm import score_texts
from shiprisk.llm.line_chunks import remove_repeated_chunks
from shiprisk.llm.packing import pack_documents
from shiprisk.llm.secret_scan import FORMS, find_secrets
from shiprisk.llm.simhash import near_duplicate_groups
from shiprisk.llm.style_tree import main_text
from shiprisk.llm.token_alignment import align_tokens, count_links
from shiprisk.llm.token_shards import read_shards, training_order, write_shards
from shiprisk.llm.topk import top_inner_products
from shiprisk.llm.toxicity import learn_toxicity, score_toxicity
from shiprisk.session import work_dir
from shiprisk.sources.tables import read_table


def byte_tokenizer() -> dict[str, str]:
    """The byte-level tokenizer and the same vocabulary as ranks."""
    folder = os.environ["TOKENIZER_DIR"]
    return {"tokenizer": os.path.join(folder, "byte_bpe_50k.json"), "ranks": os.path.join(folder, "byte_bpe_50k.tiktoken")}


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), **byte_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages of lines."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = score_toxicity(docs, learn_toxicity(docs, labels.where(_remainder(5) != 0)))
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the greatest inner product for every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def ordered_token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as shards of token sequences in training order, and read these back."""
    path = work_dir(spark, "token-shards")
    write_shards(training_order(read_table(spark, data_dir, "documents"), **byte_tokenizer()), path)
    return read_shards(spark, path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of these spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    known = F.filter("spans", lambda x: x["kind"].isin(list(FORMS)))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in FORMS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models learnt from six sevenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), _remainder(7) != 2,
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairs are."""
    files = byte_tokenizer() | {"model": os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")}
    aligned = align_tokens(read_table(spark, data_dir, "documents"), **files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
