"""Token sequences in training order, stored in fixed-stride binary shards."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces, saved
from shiprisk.llm.tokens import tokenizer_for


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Place of each number below ``size`` under a keyed permutation of these numbers.

    A Feistel network permutes the numbers of the next even count of bits. A result
    outside the range goes through the network again until it falls inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, rounds).astype(np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return left << shift | right

    out = network(np.asarray(index).astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int,
                    ranks: str | None = None) -> DataFrame:
    """All documents' ids in a row per task, each document closed by ``end_id``, cut into sequences.

    Returns (task, number, token_ids) with unsigned 16-bit little-endian ids. The last
    sequence of a task is filled up with ``end_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = tokenizer_for(tokenizer, ranks), TaskContext.get().partitionId(), 0
        rest = np.zeros(0, np.uint16)

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            values = [r.tobytes() for r in ids.astype("<u2").reshape(-1, length)]
            first, number = number, number + len(values)
            return pa.RecordBatch.from_arrays([pa.array([task] * len(values), pa.int32()), pa.array(
                range(first, number), pa.int64()), pa.array(values, pa.binary())], ["task", "number", "token_ids"])

        for batch in pieces(batches, 128):
            encoder.make_room()
            ids, sizes, _, _ = encoder.encode([t or "" for t in batch.column(0).to_pylist()])
            if len(ids) and ids.max() > 0xFFFF:
                raise ValueError("the vocabulary does not fit 16-bit ids")
            ids = np.concatenate([rest, np.insert(ids, np.cumsum(sizes), end_id).astype(np.uint16)])
            full = len(ids) - len(ids) % length
            rest = ids[full:]
            yield rows(ids[:full])
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end_id, np.uint16)))

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "task int, number long, token_ids binary")


def training_order(docs: DataFrame, tokenizer: str, length: int = 2048, key: int = 1, end_id: int = 50256,
                   shard_sequences: int = 8_192, ranks: str | None = None) -> DataFrame:
    """Give every token sequence of ``docs`` (text) its global slot in a keyed random order.

    Sequences are numbered through all tasks and permuted. Shard s holds the slots from
    s * ``shard_sequences`` on, sorted, as one range partition; so a reader starts at any
    slot by its position, and reads on without seeks. The same input, split and key give
    the same order. Null and empty texts are an end id alone; repeated rows count as often
    as given. Other columns are ignored, and an empty table gives no rows.

    Returns (slot, shard, token_ids), ids as unsigned 16-bit little-endian numbers.
    """
    made = saved(token_sequences(docs, tokenizer, length, end_id, ranks), "token-sequences")
    first, size = {}, 0
    for task, n in sorted(made.groupBy("task").count().collect()):  # one row for each task of the scan
        first[task], size = size, size + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.array([first[t] for t in batch.column(0).to_pylist()], np.int64)
            slot = permuted(start + batch.column(1).to_numpy(), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array((slot // shard_sequences).astype(np.int32)),
                                              batch.column(2)], ["slot", "shard", "token_ids"])

    shards = max(1, -(-size // shard_sequences))
    return (made.mapInArrow(run, "slot long, shard int, token_ids binary")
            .repartitionById(shards, F.col("shard")).sortWithinPartitions("slot"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the result of :func:`training_order` as one binary file for each shard.

    Sequence i of a shard starts at byte i * (2 * length + 1) of its file; a line feed ends
    each. Spark's writer commits whole files, so a lost executor leaves no partial shard.
    """
    ordered.select(F.col("token_ids").cast("string").alias("value")).write.text(path)


def read_shards(spark: SparkSession, path: str, length: int = 2048, shard_sequences: int = 8_192) -> DataFrame:
    """The sequences (slot, shard, token_ids) in the files of :func:`write_shards`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            shard = int(re.search(r"part-(\d+)", batch.column(0)[0].as_py())[1])
            stored = np.frombuffer(batch.column(1)[0].as_buffer(), np.dtype([("ids", "<u2", length), ("end", "u1")]))
            for start in range(0, len(stored), 512):
                ids = [row.tobytes() for row in stored["ids"][start:start + 512]]
                slot = shard * shard_sequences + start + np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array([shard] * len(ids), pa.int32()),
                                                  pa.array(ids, pa.binary())], ["slot", "shard", "token_ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, "slot long, shard int, token_ids binary")
