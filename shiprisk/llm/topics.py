"""Bring documents with the same telling words together, wherever they stand in a table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces

#: Words are counted in this many buckets by hash, so the counts stay small however many words there are.
_BUCKETS, _BLOCK = 1 << 20, 1 << 14


def _buckets(words: pa.StringArray) -> np.ndarray:
    """The bucket of each word: a polynomial hash of its bytes, taken as a difference of running sums."""
    if not len(words):
        return np.zeros(0, np.int64)
    ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4).astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8, ends[-1])[ends[0]:]
    ends -= ends[0]
    total = np.zeros(len(data) + 1, np.uint64)
    power, inverse = _powers(1 << int(len(data)).bit_length())
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=total[1:])
    mixed = (total[ends[1:]] - total[ends[:-1]]) * inverse[ends[:-1]]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _BUCKETS.bit_length() + 1)).astype(np.int64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x5851F42D4C957F2D
    full = lambda x: np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)))
    return full(base), full(pow(base, -1, 1 << 64))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, bucket and count of each distinct word of each text, by document."""
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = pc.list_flatten(lists).dictionary_encode()
    size = max(len(coded.dictionary), 1)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    key, count = np.unique(doc * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
    return key // size, _buckets(coded.dictionary)[key % size], count


def document_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents (text) the words of each bucket occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in pieces(batches, 512):
            np.add.at(total, _words(batch.column(0))[1], 1)
        blocks = total.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
                                         ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(
            [c.tobytes() for c in total.values()], pa.binary())], ["block", "counts"])

    schema = "block long, counts binary"
    out = np.zeros((_BUCKETS // _BLOCK, _BLOCK), np.int64)
    for block, counts in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[block] = np.frombuffer(counts, np.int64)
    return out.ravel()


def places(texts: pa.Array, weight: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """A number for each text that is close for texts with the same most telling words.

    Its upper bits name the word with the greatest weight, the next ones the second such
    word, and the last ones are ``salt``, which spreads texts that share both.
    """
    doc, bucket, count = _words(texts)
    score = weight[bucket] * count / (count + 1.2)
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    out = np.zeros(len(texts), np.int64)
    for bits in (20, 20):
        out <<= bits
        if len(first):
            best = np.repeat(np.maximum.reduceat(score, first), np.diff(np.append(first, len(doc))))
            top = np.maximum.reduceat(np.where((score == best) & (best > 0), bucket, 0), first)
            out[doc[first]] |= top
            score = np.where(bucket == np.repeat(top, np.diff(np.append(first, len(doc)))), 0, score)
    return out << 20 | salt & 0xFFFFF


def gather_related(docs: DataFrame, least_chars: int) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out so that documents with the same telling words are neighbours.

    A word tells much if it is frequent in the document and rare in the table, but not
    unique. Tasks get equal shares of the documents, by bounds taken from a sample of about
    100 for each task, so the documents of a frequent word fill several tasks.
    No more tasks are made than have ``least_chars`` characters each; a table for one task keeps its order.
    """
    spark = docs.sparkSession
    size, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // least_chars)
    if tasks < 2:
        return docs.coalesce(1)
    found = document_counts(docs)
    weight = np.where(found > 1, np.log1p(size / np.maximum(found, 16)), 0).astype(np.float32)
    shared = spark.sparkContext.broadcast(weight)

    def placed(bounds: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 512):
                salt = np.array([xxhash.xxh3_64_intdigest(f"{doc_id} {i}") & 0xFFFFF
                                 for i, doc_id in enumerate(batch.column(0).to_pylist())], np.int64)
                place = places(batch.column(1), shared.value, salt)
                if bounds is None:
                    yield pa.RecordBatch.from_arrays([pa.array(place)], ["place"])
                else:
                    task = np.searchsorted(bounds, place, side="right").astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(task)],
                                                     ["doc_id", "text", "place", "task"])
        return run

    some = docs.sample(min(1.0, 100 * tasks / size), seed=1).mapInArrow(placed(None), "place long").toArrow()
    sample = np.sort(some.column(0).to_numpy())
    bounds = sample[np.arange(1, tasks) * len(sample) // tasks] if len(sample) else sample
    return (docs.mapInArrow(placed(bounds), "doc_id long, text string, place long, task int")
            .repartitionById(tasks, "task").sortWithinPartitions("place").select("doc_id", "text"))
