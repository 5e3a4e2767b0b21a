"""SimHash near-duplicate groups through a grid of per-segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces, saved
from shiprisk.llm.components import smallest_reachable

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text: bit b is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends])[:len(words) - last].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[last:] - 1).tolist())], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) of every row; ``bits`` is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long")


def segment_counts(bits: Column) -> Column:
    """Set bits of each 2-bit segment, in the places of the segment."""
    next_bit, firsts = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    both = bits.bitwiseAND(next_bit).bitwiseAND(firsts)
    return bits.bitwiseXOR(next_bit).bitwiseAND(firsts).bitwiseOR(F.shiftleft(both, 1))  # adds without overflow


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


#: Three of five runs of neighbouring segments, each choice as a mask over the counts.
_RUNS = [(1 << b) - (1 << a) for a, b in pairwise((0, 12, 24, 36, 50, 64))]
GRID = [_signed(sum(runs)) for runs in combinations(_RUNS, 3)]


def _flips(bits: Column) -> Column:
    """``bits`` itself and the 64 numbers that differ from it in one bit."""
    masks = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(64)])
    return F.transform(masks, lambda m: bits.bitwiseXOR(m))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows (key, bits) whose key has two or more different ``bits``, and ``low``, the smallest of them.

    The rows are shuffled once; the grouping and the join both use that partitioning.
    """
    rows = rows.repartition(key)
    groups = rows.groupBy(key).agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    return rows.join(groups.drop("high").hint("merge"), key)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most two bits apart.

    The Manhattan distance of two fingerprints' segment counts is at most the number of
    bits in which they differ. Two differing bits change the counts of at most two of five
    runs of segments, so close fingerprints share a grid cell: equal counts in three runs.
    Only fingerprints that share a cell go on.

    Two of these differ in at most two bits exactly if some number, their pivot, lies within
    one bit of both. Every fingerprint of a pivot links to the pivot's smallest one: a group
    gives as many links as members, never all its pairs.
    """
    counts = segment_counts(F.col("bits"))
    cells = F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask))) for i, mask in enumerate(GRID)])
    near = saved(_shared(prints.select("bits", F.explode(cells).alias("cell")), "cell").select("bits").distinct(),
                 "near-fingerprints")
    links = _shared(near.select("bits", F.explode(_flips(F.col("bits"))).alias("pivot")), "pivot")
    return (links.where((F.col("bits") != F.col("low")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("low"))) <= 2))
            .select(F.col("bits").alias("a"), F.col("low").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose SimHash fingerprints link at ``max_bits`` or fewer.

    Returns (doc_id, fingerprint, component_id) for each row: 16 hexadecimal digits, and
    the smallest doc_id reachable over links, the row's own included. Texts are compared as
    lower-case ASCII words; a text shorter than a shingle is one shingle. Null, empty and
    blank texts have fingerprint zero and link like any other. Repeated rows are returned
    as often as given; rows without doc_id are returned in the group of their fingerprint.
    Other columns are ignored, and an empty table gives no rows. ``max_bits`` is 0 or 2.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    if max_bits:
        roots = smallest_reachable(saved(close_links(distinct), "fingerprint-links"))
        rooted = (distinct.join(roots, F.col("bits") == F.col("node"), "left")
                  .select("bits", "first_doc", F.coalesce("root", "bits").alias("root")))
        first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
        distinct = rooted.join(first, "root").select("bits", "component_id")
    else:
        distinct = distinct.withColumnRenamed("first_doc", "component_id")
    return prints.join(distinct, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
