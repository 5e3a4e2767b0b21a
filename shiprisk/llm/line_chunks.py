"""Remove passages of lines that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces, saved

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def chunks(text: str | None, long_line: int = 20, divisor: int = 4) -> list[tuple[int, int, int]]:
    """Cut a text's lines into chunks: (first line, line after the last, words).

    A rolling hash over the hashes of a line and the line before decides whether a chunk
    ends there, so equal runs of lines are cut alike wherever they stand. A line of
    ``long_line`` words or more is always a chunk of its own.
    """
    lines = (text or "").split("\n")
    out, start, words, before = [], 0, 0, 0
    for i, line in enumerate(lines):
        n = line.count(" ") + 1 if line else 0
        if n >= long_line:
            if i > start:
                out.append((start, i, words))
            out.append((i, i + 1, n))
            start, words, before = i + 1, 0, 0
            continue
        own = xxhash.xxh64_intdigest(line)
        words += n
        rolling = ((before * _BASE + own) & _MASK) >> 32
        before = own
        if rolling % divisor == 0:
            out.append((start, i + 1, words))
            start, words = i + 1, 0
    if start < len(lines):
        out.append((start, len(lines), words))
    return out


def _bitmap(hashes: DataFrame) -> bytes:
    """2**24 bits of which those that the hashes end in are set: 2 MB however many hashes there are."""
    place = F.col("hash").bitwiseAND((1 << 24) - 1)
    words = hashes.groupBy(F.shiftright(place, 3).alias("at")).agg(
        F.bit_or(F.pow(F.lit(2), place.bitwiseAND(7)).cast("int")).alias("bits")).collect()
    bitmap = bytearray(1 << 21)
    for at, bits in words:
        bitmap[at] = bits
    return bytes(bitmap)


def _occurrences(docs: DataFrame, min_words: int, among: bytes | None = None) -> DataFrame:
    """One row for each chunk of at least ``min_words`` words: its row of ``docs``, place and hash.

    With a bitmap ``among``, only chunks whose hashes may be in it, together with their text.
    """
    with_text = among is not None
    shared = docs.sparkSession.sparkContext.broadcast(among)
    schema = "row_id string, doc_id long, first long, last long, hash long" + ", chunk string" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row_id", "doc_id", "first", "last", "hash"] + ["chunk"] * with_text
        types = [pa.string()] + [pa.int64()] * 4 + [pa.string()] * with_text
        seen = shared.value
        for batch in pieces(batches, 512):
            rows = []
            for row_id, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                lines = None
                for first, last, words in chunks(text):
                    if words >= min_words:
                        lines = lines or text.split("\n")
                        chunk = "\n".join(lines[first:last])
                        digest = xxhash.xxh64_intdigest(chunk, 7)
                        if with_text and not seen[(digest & 0xFFFFFF) >> 3] >> (digest & 7) & 1:
                            continue
                        rows.append((row_id, doc_id, first, last, digest - (digest >> 63 << 64), chunk)[:len(names)])
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("row_id", "doc_id", "text").mapInArrow(run, schema)


def join_by_hash(found: DataFrame, repeated: DataFrame, share: int = 1000) -> DataFrame:
    """Join chunks to the repeated ones (hash, n, ...) so that no frequent chunk fills a task.

    At most ``share`` hashes can each hold over 1 / ``share`` of all chunks. These are sent to
    every task, and only the chunks of other hashes are shuffled.
    """
    frequent = [row[0] for row in repeated.where(F.col("n") * share > found.count()).select("hash").collect()]
    is_frequent = F.col("hash").isin(frequent)
    return found.where(is_frequent).join(F.broadcast(repeated.where(is_frequent)), "hash").unionByName(
        found.where(~is_frequent).join(repeated.where(~is_frequent), "hash"))


def _without(text: Column, gone: Column) -> Column:
    """The text's lines that lie in none of the spans ``gone``."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.exists(
        gone, lambda span: (span[0] <= i) & (i < span[1]))), "\n")


def remove_repeated_chunks(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Delete from ``docs`` (doc_id, text) every later copy of a chunk of lines.

    Chunks of ``min_words`` words or more that occur more than once, in one document or
    several, stay only where they occur first: in the smallest doc_id, then the smallest
    line number. Copies are found by hash and confirmed by comparing their bytes; chunks
    that share a hash but not their bytes all stay. All other lines stay as they are.

    Returns the columns and rows of ``docs``, with ``n_chars``, if there, set to the new
    length of the texts that changed. Null and empty texts do not change, and a text made
    of copies only becomes empty. Rows that repeat a doc_id are told apart by their
    content; exact copies of such a row change alike and keep one copy of a passage each.
    """
    own = docs.select("doc_id", "text").withColumn("row_id", _row_id())
    found = saved(_occurrences(own, min_words), "chunks")
    repeated = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "row_id")).alias(
        "kept")).where("n > 1")
    repeated = saved(repeated, "repeated-chunks")
    equal = _occurrences(own, min_words, _bitmap(repeated)).groupBy("hash").agg(
        F.min("chunk").alias("a"), F.max("chunk").alias("b")).where("a = b").select("hash")
    copies = join_by_hash(found, saved(repeated.join(equal, "hash"), "confirmed-chunks")).where(
        F.struct("doc_id", "first", "row_id") != F.col("kept"))
    gone = copies.groupBy("row_id").agg(F.collect_set(F.array("first", "last")).alias("gone"))
    names = docs.columns
    joined = (docs.select(F.struct(*[docs[c] for c in names]).alias("doc")).withColumn(
        "row_id", _row_id("doc.")).join(gone, "row_id", "left"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(_without(F.col("doc.text"), F.col("gone")))
    new = {"text": text}
    if "n_chars" in names:
        new["n_chars"] = F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(
            F.length(text)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in names])


def _row_id(prefix: str = "") -> Column:
    """Key of a row: its doc_id and the hash of its text."""
    return F.concat_ws(":", F.col(f"{prefix}doc_id"), F.xxhash64(F.col(f"{prefix}text")))
