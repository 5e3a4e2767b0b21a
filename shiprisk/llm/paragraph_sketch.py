"""Fingerprints that tell which paragraphs differ between versions of a text.

A fingerprint is an invertible Bloom lookup table: every paragraph is added to three of its
cells. Taking one table from another cancels what both texts hold. A cell left with a single
paragraph gives that one away; once it is taken out of its other cells, more become single,
until all that differs is known. If that gets stuck, larger tables are compared.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiprisk.llm.common import pieces

#: Cells of a fingerprint: three groups, and each paragraph is in one cell of each.
CELLS = 12
_SENTENCE = re.compile(r"(?<=[.!?] )")
_LENGTH = 0xFFFF

_SEEDS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9], [0x27D4EB2F165667C5]], np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

Table = tuple[np.ndarray, np.ndarray, np.ndarray]  # number of paragraphs, XOR of digests, XOR of checks
Found = tuple[np.ndarray, np.ndarray]  # digests of several texts in a row, and the number of each one's text


def digests(text: str, long_line: int = 200) -> list[int]:
    """A 64-bit digest for every paragraph of ``text``.

    A paragraph is a line with its line break; a line over ``long_line`` characters counts as
    one paragraph per sentence. The low 16 bits are the length, 65,535 at most. Copies of a
    paragraph are numbered, and all digests of a text differ.
    """
    copies, out = {}, {}
    for line in text.splitlines(keepends=True):
        for part in _SENTENCE.split(line) if len(line) > long_line else (line,):
            if part:
                copies[part] = copy = copies.get(part, -1) + 1
                digest = xxhash.xxh64_intdigest(part, copy) & ~_LENGTH | min(len(part), _LENGTH)
                while digest in out:
                    digest = (digest + _LENGTH + 1) & (1 << 64) - 1
                out[digest] = None
    return list(out)


def all_digests(texts: list[str | None]) -> Found:
    found = [digests(text or "") for text in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint64, sizes.sum()), np.repeat(np.arange(len(found)), sizes)


def _places(found: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's place in the three groups of a table of ``cells``, and its check."""
    h = ((found ^ np.uint64(cells)) ^ _SEEDS) * _MIX
    h ^= h >> np.uint64(31)
    h *= _SEEDS
    h ^= h >> np.uint64(32)
    return (h[:3] % np.uint64(cells // 3)).astype(np.int64), h[3]


def _add(table: Table, found: Found, times: np.ndarray) -> None:
    _, texts, third = table[0].shape
    places, check = _places(found[0], 3 * third)
    at = (places + found[1] * third + np.arange(3)[:, None] * (texts * third)).ravel()
    np.add.at(table[0].reshape(-1), at, np.tile(times, 3))
    np.bitwise_xor.at(table[1].reshape(-1), at, np.tile(found[0], 3))
    np.bitwise_xor.at(table[2].reshape(-1), at, np.tile(check, 3))


def sketch(found: Found, texts: int, cells: int = CELLS) -> Table:
    """The tables of ``texts`` texts, by group, text and place."""
    table = tuple(np.zeros((3, texts, cells // 3), kind) for kind in (np.int64, np.uint64, np.uint64))
    _add(table, found, np.ones(len(found[0]), np.int64))
    return table


def peel(a: Table, b: Table) -> tuple[Found, Found, np.ndarray]:
    """Digests only in ``a`` and only in ``b``, and for each text whether that is all of them."""
    rest = a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2]
    third = a[0].shape[2]
    out, idle, group = [], 0, 0
    while idle < 3:
        count, digest, check = (part[group].reshape(-1) for part in rest)
        single = np.flatnonzero(np.abs(count) == 1)
        single = single[_places(digest[single], 3 * third)[1] == check[single]]  # else several, of both texts
        if len(single):
            found, times = (digest[single], single // third), count[single]
            out.append((*found, times))
            _add(rest, found, -times)
        idle = 0 if len(single) else idle + 1
        group = (group + 1) % 3
    found, text, times = map(np.concatenate, zip((np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), *out))
    known = ~np.any([part.any(axis=(0, 2)) for part in rest], axis=0)
    side = lambda sign: (found[times == sign], text[times == sign])
    return side(1), side(-1), known


def differences(a: Found, b: Found, texts: int, cells: int = CELLS) -> tuple[Found, Found]:
    """Digests only in the texts of ``a`` and only in those of ``b``.

    Pairs of texts whose tables are too small to tell are compared again with larger ones.
    """
    open_texts = np.arange(texts)
    only = [], []
    while len(open_texts):
        *found, known = peel(sketch(a, len(open_texts), cells), sketch(b, len(open_texts), cells))
        for out, (digest, text) in zip(only, found):
            out.append((digest[known[text]], open_texts[text[known[text]]]))
        number = np.cumsum(~known) - 1
        a, b = ((digest[~known[text]], number[text[~known[text]]]) for digest, text in (a, b))
        open_texts = open_texts[~known]
        cells *= 4
    return tuple((np.concatenate([d for d, _ in out] or [a[0]]), np.concatenate([t for _, t in out] or [a[1]])) for out in only)


def characters(found: Found, texts: int) -> np.ndarray:
    """Length of each text's paragraphs in ``found``."""
    return np.bincount(found[1], found[0] & np.uint64(_LENGTH), minlength=texts)


def printed(table: Table) -> list[str]:
    """Each text's table as text: 16 bytes for each cell, in base 64."""
    count, digest, check = (part.transpose(1, 0, 2) for part in table)
    check = check >> np.uint64(32)
    return [base64.b64encode(b"".join(x.astype(kind).tobytes() for x, kind in zip(row, ("<u4", "<u8", "<u4")))).decode()
            for row in zip(count, digest, check)]


def _lists(found: Found, texts: int) -> pa.Array:
    """The digests of each text as a sorted list of signed numbers."""
    digest = found[0].view(np.int64)
    order = np.lexsort((digest, found[1]))
    ends = np.cumsum(np.bincount(found[1], minlength=texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(digest[order]))


def compare_versions(rows: DataFrame, text: str, versions: list[str]) -> DataFrame:
    """Fingerprint the texts in column ``text`` and compare them with other versions of them.

    Replaces the columns ``text`` and ``versions`` by ``<text>_fingerprint`` and, for each
    version: ``<version>_fingerprint``; ``<version>_gone`` and ``<version>_new``, the digests
    of paragraphs only in the text and only in the version; ``<version>_likeness``, the share
    of characters in common paragraphs, from 0 to 1.

    Equal texts have equal fingerprints and likeness 1. Null counts as an empty text, which
    is unlike any other. Texts are read whole, rows are treated one by one, and other columns
    stay as they are unless they have the name of a result.
    """
    results = [T.StructField(f"{text}_fingerprint", T.StringType())]
    for v in versions:
        results += [T.StructField(f"{v}_fingerprint", T.StringType()), T.StructField(f"{v}_gone", T.ArrayType(T.LongType())),
                    T.StructField(f"{v}_new", T.ArrayType(T.LongType())), T.StructField(f"{v}_likeness", T.DoubleType())]
    texts, names = [text, *versions], {f.name for f in results}
    kept = [f for f in rows.schema if f.name not in names and f.name not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 512):
            n = batch.num_rows
            own, *others = (all_digests(column.to_pylist()) for column in batch.columns[len(kept):])
            columns = [pa.array(printed(sketch(own, n)))]
            for other in others:
                gone, new = differences(own, other, n)
                both = characters(own, n) + characters(other, n)
                differ = characters(gone, n) + characters(new, n)
                columns += [pa.array(printed(sketch(other, n))), _lists(gone, n), _lists(new, n),
                            pa.array(1 - differ / np.maximum(both, 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *columns], [f.name for f in kept + results])

    return rows.select(*[F.col(f"`{f.name}`") for f in kept], *texts).mapInArrow(run, T.StructType(kept + results))


def with_next_text(docs: DataFrame, rows: int = 4000) -> DataFrame:
    """(doc_id, text, next_text): each document with the text of the next greater doc_id.

    The last document is followed by the first, a single one by itself. Null texts become
    empty. Rows that share a doc_id are ordered by text; rows without one have an empty
    next text. Documents are put in ranges of about ``rows`` ids, and the first of each range
    goes to the range before as well, so texts move once and no task holds the whole order.
    """
    from pyspark.ml.feature import Bucketizer

    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(1, min(10_000, docs.count() // rows))
    cuts = sorted(set(docs.select("doc_id").stat.approxQuantile(
        "doc_id", [i / ranges for i in range(ranges)], 1 / (4 * ranges)))) or [0.0]
    placed = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="range", handleInvalid="keep")
    ranged = lambda df: placed.transform(df.withColumn("at", F.col("doc_id").cast("double"))).drop("at")
    # one row for each range that holds documents
    firsts = [tuple(r) for r in ranged(docs.select("doc_id").where("doc_id IS NOT NULL")).groupBy("range").agg(
        F.min("doc_id")).orderBy("range").collect()]
    before = docs.sparkSession.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "first_id long, before double")
    ordered = F.col("doc_id").isNotNull()
    sent = ranged(own).join(F.broadcast(before), F.col("doc_id") == F.col("first_id"), "left").select(
        "doc_id", "text", F.explode(F.filter(F.array(
            F.struct(F.when(ordered, F.col("range")).otherwise(-1 - F.pmod(F.hash("text"), F.lit(1000))).alias("range"),
                     F.lit(False).alias("extra")),
            F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))),
            lambda x: x["range"].isNotNull())).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.extra", "doc_id", "text")
    following = F.when(ordered, F.lead("text").over(order))
    return (sent.withColumn("next_text", F.coalesce(following, F.lit(""))).where("NOT place.extra")
            .select("doc_id", "text", "next_text"))
