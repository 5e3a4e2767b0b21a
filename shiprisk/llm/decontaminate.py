"""Find benchmark passages in documents, also with changed words, by spaced seeds: a few words at fixed distances that stay equal."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces

#: Seeds by the fewest words of the items they serve. A seed compares the words at its 1s and ignores those at
#: its 0s. However a fifth of a passage's words are changed, one of its two seeds stays whole somewhere.
SEEDS = {3: ("111", "1101"), 16: ("110111", "10010111")}
MASKS = [mask for masks in SEEDS.values() for mask in masks]
_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(ids: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of a mask's matches in word numbers; a seed with an unknown word (0) has none."""
    n = len(ids) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    cared = [i for i, bit in enumerate(mask) if bit == "1"]
    start = np.flatnonzero(ids[cared[0]:cared[0] + n])
    for i in cared[1:]:
        start = start[ids[start + i] != 0]
    key = np.zeros(len(start), np.uint64)
    for i in cared:
        key = (key ^ ids[start + i].astype(np.uint64)) * _MIX
        key ^= key >> np.uint64(31)
    return start, key


@dataclass
class SeedIndex:
    """A block of benchmark items: their words as numbers, and the places of their seeds by hash."""

    item_ids: list
    vocabulary: dict[str, int]
    items: list[np.ndarray]
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> "SeedIndex":
        vocabulary: dict[str, int] = {}
        items = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in _WORD.findall((t or "").lower())],
                          np.int64) for _, t in rows]
        served = [max((least for least in SEEDS if len(x) >= least), default=None) for x in items]
        seeds = []
        for least, mask in ((least, mask) for least, masks in SEEDS.items() for mask in masks):
            found = [seed_hashes(x if own == least else x[:0], mask) for x, own in zip(items, served)]
            owner = np.repeat(np.arange(len(items)), [len(s) for s, _ in found])
            start, key = (np.concatenate([f[i] for f in found + [seed_hashes(np.zeros(0, np.int64), mask)]]) for i in (0, 1))
            order = np.argsort(key, kind="stable")
            seeds.append((key[order], owner[order], start[order]))
        return cls([i for i, _ in rows], vocabulary, items, seeds)

    def overlaps(self, texts: list[str | None], min_words: int, min_share: float) -> list[dict[int, tuple[int, int, int]]]:
        """Each text's best overlap with each item: equal words, first word in the text, words it spans."""
        found = [_WORD.findall((t or "").lower()) for t in texts]
        docs = [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)) for words in found]
        gap = np.zeros(max(map(len, MASKS)), np.int64)  # no seed reaches from one text into the next
        ids = np.concatenate([part for doc in docs for part in (doc, gap)])
        begin = np.cumsum([0] + [len(doc) + len(gap) for doc in docs])
        lines: list[set[tuple[int, int]]] = [set() for _ in docs]
        for mask, (keys, owner, at) in zip(MASKS, self.seeds):
            if not len(keys):
                continue
            start, key = seed_hashes(ids, mask)
            low = np.searchsorted(keys, key)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == key)
            high = np.searchsorted(keys, key[hit], side="right")
            doc = np.searchsorted(begin, start[hit], side="right") - 1
            for d, s, a, b in zip(doc.tolist(), (start[hit] - begin[doc]).tolist(), low[hit].tolist(), high.tolist()):
                lines[d].update(zip(owner[a:b].tolist(), (s - at[a:b]).tolist()))
        return [self._best(doc, at, min_words, min_share) for doc, at in zip(docs, lines)]

    def _best(self, ids: np.ndarray, lines: set[tuple[int, int]], min_words: int,
              min_share: float) -> dict[int, tuple[int, int, int]]:
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in lines:
            words = self.items[item]
            low, high = max(0, -shift), min(len(words), len(ids) - shift)
            equal = words[low:high] == ids[low + shift:high + shift]
            if equal.sum() < min(min_words, min_share * len(words)):
                continue
            a, b = widest(equal, min_share)
            same = int(equal[a:b].sum())
            if same >= min(min_words, min_share * len(words)) and same >= min_share * (b - a):
                best[item] = max(best.get(item, (0, 0, 0)), (same, low + shift + a, b - a))
        return best


def widest(equal: np.ndarray, min_share: float) -> tuple[int, int]:
    """The span with the most equal words of which at least ``min_share`` are equal, from an equal word to another."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1 - min_share, -min_share))]).round(9)
    first = np.searchsorted(-np.minimum.accumulate(total), -total)  # the earliest start for each end
    count = np.concatenate([[0], np.cumsum(equal)])
    end = int(np.argmax(count - count[first]))
    inside = np.flatnonzero(equal[first[end]:end])
    return (int(first[end] + inside[0]), int(first[end] + inside[-1]) + 1) if len(inside) else (0, 0)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8,
                       block_chars: int = 20_000_000) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text), some words changed or not.

    A passage counts if ``min_words`` words, or ``min_share`` of a shorter item, are equal at
    the same distance, and at least ``min_share`` of the words between them. Words are
    compared in lower case without punctuation. Items of one or two words are everyday
    language and are not searched for. With the default limits, no such passage is missed.

    The benchmark is taken in blocks of about ``block_chars`` characters. Each block's
    seeds are sent to all executors and one pass over ``docs`` looks them up, so memory
    stays bounded however many items there are.

    Returns (doc_id, item_id, equal_words, first_word, span_words) of the best overlap for
    each pair. Null and empty texts have none, very long ones are searched whole. A repeated
    row repeats its overlaps, and other columns are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = -(-size // block_chars) or 1
    schema = "doc_id long, item_id long, equal_words long, first_word long, span_words long"
    out = None
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex.build(sorted(map(tuple, rows))))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in pieces(batches, 64):
                doc_ids, texts = (c.to_pylist() for c in batch.columns)
                found = [(doc_id, index.item_ids[k], *v)
                         for doc_id, best in zip(doc_ids, index.overlaps(texts, min_words, min_share))
                         for k, v in sorted(best.items())]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "equal_words", "first_word", "span_words"])

        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
        out = part if out is None else out.unionByName(part)
    return out
