"""Pack documents into training sequences, each filled with lexically related documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces
from shiprisk.llm.tokens import tokenizer_for
from shiprisk.llm.topics import gather_related

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "token_ids binary")
_ARROW = pa.schema([(name, pa.int64()) for name in
                    ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
                   + [("token_ids", pa.binary())])


class ShardIndex:
    """BM25 inverted index over the documents of one shard. A query is all words of a document."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, k1: float = 1.2, b: float = 0.75):
        n = len(counts)
        doc = np.repeat(np.arange(n), counts)
        key, tf = np.unique(words * n + doc, return_counts=True)
        term, doc = key // max(n, 1), key % max(n, 1)
        new = np.ones(len(term), bool)
        new[1:] = term[1:] != term[:-1]
        first = np.flatnonzero(new)
        df = np.diff(np.append(first, len(term)))
        row = np.cumsum(new) - 1
        keep = df[row] > 1
        idf = np.log1p((n - df + 0.5) / (df + 0.5))[row[keep]]
        self._doc, tf, row = doc[keep], tf[keep], row[keep]
        size = counts[self._doc] / max(counts.mean() if n else 1, 1e-9)
        self._weight = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * size))
        by_doc = np.argsort(self._doc, kind="stable")
        self._terms = row[by_doc]
        self._at = np.searchsorted(self._doc[by_doc], np.arange(n + 1))
        self._start = np.searchsorted(row, np.arange(len(df) + 1))  # first posting of each word
        self._n, self._held = n, n

    def _forget(self, used: np.ndarray) -> None:
        """Drop the postings of used documents."""
        keep = ~used[self._doc]
        self._start = np.concatenate([[0], np.cumsum(keep)])[self._start]
        self._doc, self._weight = self._doc[keep], self._weight[keep]

    def neighbours(self, d: int, used: np.ndarray, first: int = 64) -> Iterator[int]:
        """All documents that share a word with ``d`` and are not used, best match first."""
        left = self._n - int(used.sum())
        if left < 0.8 * self._held:
            self._forget(used)
            self._held = left
        terms = self._terms[self._at[d]:self._at[d + 1]]
        start, n = self._start[terms], self._start[terms + 1] - self._start[terms]
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(self._doc[at], self._weight[at], self._n)
        score[used] = 0
        found = np.flatnonzero(score)
        if len(found) > first:  # the whole ranking is seldom needed
            least = np.partition(score[found], -first)[-first]
            best = found[score[found] >= least]
            yield from best[np.argsort(-score[best], kind="stable")].tolist()
            found = found[score[found] < least]
        yield from found[np.argsort(-score[found], kind="stable")].tolist()


def fill_order(index: ShardIndex, lengths: np.ndarray, window: int) -> np.ndarray:
    """Order of a shard's documents in which each window holds neighbours of its first document.

    A document cut at the end of a window seeds the next one. Without unused
    neighbours, the next unused document follows.
    """
    used = np.zeros(len(lengths), bool)
    order, near, filled, free = [], iter(()), 0, 0
    while len(order) < len(lengths):
        d = next((x for x in near if not used[x]), None)
        new_seed = d is None
        if new_seed:
            while used[free]:
                free += 1
            d = free
        used[d] = True
        order.append(d)
        filled += int(lengths[d])
        if new_seed or filled >= window:
            near = index.neighbours(d, used.copy())
        filled %= window
    return np.array(order, np.int64)


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Starts of the sequences over ``total`` tokens: full windows, then powers of two."""
    starts = list(range(0, total - total % window, window))
    at, rest = total - total % window, total % window
    while rest:
        starts.append(at)
        size = 1 << (rest.bit_length() - 1)
        at, rest = at + size, rest - size
    return np.array(starts, np.int64)


def pack_shard(doc_ids: list[int], ids: np.ndarray, lengths: np.ndarray, words: np.ndarray,
               counts: np.ndarray, window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of one shard's documents and the number of sequences made."""
    order = fill_order(ShardIndex(words, counts), lengths, window)
    begin = np.cumsum(lengths) - lengths
    placed = np.cumsum(lengths[order]) - lengths[order]
    total = int(lengths.sum())
    sequences = sequence_starts(total, window)
    cuts = np.union1d(placed, sequences)
    size = np.diff(np.append(cuts, total))
    at = np.searchsorted(placed, cuts, side="right") - 1
    sequence = np.searchsorted(sequences, cuts, side="right") - 1
    doc, start = order[at], cuts - placed[at]
    source = begin[doc] + start
    columns = [np.asarray(doc_ids, np.int64)[doc], start, size, lengths[doc],
               first_sequence + sequence, cuts - sequences[sequence]]
    tokens = [ids[a:a + n].tobytes() for a, n in zip(source.tolist(), size.tolist())]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), pa.array(tokens, pa.binary())],
        schema=_ARROW), len(sequences)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   shard_tokens: int = 4_000_000, ranks: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Documents with the same telling words are first brought together from the whole table.
    Every task then indexes its documents in shards of about ``shard_tokens`` tokens. In a
    shard, a seed document's best BM25 neighbours fill its window, and a document that
    does not fit goes on in the next window. Only the last tokens of a shard fill
    windows that are shorter, each a power of two long, so nothing is padded.

    Returns one row per piece with its token ids as little-endian unsigned 32-bit
    numbers. ``tokenizer`` is a tokenizer file that every executor can read, and so is
    ``ranks``, the same vocabulary as a rank file, which makes encoding faster. Each row of
    ``docs`` is packed, repeated rows too. A null text counts as empty, and an empty
    text is the end id alone. An empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_for(tokenizer, ranks)
        sequence = TaskContext.get().partitionId() << 32
        shard: list[tuple] = []
        held = 0

        def packed():
            doc_ids = [i for part in shard for i in part[0]]
            return pack_shard(doc_ids, *(np.concatenate(x) for x in list(zip(*shard))[1:]),
                              window, sequence)

        encoder.make_room()
        for batch in pieces(batches, 128):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, sizes, words, counts = encoder.encode(texts)
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            shard.append((batch.column(0).to_pylist(), ids, sizes + 1, words, counts))
            held += len(ids)
            if held >= shard_tokens:
                rows, made = packed()
                sequence, held, shard = sequence + made, 0, []
                encoder.make_room()
                yield rows
        if shard:
            yield packed()[0]

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return gather_related(docs, shard_tokens).mapInArrow(run, PIECES)
