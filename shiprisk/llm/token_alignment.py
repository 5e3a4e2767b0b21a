"""Align the tokens that two tokenizers cut the same texts into, and count which ids go together.

Both tokenizers encode the whole text. Wherever both start a token with a space at the same
byte, the text falls apart into windows, mostly single words. A window's alignment depends on
its token ids alone, so each distinct window is aligned once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shiprisk.llm.common import pieces, saved
from shiprisk.llm.tokens import WordTokenizer

#: Distinct id pairs that may be sent to every task: about 40 MB.
BROADCAST_PAIRS = 1_000_000


class PieceTokenizer(WordTokenizer):
    """Encodes as a sentence-piece model does, word by word: no piece goes on beyond a space."""

    def __init__(self, model: SentencePieceProcessor, cache_words: int):
        self._model, self._cache_words = model, cache_words
        self._merge = None
        self.clear()

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return self._model.encode([s.removeprefix(" ") for s in strings], num_threads=1)


class Aligner:
    """Aligns texts, and remembers the windows it has seen."""

    def __init__(self, tokenizer: str, ranks: str, model: str, cache_words: int = 300_000):
        pieces_of = SentencePieceProcessor(model_file=model)
        self._tokenizers = WordTokenizer(tokenizer, ranks, cache_words), PieceTokenizer(pieces_of, cache_words)
        with open(ranks, "rb") as lines:
            a = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        a = [a.get(i, b"") for i in range(max(a) + 1)]
        self._b = [bytes([int(piece[3:5], 16)]) if pieces_of.is_byte(i) else piece.replace("▁", " ").encode()
                   for i, piece in enumerate(map(pieces_of.id_to_piece, range(pieces_of.get_piece_size())))]
        self._lengths = [np.fromiter(map(len, x), np.int64, len(x)) for x in (a, self._b)]
        self._spaced = [np.fromiter((t[:1] == b" " for t in x), bool, len(x)) for x in (a, self._b)]
        self._cache_windows = cache_words
        self._windows: dict[tuple[bytes, bytes], tuple[str, int, bytes]] = {}

    def _tokens(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Ids of both tokenizers for each text after a space; none where they don't spell that."""
        out = []
        for tokenizer in self._tokenizers:
            tokenizer.make_room()
            ids, counts, *_ = tokenizer.encode([". " + text for text in texts])  # the mark is one token, left out
            out.append([x[1:] for x in np.split(ids, np.cumsum(counts)[:-1])])
        for i, text in enumerate(texts):
            whole = (" " + text).encode()
            if not text or self._lengths[0][out[0][i]].sum() != len(whole) or b"".join(
                    map(self._b.__getitem__, out[1][i].tolist())) != whole:
                out[0][i] = out[1][i] = out[0][i][:0]
        return out

    def align_windows(self, windows: list[tuple[bytes, bytes]]) -> Iterator[tuple[str, int, bytes]]:
        """For windows given by their ids: groups as text, their number, and all overlapping pairs.

        A group ends where a token of both ends. Between two neighbouring ends, of either
        tokenizer, lies just one pair of overlapping tokens.
        """
        ids = [np.frombuffer(b"".join(side), np.uint32) for side in zip(*windows)]
        ends = [np.cumsum(lengths[x]) for lengths, x in zip(self._lengths, ids)]
        either, both = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        a, b = (x[np.searchsorted(end, either)].astype(np.int64) for x, end in zip(ids, ends))
        links = a << 32 | b
        last = ends[0][np.cumsum([len(a) // 4 for a, _ in windows]) - 1]  # where each window ends
        link_edges = np.searchsorted(either, last, side="right").tolist()
        group_edges = np.searchsorted(both, last, side="right").tolist()
        cuts = [[0, *(np.searchsorted(end, both) + 1).tolist()] for end in ends]
        names = [list(map(str, x.tolist())) for x in ids]
        groups = [",".join(names[0][i:j]) + "|" + ",".join(names[1][k:l])
                  for i, j, k, l in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        for i, j, k, l in zip([0, *group_edges], group_edges, [0, *link_edges], link_edges):
            yield ";".join(groups[i:j]), j - i, links[k:l].tobytes()

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of both, groups, groups as text, distinct links and how often each occurs."""
        found = self._tokens(texts)
        sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in found]
        ids = [np.concatenate(x) for x in found]
        starts = [np.concatenate([[0], np.cumsum(lengths[x])]) for lengths, x in zip(self._lengths, ids)]
        # anchors: both have a token that starts here with a space, as every text does
        anchors = np.intersect1d(*(x[:-1][spaced[y]] for x, spaced, y in zip(starts, self._spaced, ids)), assume_unique=True)
        edges = [np.searchsorted(x, np.append(anchors, x[-1])) for x in starts]
        raw = [x.astype(np.uint32).tobytes() for x in ids]
        (a, b), (a_edges, b_edges) = raw, ((4 * x).tolist() for x in edges)
        keys = [(a[i:j], b[k:l]) for i, j, k, l in zip(a_edges, a_edges[1:], b_edges, b_edges[1:])]
        if len(self._windows) > self._cache_windows:
            self._windows.clear()
        new = list({key for key in keys if key not in self._windows})
        if new:
            self._windows.update(zip(new, self.align_windows(new)))
        windows = list(map(self._windows.__getitem__, keys))
        bounds = np.searchsorted(edges[0], np.concatenate([[0], np.cumsum(sizes[0])])).tolist()
        for n_a, n_b, i, j in zip(*(x.tolist() for x in sizes), bounds, bounds[1:]):
            groups, counts, links = zip(*windows[i:j]) if n_a else ((), (), ())
            yield n_a, n_b, sum(counts), ";".join(groups), *np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)


@cache
def _aligner(*files: str) -> Aligner:
    """The aligner of this Python process; tasks that follow reuse what it remembers."""
    return Aligner(*files)


def align_tokens(docs: DataFrame, tokenizer: str, ranks: str, model: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) in ``docs``.

    ``ranks`` is A's vocabulary as a rank file. A encodes a space and the text, as B puts a
    space in front by itself. Returns for each row of ``docs`` (doc_id, text):

    * ``n_a``, ``n_b``: number of tokens; ``n_groups``: of groups, cut where a token of both ends
    * ``groups``: ids of the groups in order, as ``a1,a2|b1;a3|b2,b3``
    * ``links``: distinct pairs of ids whose tokens overlap, as a * 2**32 + b; ``times``: how often

    Null and empty texts, and those that the tokens don't spell exactly, have no tokens. Texts
    are read whole, repeated rows are aligned each by itself, other columns have no effect.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, ranks, model)
        for batch in pieces(batches):
            found = aligner.align([text or "" for text in batch.column(1).to_pylist()])
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"]
    types = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 2
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` and ``times`` of aligned documents by what the whole corpus says of them.

    A link's count is the number of documents that hold its pair of ids. Adds ``n_links``;
    ``n_best``, the links whose count is the highest of their A id (ties too); and
    ``count_sum``, the counts of all links added up. Documents without links get zeros.
    """
    table = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = saved(table.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    a = F.shiftright("link", 32).alias("a")
    best = counts.groupBy(a).agg(F.max("n").alias("most"))
    counts = saved(counts.withColumn("a", a).join(best, "a").select("link", "n", (F.col("n") == F.col("most")).alias("best")),
                   "best-links")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    kept = [c for c in table.columns if c not in ("links", "times")]
    each = table.select(*kept, F.explode_outer(F.arrays_zip("links", "times")).alias("x")).select(
        *kept, F.col("x.links").alias("link"), F.col("x.times").alias("times"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return each.join(counts, "link", "left").groupBy(*kept).agg(
        total("times").alias("n_links"), total(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        total(F.col("n") * F.col("times")).alias("count_sum")).drop("row")
