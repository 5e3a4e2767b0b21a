"""Log probability of texts under a subword model that sums over all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces, saved

#: Marks the start of a word in the vocabulary.
START = "▁"
END = "</s>"


def words_of(text: str | None) -> list[bytes]:
    """ASCII-lower-cased words between ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


@cache
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def word_counts(docs: DataFrame, most_held: int = 400_000) -> DataFrame:
    """(word, n): each word of ``docs`` (text, train) with its count in training texts, 0 if only in others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()).cast(pa.string()),
                                              pa.array(list(held.values()), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in pieces(batches, 256):
            for text, train in zip(*(c.to_pylist() for c in batch.columns)):
                if train:
                    held.update(words_of(text))
                else:
                    held.update(dict.fromkeys(words_of(text), 0))
            if len(held) > most_held:
                yield rows()
        yield rows()

    return docs.select("text", "train").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary: str) -> dict[str, int]:
    """How often each vocabulary piece occurs when the counted words are cut by the vocabulary's own rule."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, total = _vocabulary(vocabulary), np.zeros(_vocabulary(vocabulary).get_piece_size(), np.int64)
        for batch in pieces(batches, 8192):
            cut = cutter.encode(batch.column(0).to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            np.add.at(total, np.array([i for ids in cut for i in ids], np.int64),
                      np.repeat(batch.column(1).to_numpy(), sizes))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    counted = words.where("n > 0").select("word", "n").mapInArrow(run, "piece long, n long")
    names = _vocabulary(vocabulary).id_to_piece
    return {names(piece): n for piece, n in counted.groupBy("piece").agg(F.sum("n")).collect()}


class Lattice:
    """Piece log probabilities, and the probability of a word over all ways to build it from pieces."""

    def __init__(self, counts: dict[str, int], vocabulary: list[str], ends: int, prior: float = 0.1):
        total = math.log(sum(counts.values()) + ends + prior * (len(vocabulary) + 1))
        logs = {piece: math.log(counts.get(piece, 0) + prior) - total for piece in vocabulary}
        self.end = math.log(ends + prior) - total
        self.bytes = [logs.pop(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = logs
        self.single: dict[str, float] = {}
        self.longest = max(map(len, logs))

    def _character(self, c: str) -> float:
        """Log probability of a character, as a piece or as its bytes."""
        spelled = sum(self.bytes[b] for b in c.encode("utf-8", "replace"))
        return float(np.logaddexp(self.pieces.get(c, -math.inf), spelled))

    def log_probability(self, word: str) -> float:
        """Forward recursion in log space over the prefixes of the marked word.

        A character may also be written as its bytes, so that every word has a way.
        """
        marked, get, longest, single = START + word, self.pieces.get, self.longest, self.single
        n = len(marked)
        reach = [-math.inf] * (n + 1)
        reach[0] = 0.0
        for i, c in enumerate(marked):
            here = reach[i]
            way = single.get(c)
            if way is None:
                way = single[c] = self._character(c)
            b, j = here + way, i + 1
            while True:
                a = reach[j]
                reach[j] = a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))
                way = None
                while way is None and j < n and j < i + longest:
                    j += 1
                    way = get(marked[i:j])
                if way is None:
                    break
                b = here + way
        return reach[n]


def score_texts(docs: DataFrame, train: Column, vocabulary: str, frequent: int = 200_000) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) by a word model and by a subword model.

    Both learn from the rows where ``train`` holds, over whole texts. A text is its
    ASCII-lower-cased words, then one end. ``base_score`` sums log10((c + 1) / (N + V + 1))
    over words and end, with c the token's training count, N all of them and V the distinct
    ones. ``score`` is the log10 probability under piece probabilities for ``vocabulary``, a
    SentencePiece model file that every executor can read. The pieces' probabilities come
    from the corpus counts. All segmentations of a word into pieces add up, and pieces never
    cross words, so each distinct word is worked out once.

    The ``frequent`` commonest words are sent to every task; the others are joined to the
    word table. Null and empty texts are an end alone. Repeated rows each get a row, other
    columns are ignored, and an empty table gives no rows.

    Returns (doc_id, train, n_tokens, n_known, train_tokens, base_score, score).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string"), F.coalesce(train, F.lit(False)).alias("train"))
    counted = saved(word_counts(docs), "word-counts")
    ends = docs.where("train").count()
    n, v = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n, v = n + ends, v + (ends > 0)
    own = _vocabulary(vocabulary)
    lattice = Lattice(piece_counts(counted, vocabulary), [own.id_to_piece(i) for i in range(own.get_piece_size())
                                                          if not own.is_control(i) and not own.is_unknown(i)], ends)
    model = spark.sparkContext.broadcast(lattice)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.value.log_probability
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(
                [score(w) for w in batch.column(0).to_pylist()], pa.float64())], ["word", "n", "log_p"])

    words = saved(counted.mapInArrow(weigh, "word string, n long, log_p double"), "word-scores")
    top = words.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    denominator = math.log(n + v + 1)
    known = top["n"].to_numpy()
    shared = spark.sparkContext.broadcast((
        [w.encode() for w in top["word"].to_pylist()], (known > 0).astype(np.int64),
        np.log(known + 1) - denominator, top["log_p"].to_numpy()))
    end = (int(ends > 0), math.log(ends + 1) - denominator, lattice.end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, *tables = shared.value
        place = dict(zip(names, range(len(names))))
        tables = [np.append(t, 0) for t in tables]
        row = TaskContext.get().partitionId() << 36
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in pieces(batches, 256):
            rows = []
            for doc_id, text, train_row in zip(*(c.to_pylist() for c in batch.columns)):
                row += 1
                words = words_of(text)
                at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                rows.append((row, doc_id, train_row, None, len(words) + 1,
                             *(t[at].sum().item() + e for t, e in zip(tables, end))))
                rest = Counter(words[i] for i in np.flatnonzero(at < 0).tolist())
                rows += [(row, None, None, w.decode(), k, None, None, None) for w, k in rest.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["row", "doc_id", "train", "word", "k", "known", "base", "log_p"])

    made = saved(docs.mapInArrow(run, "row long, doc_id long, train boolean, word string, k long, known long, "
                                      "base double, log_p double"), "text-scores")
    k = F.col("k")
    rest = (made.where("word is not null").select("row", "word", "k").join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, k).otherwise(0)).alias("more_known"),
        F.sum(k * (F.log(F.col("n") + 1) - denominator)).alias("more_base"), F.sum(k * F.col("log_p")).alias("more_log_p")))
    added = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return made.where("word is null").join(rest, "row", "left").select(
        "doc_id", "train", F.col("k").alias("n_tokens"), added("known", "more_known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (added("base", "more_base") / math.log(10)).alias("base_score"),
        (added("log_p", "more_log_p") / math.log(10)).alias("score"))
