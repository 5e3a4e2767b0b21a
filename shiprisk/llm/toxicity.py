"""Toxicity scores of whole texts from overlapping windows of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import pieces
from shiprisk.llm.gru import BiGRU

WINDOW, STRIDE = 32, 24
#: Characters that are turned into word inputs at a time; a cut falls between words.
_PART = 1 << 18
_BASE = 0x5851F42D4C957F2D


@cache
def _letters() -> np.ndarray:
    """Which character codes below 65,536 are letters or digits."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    full = lambda base: np.multiply.accumulate(np.concatenate([[1], np.full(2 * _PART, base)]).astype(np.uint64))
    return full(np.uint64(_BASE)), full(np.uint64(pow(_BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def _parts(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        end = at + _PART
        while end < min(len(text), at + 2 * _PART - 8) and text[end].isalnum():
            end += 1
        yield text[at:end]
        at = end


def hashes(part: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of lower-case text and of their character sequences.

    A word is a run of letters and digits. Its sequences are five characters long and may
    start before or end after the word by one. Returns the words' hashes, where each word's
    sequences start, the hash at every position, and which of these lie in a word.
    """
    codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([np.zeros(1, np.uint32), codes, np.zeros(4, np.uint32)])
    letters = _letters()[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    k = np.where(letters, codes + 1, 1).astype(np.uint64)
    start = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    end = np.flatnonzero(letters[:-1] & ~letters[1:]) + 1
    power, inverse = _powers()
    total = np.concatenate([[0], np.cumsum(k * power[:len(k)])]).astype(np.uint64)
    words = _mix((total[end] - total[start]) * inverse[start])
    grams = k[:-4]
    for i in range(1, 5):
        grams = grams * np.uint64(_BASE) + k[i:len(k) - 4 + i]
    inside = letters[1:-3] & letters[2:-2] & letters[3:-1]
    return words, start - 1, _mix(grams), inside


class HashTable:
    """Values of 64-bit hashes; 0 for any other."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, bits: int = 18):
        order = np.argsort(np.abs(values), kind="stable")  # of two keys in one place, the stronger stays
        self.shift = np.uint64(64 - bits)
        self.tags, self.values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32)
        at = keys[order] >> self.shift
        self.tags[at], self.values[at] = keys[order], values[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return self.values[at] * (self.tags[at] == keys)


def association(toxic: list[np.ndarray], clean: list[np.ndarray], least: int = 4) -> HashTable:
    """Log odds that a document holding a hash is toxic, shrunk towards 0.

    The lists hold each document's distinct hashes. Only hashes in ``least`` documents count.
    """
    none = [np.zeros(0, np.uint64)]
    (a, m), (b, n) = (np.unique(np.concatenate(x + none), return_counts=True) for x in (toxic, clean))
    keys = np.union1d(a, b)
    in_a, in_b = np.zeros(len(keys)), np.zeros(len(keys))
    in_a[np.searchsorted(keys, a)], in_b[np.searchsorted(keys, b)] = m, n
    odds = np.log((in_a + 2) / (len(toxic) + 4)) - np.log((in_b + 2) / (len(clean) + 4))
    keep = (in_a + in_b >= least) & (np.abs(odds) > 0.4)
    return HashTable(keys[keep], odds[keep])


def window_starts(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover a text."""
    last = max(0, n_words - WINDOW)
    return np.minimum(np.arange(0, last + STRIDE, STRIDE), last)


@dataclass
class ToxicityModel:
    """Word and character inputs, the network over them, and the scale of its scores."""

    words: HashTable
    chars: HashTable
    net: BiGRU = field(default_factory=lambda: BiGRU(4))
    scale: tuple[float, float] = (1.0, 0.0)

    def vectors(self, text: str | None) -> np.ndarray:
        """Inputs of each word: its association, whether it has one, and its sequences' greatest and mean."""
        out = [np.zeros((0, 4), np.float32)]
        for part in _parts((text or "").lower()):
            words, start, grams, inside = hashes(part)
            if len(words):
                own, seen = self.words(words), self.chars(grams) * inside
                size = np.maximum(np.add.reduceat(inside, start, dtype=np.float32), 1)
                out.append(np.stack([own, 3 * (own != 0), np.maximum.reduceat(seen, start),
                                     np.add.reduceat(seen, start) / size], axis=1) / np.float32(3))
        return np.concatenate(out)

    def logits(self, vectors: list[np.ndarray]) -> np.ndarray:
        """Greatest window logit of each text, given its words' inputs."""
        rows, sizes, owner, at = [], [], [], 0
        for i, x in enumerate(vectors):
            starts = window_starts(len(x))
            rows.append(at + starts)
            sizes.append(np.minimum(len(x) - starts, WINDOW))
            owner.append(np.full(len(starts), i))
            at += len(x)
        rows, sizes, owner = map(np.concatenate, (rows, sizes, owner))
        gates = self.net.project(np.concatenate([*vectors, np.zeros((WINDOW, 4), np.float32)]).astype(np.float32))
        steps = np.arange(WINDOW)
        out = np.concatenate([self.net.logits(gates, rows[a:a + 2048, None] + steps, sizes[a:a + 2048])
                              for a in range(0, len(rows), 2048)])
        best = np.full(len(vectors), -np.inf)
        np.maximum.at(best, owner, out)
        return best

    def scores(self, texts: list[str | None]) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits([self.vectors(t) for t in texts]) + b, -30, 30)))


def _tables(seen: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> list[HashTable]:
    """The word and the character table of texts, given the distinct hashes of each."""
    return [association(*([s[kind] for s, y in zip(seen, labels) if y == label] for label in (1, 0))) for kind in (0, 1)]


def fit_model(texts: list[str | None], labels: list[int], seed: int = 0, folds: int = 5,
              steps: int = 400) -> ToxicityModel:
    """Learn from whole texts with 0/1 labels.

    A toxic text is toxic somewhere, so the network learns from each text's most suspect
    window by the word and character tables, and from a random one of each clean text. The
    scale then fits the greatest window logit of whole texts to their labels. While the
    network and the scale learn, the tables for a text come from the other ``folds``, as they
    do not know the texts to be scored either. ``steps`` counts batches, so that few texts are
    read as often as it takes.
    """
    y, seen = np.array(labels, np.float32), []
    for text in texts:
        found = [hashes(part) for part in _parts((text or "").lower())] or [(np.zeros(0, np.uint64),) * 4]
        seen.append((np.unique(np.concatenate([f[0] for f in found])),
                     np.unique(np.concatenate([f[2][f[3].astype(bool)] for f in found]))))
    model = ToxicityModel(*_tables(seen, y))
    if len(set(labels)) < 2:
        model.scale = (0.0, 8.0 if len(y) and y[0] else -8.0)
        return model
    r, x, sizes, target = np.random.default_rng(seed), [], [], []
    fold = np.empty(len(y), np.int64)
    for label in (0, 1):
        fold[y == label] = r.permutation(int((y == label).sum())) % folds
    others = [ToxicityModel(*_tables([s for s, f in zip(seen, fold) if f != k], y[fold != k])) for k in range(folds)]
    vectors = [others[k].vectors(t) for k, t in zip(fold, texts)]
    for own, label in zip(vectors, labels):
        starts = window_starts(len(own))
        ends = np.minimum(starts + WINDOW, len(own))
        heat = np.cumsum(np.concatenate([[0], np.maximum(own[:, 0] + own[:, 2] - 0.5, 0)]))
        for k in [int(np.argmax(heat[ends] - heat[starts]))] + [int(r.integers(len(starts)))] * (not label):
            part = own[starts[k]:ends[k]]
            x.append(np.pad(part, ((0, WINDOW - len(part)), (0, 0))))
            sizes.append(len(part))
            target.append(label)
    model.net.fit(np.array(x, np.float32), np.array(sizes), np.array(target, np.float32), steps)
    logit = np.concatenate([model.logits(vectors[i:i + 128]) for i in range(0, len(vectors), 128)])
    a, b = 1.0, 0.0
    for _ in range(300):  # one-dimensional logistic regression with a weak prior on a = 1
        p = 1 / (1 + np.exp(-np.clip(a * logit + b, -30, 30)))
        a, b = a - 0.05 * (np.mean((p - y) * logit) + 0.01 * (a - 1)), b - 0.5 * np.mean(p - y)
    model.scale = (max(float(a), 0.05), float(b))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_per_class: int = 2500,
                   most_chars: int = 20_000) -> ToxicityModel:
    """Fit the classifier on at most ``most_per_class`` labelled documents of each class.

    The sample is the documents with the smallest hashes of their ids; of these, texts over
    ``most_chars`` characters are left out, so that the sample fits one machine. Rows
    without a label of 0 or 1 take no part. ``labels`` holds (doc_id, toxic).
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("id"), "toxic")
    ids = [row for label in (0, 1) for row in chosen.where(F.col("toxic") == label).orderBy(
        F.xxhash64("id"), "id").limit(most_per_class).collect()]
    sample = docs.sparkSession.createDataFrame(ids, "id long, toxic int")
    found = (docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= most_chars).join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
             .select("id", "text", "toxic").toPandas().sort_values("id", kind="stable"))
    return fit_model(found["text"].tolist(), found["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text): 0 to 1, higher for likelier toxic.

    Every overlapping window of the whole text is scored, and the greatest counts. Null and
    empty texts get the score of a window without words. Repeated rows each get a row, other
    columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in pieces(batches, 128):
            scores = known.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
