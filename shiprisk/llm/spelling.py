"""Group spelling variants: words one edit apart, found by an index of rare letter pairs."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.common import saved

#: Letters of a word.
LETTERS = "A-Za-zÀ-ÿ"
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(word, n) of every run of at least ``min_length`` letters in ``text``, A-Z in lower case."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(word.findall((text.as_py() or "").translate(_LOWER)))
                if len(counts) > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rare_pairs(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int], int]:
    """Places of the word's rare letter pairs, of its two pivots, and the rank of the last rare pair.

    The rare pairs are the three that fewest words hold, with all that equal the third. Any
    three hold two that do not overlap; of all such choices the pivots are the rarest in sum,
    found from left to right by keeping the rarest pair that ended so far.
    """
    ranks = [frequency[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    places = [i for i, rank in enumerate(ranks) if rank <= last]
    best, ended, left = (math.inf, 0, 0), (math.inf, 0), 0
    for i in places:
        while places[left] + 2 <= i:
            ended = min(ended, (ranks[places[left]], places[left]))
            left += 1
        best = min(best, (ended[0] + ranks[i], ended[1], i))
    return places, best[1:], last


def _index(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """Index entries of all words: one per pivot and length it may meet, and two per rare pair.

    One edit leaves a pivot whole, and the word's other end as well: either everything up to
    the end of the first pivot is equal, or everything from the second one on. An entry is
    the hash of that part and of the word's length, so pairs only meet in the same place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = xxhash.xxh64_intdigest
        for batch in batches:
            at, keys, lasts, pivots, odd = [], [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                bits = 0  # of letters that occur an odd number of times; one edit changes two at most
                for letter in word:
                    bits ^= 1 << (ord(letter) & 31)
                places, (first, second), last = rare_pairs(word, frequency)
                size = len(word)
                found = [(True, f"<{size + d}{part}") for part in (word[:first + 2] + "<", ">" + word[second:])
                         for d in (-1, 0, 1)]
                found += [(False, f"<{size}{part}") for i in places for part in (word[:i + 2] + "<", ">" + word[i:])]
                at += [row] * len(found)
                lasts += [last] * len(found)
                odd += [bits] * len(found)
                pivots += [pivot for pivot, _ in found]
                keys += [key(part) - (1 << 63) for _, part in found]
            taken = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(keys, pa.int64()), pa.array(lasts, pa.int64()), pa.array(pivots, pa.bool_()),
                 pa.array(odd, pa.int64())], ["word", "n", "key", "last", "pivot", "odd"])

    return words.select("word", "n").mapInArrow(
        run, "word string, n long, key long, last long, pivot boolean, odd long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of ``words`` (word, n) one inserted, deleted or replaced letter apart.

    Words need at least four letters. Every pair is there in both directions.
    """
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                                               lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    # at most one row for each two letters: some thousands, however many words there are
    ordered = sorted((n, pair) for pair, n in pairs.groupBy("pair").count().collect())
    frequency = {pair: rank for rank, (_, pair) in enumerate(ordered)}
    index = saved(_index(words, frequency), "letter-pairs")
    a, b = index.where("pivot").alias("a"), index.where("NOT pivot").alias("b")
    # the word whose rare pairs end first has a pivot among the other's rare pairs
    found = a.join(b, F.expr("""a.key = b.key AND a.last <= b.last AND bit_count(a.odd ^ b.odd) <= 2
                                AND levenshtein(a.word, b.word, 1) = 1"""))
    both = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                             F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*").distinct()


def spelling_groups(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Words of ``docs`` (text), each with the more common spelling it is a variant of.

    A word is a run of ``min_length`` letters or more (at least four) that occurs
    ``min_count`` times or more, with A-Z in lower case. Two words are near if they differ by
    exactly one inserted, deleted or replaced letter. A word's ``form`` is its most frequent
    near word (of equally frequent ones the first in code-point order), if that is at least
    ``factor`` times as frequent, else null. ``root`` follows the forms to the last one.

    Returns (word, n, n_near, form, form_n, root). Null and empty texts hold no words, long
    texts are read whole, repeated rows count each time, and other columns have no effect.
    """
    words = saved(count_words(docs, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    is_form = -F.col("top.less") >= factor * F.col("n")
    table = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("top.near")).alias("form"),
        F.when(is_form, -F.col("top.less")).alias("form_n")), "word-forms")
    # a form is ``factor`` times as frequent as its word, which bounds the length of a chain;
    # each step doubles the part of it that is behind a word
    most = table.agg(F.max("n")).first()[0] or 1
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
